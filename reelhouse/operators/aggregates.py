"""Aggregations over ratings and over the gold movie table.

Each is a single ``groupBy`` that Spark runs as a partial aggregate before the
shuffle and a final one after it, so a movie or genre holding a large share of
the rows is reduced inside every map task and never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelhouse.functions.labels import TIER_ORDER
from reelhouse.functions.numbers import nan_to_null, to_number
from reelhouse.operators.relational import filter_year_range, filter_year_text


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie id: mean and count of the non-null, non-NaN ratings.

    Repeated rows and repeat ratings all count; a movie whose ratings are all
    missing gets a null mean and a count of 0.
    """
    r = nan_to_null("rating")
    return ratings.groupBy("movieId").agg(F.avg(r).alias("avg_rating"), F.count(r).alias("num_ratings"))


def genre_stats(movie_genres: DataFrame) -> DataFrame:
    """Per genre: unweighted mean of movie means, exact distinct movies, summed ratings."""
    return movie_genres.groupBy("genre").agg(
        F.avg("avg_rating").alias("avg_genre_rating"),
        F.countDistinct("movieId").alias("total_movies"),
        F.sum("num_ratings").cast("bigint").alias("total_ratings"),
    )


def tier_stats(gold: DataFrame) -> DataFrame:
    """Per tier, the null tier included: mean of averages and summed counts."""
    return gold.groupBy("rating_tier").agg(
        F.avg("avg_rating").alias("avg_rating"),
        F.sum("num_ratings").cast("bigint").alias("total_ratings"),
    )


def tier_counts(gold: DataFrame) -> DataFrame:
    """Rows per named tier, all four listed and 0 when empty; null tier left out.

    One pass with conditional counts: each task sends four numbers to a single
    tiny final aggregate, whatever the size of the input.
    """
    counts = gold.agg(
        *[F.count(F.when(F.col("rating_tier") == F.lit(t), F.lit(1))).alias(t) for t in TIER_ORDER]
    )
    pairs = ", ".join(f"'{t}', `{t}`" for t in TIER_ORDER)
    return counts.select(F.expr(f"stack({len(TIER_ORDER)}, {pairs}) as (rating_tier, count)"))


def tier_distribution_sql(gold: DataFrame) -> DataFrame:
    """Rows per tier that occurs, the null tier included."""
    return gold.groupBy("rating_tier").agg(F.count(F.lit(1)).alias("count"))


def year_stats(gold: DataFrame, as_of_year: int, lo: int = 1900) -> DataFrame:
    """Per numeric release year in ``[lo, as_of_year]``.

    ``movie_count`` counts rows with a movie id, ``avg_rating`` is the plain
    mean of movie averages and ``total_ratings`` sums counts, 0 when all null.
    """
    numeric = gold.select(to_number("year").alias("year_num"), "movieId", "avg_rating", "num_ratings")
    scoped = filter_year_range(numeric, lo, as_of_year)
    return scoped.groupBy(F.col("year_num").alias("year")).agg(
        F.count("movieId").alias("movie_count"),
        F.avg("avg_rating").alias("avg_rating"),
        F.coalesce(F.sum("num_ratings"), F.lit(0)).cast("bigint").alias("total_ratings"),
    )


def year_stats_sql(gold: DataFrame, lo: str = "1900", hi: str = "2025") -> DataFrame:
    """Per year text in ``[lo, hi]``: row count, mean average, summed counts (null if none)."""
    scoped = filter_year_text(gold, lo, hi)
    return scoped.groupBy("year").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.avg("avg_rating").alias("avg_rating"),
        F.sum("num_ratings").cast("bigint").alias("total_ratings"),
    )


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """One row: the table's name, row count and number of top-level columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
    )


def numeric_profile(name: str, df: DataFrame) -> DataFrame | None:
    """Count, mean and sample standard deviation of each numeric column.

    A single aggregate pass computes all columns; ``stack`` then turns the one
    wide row into one row per column.  NaN is skipped like null.  Returns None
    when the table has no numeric column.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    if not numeric:
        return None
    aggs = []
    for i, c in enumerate(numeric):
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{c}', n{i}, m{i}, s{i}" for i, c in enumerate(numeric))
    long = wide.select(F.expr(f"stack({len(numeric)}, {rows}) as (column_name, count, mean, stddev)"))
    return long.select(
        F.lit(name).alias("table_name"),
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        F.col("mean").cast("double").alias("mean"),
        F.when(F.col("count") >= 2, F.col("stddev")).cast("double").alias("stddev"),
    )


def rating_activity_by_year(silver_ratings: DataFrame) -> DataFrame:
    """Per calendar year of ``rating_date``: rating rows, non-missing ratings,
    their mean and the distinct users who rated.  Rows without a time are left
    out.  Distinct users are counted exactly; Spark pre-aggregates
    ``(year, user)`` pairs inside each task, so a busy year never gathers its
    raw rows in one place.
    """
    dated = silver_ratings.where(F.col("rating_date").isNotNull())
    per_year = dated.groupBy(F.year("rating_date").cast("bigint").alias("year")).agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.count("rating").alias("num_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.countDistinct("userId").alias("raters"),
    )
    return per_year.orderBy("year")


def user_rating_profile(ratings: DataFrame) -> DataFrame:
    """Per user: rating rows, non-missing ratings, their mean and distinct movies.

    Users are long-tailed, so every measure is pre-aggregated inside each task
    (distinct movies through ``(user, movie)`` pairs) before the shuffle on
    the user key.
    """
    r = nan_to_null("rating")
    return ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.count(r).alias("num_ratings"),
        F.avg(r).alias("avg_rating"),
        F.countDistinct("movieId").alias("movies"),
    )
