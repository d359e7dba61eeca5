"""Reports over gold movie analytics: rankings, tier and year statistics,
serving extracts and the dashboard's chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from reelhouse.functions.numbers import round_half_even, round_significant
from reelhouse.operators import aggregates, ranking
from reelhouse.operators.relational import filter_recent_years
from reelhouse.session import ensure_checkpoint_dir
from reelhouse.sources.csv import csv_sink_single
from reelhouse.sources.extracts import json_array_scan, json_array_sink
from reelhouse.sources.files import path_exists

# ---------------------------------------------------------------- rankings


def top_movies(gold: DataFrame, min_ratings: int = 100, k: int = 100) -> DataFrame:
    """``position, movieId, title, avg_rating, num_ratings`` of the best-rated movies."""
    return ranking.top_movies(gold, min_ratings, k)


def top_movies_wide(gold: DataFrame, min_ratings: int = 50, k: int = 100) -> DataFrame:
    """The same ranking with every gold column."""
    return ranking.top_movies(gold, min_ratings, k, columns=list(gold.columns))


def top_movies_sql(gold: DataFrame, min_ratings: int = 50, k: int = 20) -> DataFrame:
    """``position, title, avg_rating, num_ratings``, averages unrounded."""
    return ranking.top_movies(gold, min_ratings, k).select("position", "title", "avg_rating", "num_ratings")


def preview_rows(gold: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` gold rows with the smallest movie id."""
    return ranking.preview(gold, n)


# ---------------------------------------------------------------- tier and year statistics


def tier_distribution(gold: DataFrame) -> DataFrame:
    """All four tiers with their movie counts, largest first."""
    ranked = ranking.rank_by_count(aggregates.tier_counts(gold))
    return ranked.select("position", "rating_tier", "count").orderBy("position")


def tier_distribution_sql(gold: DataFrame) -> DataFrame:
    """Tiers that occur, the null tier included, in text order with null last."""
    counts = aggregates.tier_distribution_sql(gold)
    ranked = ranking.with_position(counts, [F.col("rating_tier").asc_nulls_last()])
    return ranked.select("position", "rating_tier", "count").orderBy("position")


def tier_share(gold: DataFrame) -> DataFrame:
    """Whole-number percentage of each of the four tiers."""
    dist = tier_distribution(gold).select("rating_tier", "count")
    return ranking.tier_share(dist)


def year_trend(gold: DataFrame, as_of_year: int) -> DataFrame:
    """Year statistics with two-decimal averages, by year.

    The mean of movie averages is first taken to 10 significant digits, so
    that summation order cannot tip a value that sits on a half.
    """
    stats = aggregates.year_stats(gold, as_of_year)
    return stats.select(
        F.col("year").cast("bigint").alias("year"),
        F.col("movie_count").cast("bigint").alias("movie_count"),
        round_half_even(round_significant("avg_rating", 10)).alias("avg_rating"),
        F.col("total_ratings").cast("bigint").alias("total_ratings"),
    ).orderBy("year")


def recent_year_trend(gold: DataFrame, as_of_year: int, span: int = 50) -> DataFrame:
    """The year trend from ``as_of_year - span`` on."""
    return filter_recent_years(year_trend(gold, as_of_year), as_of_year, span).orderBy("year")


def year_stats(gold: DataFrame, as_of_year: int) -> DataFrame:
    """Per numeric release year from 1900 to ``as_of_year``, by year."""
    return ranking.sort_by_key(aggregates.year_stats(gold, as_of_year), "year")


def year_stats_sql(gold: DataFrame) -> DataFrame:
    """Per year text from '1900' to '2025', by year."""
    return ranking.sort_by_key(aggregates.year_stats_sql(gold), "year")


# ---------------------------------------------------------------- serving extracts


def feed_top_movies(gold: DataFrame, k: int = 20, min_ratings: int = 50) -> DataFrame:
    """Top movies ranked on unrounded averages, then rounded to two decimals."""
    top = ranking.top_movies(gold, min_ratings, k)
    return top.select(
        "position",
        "title",
        round_half_even("avg_rating").alias("avg_rating"),
        F.col("num_ratings").cast("bigint").alias("num_ratings"),
    ).orderBy("position")


def feed_tier_distribution(gold: DataFrame) -> DataFrame:
    """The four-tier distribution as ``position, tier, count``."""
    return tier_distribution(gold).select("position", F.col("rating_tier").alias("tier"), "count")


# Each extract: how it is ordered and which fields its JSON records carry.
# The CSV files carry the same fields, with a header.
EXTRACT_LAYOUT = {
    "top_movies": (["position"], ["title", "avg_rating", "num_ratings"]),
    "rating_distribution": (["position"], ["tier", "count"]),
    "year_analysis": (["year"], ["year", "movie_count", "avg_rating", "total_ratings"]),
}


def extract_frames(gold: DataFrame, as_of_year: int) -> dict[str, DataFrame]:
    """The rows of the three serving extracts."""
    return {
        "top_movies": feed_top_movies(gold),
        "rating_distribution": feed_tier_distribution(gold),
        "year_analysis": year_trend(gold, as_of_year),
    }


def write_extract(rows: DataFrame, name: str, out_dir: str) -> None:
    """Write one extract as ``<name>.csv``, with a header, and ``<name>.json``, an array of records."""
    order, fields = EXTRACT_LAYOUT[name]
    csv_sink_single(rows, f"{out_dir}/{name}.csv", list(order), fields)
    json_array_sink(rows, f"{out_dir}/{name}.json", order, fields)


def serving_extracts(spark: SparkSession, gold_path: str, out_dir: str, as_of_year: int) -> DataFrame:
    """Write the three extracts as ``<name>.csv`` and ``<name>.json`` under ``out_dir``.

    Fails before writing anything when the stored gold table is missing.
    Extract rows are fully ordered (ties broken by movie id, year or tier), so
    the CSV and JSON files hold the same rows in the same order.
    """
    if not path_exists(spark, gold_path):
        raise FileNotFoundError(f"gold movie analytics not found at {gold_path}")
    gold = spark.read.parquet(gold_path)
    rows = []
    for name, df in extract_frames(gold, as_of_year).items():
        write_extract(df, name, out_dir)
        # Counted from the stored file: a retried task cannot count twice.
        rows.append((name, json_array_scan(spark, f"{out_dir}/{name}.json", EXTRACT_RECORDS[name]).count()))
    return spark.createDataFrame(rows, "extract_name string, row_count bigint")


TOP_MOVIES_RECORD = StructType(
    [StructField("title", StringType()), StructField("avg_rating", DoubleType()), StructField("num_ratings", LongType())]
)
TIER_RECORD = StructType([StructField("tier", StringType()), StructField("count", LongType())])
YEAR_RECORD = StructType(
    [
        StructField("year", LongType()),
        StructField("movie_count", LongType()),
        StructField("avg_rating", DoubleType()),
        StructField("total_ratings", LongType()),
    ]
)


EXTRACT_RECORDS = {"top_movies": TOP_MOVIES_RECORD, "rating_distribution": TIER_RECORD, "year_analysis": YEAR_RECORD}


def _scan_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if path_exists(spark, path):
        return json_array_scan(spark, path, schema)
    fields = [StructField("position", IntegerType())]
    return spark.createDataFrame([], StructType(fields + schema.fields))


#: Chart series of the dashboard.
CHARTS = ["top_movies", "tier_share", "year_trend"]


def dashboard_data(spark: SparkSession, extracts_dir: str, as_of_year: int) -> DataFrame:
    """Long chart series ``chart, label, value, position`` from the JSON extracts.

    * ``top_movies`` -- the ranking reversed, lowest rank first;
    * ``tier_share`` -- tier percentages in the order Low, Medium, High, Top;
    * ``year_trend`` -- the last 50 years up to ``as_of_year``.
    """
    top = _scan_or_empty(spark, f"{extracts_dir}/top_movies.json", TOP_MOVIES_RECORD)
    tiers = _scan_or_empty(spark, f"{extracts_dir}/rating_distribution.json", TIER_RECORD)
    years = _scan_or_empty(spark, f"{extracts_dir}/year_analysis.json", YEAR_RECORD)

    reversed_top = ranking.reverse_ranking(top).select(
        F.lit("top_movies").alias("chart"), F.col("title").alias("label"), F.col("avg_rating").alias("value"), "position"
    )
    shares = ranking.tier_share(tiers.withColumnRenamed("tier", "rating_tier")).withColumnRenamed("rating_tier", "tier")
    shares = shares.join(tiers.select("tier", "position"), "tier")
    ordered = ranking.sort_by_tier(shares, "tier", "position")
    tier_rows = ordered.select(
        F.lit("tier_share").alias("chart"),
        F.col("tier").alias("label"),
        F.col("percent").cast("double").alias("value"),
        "position",
    )
    recent = filter_recent_years(years, as_of_year)
    year_rows = ranking.with_position(recent, [F.col("year").asc()]).select(
        F.lit("year_trend").alias("chart"),
        F.col("year").cast("string").alias("label"),
        F.col("avg_rating").alias("value"),
        "position",
    )
    out = reversed_top.unionByName(tier_rows).unionByName(year_rows)
    return out.select("chart", "label", F.col("value").cast("double"), F.col("position").cast("int")).orderBy(
        "chart", "position"
    )


def gold_analytics_report(spark: SparkSession, gold_path: str, out_dir: str, min_ratings: int = 100, k: int = 100) -> DataFrame:
    """Tier statistics and the top-``k`` ranking over stored gold analytics.

    Writes ``tier_stats.csv``, ``top_movies.csv`` (``movieId, title, avg_rating,
    num_ratings`` in rank order) and ``top_movies_display.csv`` (its first ten
    rows) under ``out_dir`` and returns the ranking with positions.
    """
    ensure_checkpoint_dir(spark)
    gold = spark.read.parquet(gold_path)
    stats = aggregates.tier_stats(gold)
    csv_sink_single(stats, f"{out_dir}/tier_stats.csv", [F.col("rating_tier").asc_nulls_last()])
    ranked = ranking.top_movies(gold, min_ratings, k).checkpoint()
    fields = ["movieId", "title", "avg_rating", "num_ratings"]
    csv_sink_single(ranked, f"{out_dir}/top_movies.csv", ["position"], fields)
    csv_sink_single(ranked.where(F.col("position") <= 10), f"{out_dir}/top_movies_display.csv", ["position"], fields)
    return ranked
