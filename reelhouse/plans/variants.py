"""The movie-analytics variants and a side-by-side comparison of their labels.

Four jobs answer "how is each movie rated?" with different rules:

===================  ==========================  ===================  ========================
variant              movies kept                 unrated movie        label
===================  ==========================  ===================  ========================
layered gold         all                         average 0, no tier   tier, right-closed bins
batch, rated only    those with a rating row     no row               category, null is Low
batch, all movies    all                         null, Unknown        category, null Unknown
SQL gold model       100 ratings or more         no row               category, null is Low
===================  ==========================  ===================  ========================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from reelhouse.functions.labels import rating_category, rating_category_or_unknown, rating_tier
from reelhouse.functions.text import split_genres
from reelhouse.operators.aggregates import movie_rating_stats
from reelhouse.operators.relational import join_inner_stats, join_left_stats
from reelhouse.schemas import MOVIES, RATINGS
from reelhouse.sources.csv import READ_OPTIONS, csv_scan_inferred, csv_scan_typed, csv_sink, csv_sink_single
from reelhouse.sources.raw import with_stored_position

BATCH_COLUMNS = ["movieId", "title", "genres", "genres_array", "avg_rating", "num_ratings", "rating_category"]


def batch_analytics_rated(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated movies only, with a category in which a null average is Low."""
    m = movies.withColumn("genres_array", split_genres("genres"))
    out = join_inner_stats(m, movie_rating_stats(ratings))
    return out.withColumn("rating_category", rating_category("avg_rating")).select(*BATCH_COLUMNS)


def batch_analytics_all(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every movie; no rating row gives null average and count, labelled Unknown."""
    m = movies.withColumn("genres_array", split_genres("genres"))
    out = join_left_stats(m, movie_rating_stats(ratings))
    return out.withColumn("rating_category", rating_category_or_unknown("avg_rating")).select(*BATCH_COLUMNS)


def full_batch_movie_analytics(spark: SparkSession, movies_csv: str, ratings_csv: str, out_dir: str) -> DataFrame:
    """Typed CSV reads, rated-only analytics, written as a CSV folder.

    Returns the rows read back from the folder under the declared schema, with
    ``genres_array`` decoded from its JSON text.
    """
    movies = csv_scan_typed(spark, movies_csv, MOVIES)
    ratings = csv_scan_typed(spark, ratings_csv, RATINGS)
    csv_sink(batch_analytics_rated(movies, ratings), out_dir)
    return read_batch_output(spark, out_dir)


def read_batch_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a batch-analytics CSV output back under its schema."""
    schema = (
        "movieId bigint, title string, genres string, genres_array string, "
        "avg_rating double, num_ratings bigint, rating_category string"
    )
    raw = spark.read.options(**READ_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
    return raw.withColumn("genres_array", F.from_json("genres_array", ArrayType(StringType())))


def batch_movie_analytics_all(
    spark: SparkSession,
    movies_csv: str,
    ratings_csv: str,
    out_file: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Inferred CSV reads, every movie, written as one CSV file ordered by movie id.

    ``max_rows`` limits the ratings to a prefix of the file in stored order.
    """
    movies = csv_scan_inferred(spark, movies_csv)
    ratings = csv_scan_inferred(spark, ratings_csv, multi_line=False)
    if max_rows is not None:
        ratings = with_stored_position(ratings, limit=max_rows).drop("position")
    # Inferred types vary with the data; values that do not fit become null.
    movies = movies.select(
        F.col("movieId").try_cast("bigint").alias("movieId"),
        F.col("title").cast("string").alias("title"),
        F.col("genres").cast("string").alias("genres"),
    )
    ratings = ratings.select(F.col("movieId").try_cast("bigint").alias("movieId"), F.col("rating").try_cast("double").alias("rating"))
    result = batch_analytics_all(movies, ratings)
    csv_sink_single(result, out_file, ["movieId"])
    return read_batch_output(spark, out_file)


def analytics_variant_comparison(movies: DataFrame, ratings: DataFrame, min_model_ratings: int = 100) -> DataFrame:
    """Per distinct movie id: the label each variant gives, side by side.

    All four labels are derived from one shared per-movie aggregate, so the
    ratings are scanned and shuffled once:

    * layered tier -- the tier of the average filled with 0;
    * rated-only category -- only when the movie has a rating row;
    * all-movies category -- Unknown when the average is missing;
    * SQL-model category -- when some catalog group of the movie with genres
      reaches the model's threshold of ratings times copies.
    """
    stats = movie_rating_stats(ratings)
    groups = movies.groupBy("movieId", "title", "genres").agg(F.count(F.lit(1)).alias("copies"))
    per_id = groups.groupBy("movieId").agg(
        F.max(F.when(F.col("genres").isNotNull(), F.col("copies"))).alias("copies_with_genres")
    )
    joined = per_id.join(stats, "movieId", "left")
    n = F.coalesce(F.col("num_ratings"), F.lit(0))
    in_model = (n * F.col("copies_with_genres")) >= F.lit(min_model_ratings)
    return joined.select(
        "movieId",
        n.cast("bigint").alias("num_ratings"),
        rating_tier(F.coalesce(F.col("avg_rating"), F.lit(0.0))).alias("tier_layered"),
        F.when(F.col("num_ratings").isNotNull(), rating_category("avg_rating")).alias("category_batch"),
        rating_category_or_unknown("avg_rating").alias("category_all"),
        F.when(in_model, rating_category("avg_rating")).alias("category_model"),
    )
