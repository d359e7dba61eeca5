"""The layered pipeline: bronze, silver and gold tables.

* **bronze** -- raw rows under declared schemas, stamped with the load time;
* **silver** -- the same rows with parsed genres, clean titles, years, dates and
  clean tags; no row is dropped;
* **gold** -- per-movie rating analytics, the movie-genre bridge and genre
  statistics.

Each layer is stored as Parquet under ``<root>/<layer>/<table>`` and replaced
whole on every run.  Every builder reads the layer below from storage, so a
single layer can be rebuilt on its own.  The gold build scans ratings once:
the bridge and the genre statistics are derived from the stored movie table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.labels import rating_tier
from reelhouse.functions.text import clean_title, extract_year, normalize_tag, split_genres
from reelhouse.functions.time import epoch_to_timestamp, ingestion_stamp, stamp_text
from reelhouse.operators.aggregates import genre_stats, movie_rating_stats
from reelhouse.operators.relational import join_left_stats, unnest_valid_genres
from reelhouse.session import unique_name
from reelhouse.sources.raw import head_in_stored_order, ratings_nan_as_null, read_raw

BRONZE_TABLES = ["movies", "ratings", "tags"]
GOLD_TABLES = ["movie_analytics", "movie_genres", "genre_stats"]
LAYERS = ["bronze", "silver", "gold"]

SILVER_ADDED = {
    "movies": ["genres_array", "title_clean", "year"],
    "ratings": ["rating_date"],
    "tags": ["tag_clean", "tag_date"],
}


def layer_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def replace_parquet(df: DataFrame, path: str) -> int:
    """Replace the Parquet table at ``path`` and return the number of rows written.

    The rows are counted by the write job itself through an observation, so
    no second job reads the table back or recomputes ``df``.
    """
    seen = Observation(unique_name("rows_written"))
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def _write_all(tables: dict[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """Write independent tables as concurrent Spark jobs; any failure raises.

    Each write is already parallel across the cluster; running the tables of
    one layer side by side also keeps executors busy while a small table's
    job finishes.
    """
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(replace_parquet, df, path) for name, (df, path) in tables.items()}
        return {name: f.result() for name, f in futures.items()}


# ---------------------------------------------------------------- bronze


def bronze(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Raw rows with ``_ingestion_timestamp``; nothing else changes."""
    return df.withColumn("_ingestion_timestamp", ingestion_stamp(at))


def bronze_frames(
    spark: SparkSession,
    source_dir: str,
    at: dt.datetime | None = None,
    max_rows: dict[str, int] | None = None,
) -> dict[str, DataFrame]:
    """Bronze movies, ratings and tags read from raw Parquet inputs.

    ``max_rows`` optionally keeps only a stored-order prefix of some inputs,
    e.g. ``{"ratings": 100000, "tags": 50000}``; by default every row is read.
    """
    at = at or dt.datetime.now()
    raw = {name: read_raw(spark, source_dir, name) for name in BRONZE_TABLES}
    for name, n in (max_rows or {}).items():
        raw[name] = head_in_stored_order(raw[name], n).drop("position")
    raw["ratings"] = ratings_nan_as_null(raw["ratings"])
    return {name: bronze(df, at) for name, df in raw.items()}


def build_bronze_layer(
    spark: SparkSession,
    source_dir: str,
    root: str,
    at: dt.datetime | None = None,
    max_rows: dict[str, int] | None = None,
) -> DataFrame:
    """Load raw movies, ratings and tags and replace the three bronze tables.

    Returns ``table_name, row_count, ingestion_timestamp`` per table.
    """
    at = at or dt.datetime.now()
    frames = bronze_frames(spark, source_dir, at, max_rows)
    counts = _write_all({name: (df, layer_path(root, "bronze", name)) for name, df in frames.items()})
    rows = [(name, counts[name], stamp_text(at)) for name in BRONZE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, ingestion_timestamp string")


# ---------------------------------------------------------------- silver


def silver_movies(movies: DataFrame) -> DataFrame:
    """Movies with ``genres_array``, ``title_clean`` and ``year`` (text)."""
    return movies.withColumns(
        {
            "genres_array": split_genres("genres"),
            "title_clean": clean_title("title"),
            "year": extract_year("title"),
        }
    )


def silver_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with ``rating_date``, the epoch time as a zone-less UTC time."""
    return ratings.withColumn("rating_date", epoch_to_timestamp("timestamp"))


def silver_tags(tags: DataFrame) -> DataFrame:
    """Tags with ``tag_clean`` (lower case, outer white space removed) and ``tag_date``."""
    return tags.withColumns({"tag_clean": normalize_tag("tag"), "tag_date": epoch_to_timestamp("timestamp")})


SILVER_BUILDERS = {"movies": silver_movies, "ratings": silver_ratings, "tags": silver_tags}


def build_silver_layer(spark: SparkSession, root: str) -> DataFrame:
    """Refine the stored bronze tables into silver tables, keeping every row.

    Fails when a bronze table is missing.  Returns ``table_name, row_count,
    added_columns`` per table.
    """
    jobs = {}
    for name in BRONZE_TABLES:
        src = spark.read.parquet(layer_path(root, "bronze", name))
        jobs[name] = (SILVER_BUILDERS[name](src), layer_path(root, "silver", name))
    counts = _write_all(jobs)
    rows = [(name, counts[name], ",".join(SILVER_ADDED[name])) for name in BRONZE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, added_columns string")


# ---------------------------------------------------------------- gold


def gold_movie_analytics(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every silver movie with ``avg_rating``, ``num_ratings`` and ``rating_tier``.

    A movie without any rating row gets average 0.0 and a null count; one
    whose ratings are all missing gets 0.0 and 0.  Because the average is
    filled with 0 and the lowest tier excludes 0, unrated movies have no tier.
    """
    joined = join_left_stats(movies, movie_rating_stats(ratings))
    filled = joined.withColumn("avg_rating", F.coalesce(F.col("avg_rating"), F.lit(0.0)))
    return filled.withColumn("rating_tier", rating_tier("avg_rating"))


def movie_genres_from_analytics(analytics: DataFrame) -> DataFrame:
    """The movie-genre bridge from gold movie analytics.

    One row per movie row and valid genre token; a movie without any rating
    row counts 0 ratings here.
    """
    rows = unnest_valid_genres(analytics.select("movieId", "title", "genres", "year", "avg_rating", "num_ratings"))
    return rows.select(
        "movieId",
        "genre",
        "title",
        "year",
        "avg_rating",
        F.coalesce(F.col("num_ratings"), F.lit(0)).cast("bigint").alias("num_ratings"),
    )


def gold_movie_genres(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movie-genre bridge straight from silver movies and ratings."""
    return movie_genres_from_analytics(gold_movie_analytics(movies, ratings))


def build_gold_layer(spark: SparkSession, root: str) -> DataFrame:
    """Replace gold movie_analytics, movie_genres and genre_stats.

    Reads stored silver movies and ratings.  The genre tables are derived from
    the stored movie table, so ratings are scanned once, and are written side
    by side; when no movie has a valid genre they are written empty with
    their columns and types.
    """
    movies = spark.read.parquet(layer_path(root, "silver", "movies"))
    ratings = spark.read.parquet(layer_path(root, "silver", "ratings"))
    analytics_path = layer_path(root, "gold", "movie_analytics")
    analytics_rows = replace_parquet(gold_movie_analytics(movies, ratings), analytics_path)
    bridge = movie_genres_from_analytics(spark.read.parquet(analytics_path))
    counts = _write_all(
        {
            "movie_genres": (bridge, layer_path(root, "gold", "movie_genres")),
            "genre_stats": (genre_stats(bridge), layer_path(root, "gold", "genre_stats")),
        }
    )
    rows = [("movie_analytics", analytics_rows), ("movie_genres", counts["movie_genres"]), ("genre_stats", counts["genre_stats"])]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def build_layers(
    spark: SparkSession, source_dir: str, root: str, layer: str = "all", at: dt.datetime | None = None
) -> DataFrame:
    """Build bronze, silver, gold or all three, each from the stored layer below.

    Any failure raises and stops the run, so no later layer is built.  Returns
    ``layer, table_name, row_count`` for every table written.
    """
    if layer not in LAYERS + ["all"]:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS + ['all']}")
    chosen = LAYERS if layer == "all" else [layer]
    results = []
    for name in chosen:
        if name == "bronze":
            out = build_bronze_layer(spark, source_dir, root, at)
        elif name == "silver":
            out = build_silver_layer(spark, root)
        else:
            out = build_gold_layer(spark, root)
        results += [(name, r["table_name"], r["row_count"]) for r in out.collect()]
    return spark.createDataFrame(results, "layer string, table_name string, row_count bigint")


# ---------------------------------------------------------------- frames straight from raw inputs


def silver_frames(spark: SparkSession, source_dir: str, at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Silver movies, ratings and tags computed from raw inputs, without storing."""
    b = bronze_frames(spark, source_dir, at)
    return {name: SILVER_BUILDERS[name](df) for name, df in b.items()}


def gold_analytics_from_raw(spark: SparkSession, source_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Gold movie analytics computed from raw inputs in one plan."""
    s = silver_frames(spark, source_dir, at)
    return gold_movie_analytics(s["movies"], s["ratings"])


def gold_analytics_capped(
    spark: SparkSession, source_dir: str, max_rows: int = 100000, at: dt.datetime | None = None
) -> DataFrame:
    """Gold movie analytics counting only the first ``max_rows`` stored ratings."""
    movies = silver_frames(spark, source_dir, at)["movies"]
    prefix = head_in_stored_order(read_raw(spark, source_dir, "ratings"), max_rows).drop("position")
    return gold_movie_analytics(movies, prefix)
