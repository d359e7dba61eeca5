"""Runnable jobs: each takes a Spark session and the folder holding the raw
inputs as Parquet (``movies.parquet``, ``ratings.parquet``, ``tags.parquet``,
``links.parquet``, ``genome_tags.parquet``, ``genome_scores.parquet``,
``topic_messages.parquet``) and returns its result as a DataFrame.

Jobs that store tables, extracts or checkpoints put them in a new folder under
the session's shared root (``spark.checkpoint.dir``).  Load times default to
now and year bounds to the current year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.time import current_year, update_stamp
from reelhouse.operators import aggregates, ranking
from reelhouse.operators.relational import unnest_valid_genres
from reelhouse.plans import (
    flow,
    layers,
    models,
    publish,
    quality,
    recommend,
    related,
    reports,
    tags,
    upkeep,
    variants,
    viewers,
    viewing,
)
from reelhouse.schemas import RAW_SCHEMAS, TAGS
from reelhouse.session import fresh_dir, input_path, unique_name
from reelhouse.sources import csv, topics
from reelhouse.sources.raw import head_in_stored_order, read_raw, read_stored
from reelhouse.streaming import current, ingest, watch
from reelhouse.tables import catalog, versioned

PROFILED_INPUTS = ["movies", "ratings", "tags", "links", "genome_tags", "genome_scores"]
SHAPED_INPUTS = PROFILED_INPUTS + ["topic_messages"]


def _gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers.gold_analytics_from_raw(spark, source_dir)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- silver and gold tables


def silver_movies(spark: SparkSession, source_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Silver movies: catalog rows with genre array, clean title and year."""
    return layers.silver_frames(spark, source_dir, at)["movies"]


def silver_ratings(spark: SparkSession, source_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Silver ratings: rating rows with a zone-less UTC ``rating_date``."""
    return layers.silver_frames(spark, source_dir, at)["ratings"]


def silver_tags(spark: SparkSession, source_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Silver tags: tag rows with a normalised tag and a zone-less UTC date-time."""
    return layers.silver_frames(spark, source_dir, at)["tags"]


def movie_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and count of non-missing ratings per movie id found in ratings."""
    return aggregates.movie_rating_stats(read_raw(spark, source_dir, "ratings"))


def gold_movie_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalog movie with rating average, count and tier."""
    return _gold(spark, source_dir)


def gold_movie_analytics_capped(spark: SparkSession, source_dir: str, max_rows: int = 100000) -> DataFrame:
    """Gold movie analytics over the first ``max_rows`` stored ratings only."""
    return layers.gold_analytics_capped(spark, source_dir, max_rows)


def gold_movie_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per movie and valid genre token with the movie's statistics."""
    return layers.movie_genres_from_analytics(_gold(spark, source_dir))


def genre_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genre: mean of movie averages, distinct movies, total ratings."""
    return aggregates.genre_stats(gold_movie_genres(spark, source_dir))


def head_rows(spark: SparkSession, source_dir: str, n: int = 100000) -> DataFrame:
    """The first ``n`` ratings rows in stored order, with their position."""
    return head_in_stored_order(read_raw(spark, source_dir, "ratings"), n).orderBy("position")


def preview_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` gold rows by movie id."""
    return reports.preview_rows(_gold(spark, source_dir), n)


# ---------------------------------------------------------------- rankings


def top_movies(spark: SparkSession, source_dir: str, min_ratings: int = 100, k: int = 100) -> DataFrame:
    """The 100 best-rated movies with at least 100 ratings."""
    return reports.top_movies(_gold(spark, source_dir), min_ratings, k)


def top_movies_10(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-rated movies with at least 100 ratings."""
    return reports.top_movies(_gold(spark, source_dir), 100, 10)


def top_movies_wide(spark: SparkSession, source_dir: str, min_ratings: int = 50, k: int = 100) -> DataFrame:
    """The 100 best-rated movies with at least 50 ratings, all gold columns."""
    return reports.top_movies_wide(_gold(spark, source_dir), min_ratings, k)


def top_movies_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title, unrounded average and count of the 20 best with at least 50 ratings."""
    return reports.top_movies_sql(_gold(spark, source_dir), 50, 20)


# ---------------------------------------------------------------- tier and year statistics


def tier_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of averages and total ratings per tier, null tier included."""
    return aggregates.tier_stats(_gold(spark, source_dir))


def tier_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies per tier, all four tiers, largest first."""
    return reports.tier_distribution(_gold(spark, source_dir))


def tier_distribution_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies per tier that occurs, null included, in text order."""
    return reports.tier_distribution_sql(_gold(spark, source_dir))


def tier_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-number percentage of movies in each of the four tiers, halves rounded up."""
    return reports.tier_share(_gold(spark, source_dir))


def year_stats(spark: SparkSession, source_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Per release year from 1900 to the current year: movies, mean of movie averages, total ratings."""
    return reports.year_stats(_gold(spark, source_dir), as_of_year or current_year())


def year_stats_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year text from '1900' to '2025': rows, mean of movie averages, total ratings (null if none)."""
    return reports.year_stats_sql(_gold(spark, source_dir))


def _feed(spark: SparkSession, rows: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    reports.write_extract(rows, name, out_dir or fresh_dir(spark, "feeds"))
    return rows


def feed_top_movies(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the 20 best-rated movies with at least 50 ratings as CSV and JSON; averages are rounded after ranking."""
    return _feed(spark, reports.feed_top_movies(_gold(spark, source_dir)), "top_movies", out_dir)


def feed_tier_distribution(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four tiers with their movie counts, largest first, as CSV and JSON."""
    return _feed(spark, reports.feed_tier_distribution(_gold(spark, source_dir)), "rating_distribution", out_dir)


def feed_year_trend(
    spark: SparkSession, source_dir: str, as_of_year: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write movies, two-decimal averages and total ratings by release year as CSV and JSON."""
    rows = reports.year_trend(_gold(spark, source_dir), as_of_year or current_year())
    return _feed(spark, rows, "year_analysis", out_dir)


def recent_year_trend(spark: SparkSession, source_dir: str, as_of_year: int | None = None) -> DataFrame:
    """The year extract for the last 50 years up to the current year."""
    return reports.recent_year_trend(_gold(spark, source_dir), as_of_year or current_year())


def sort_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tier extract in the fixed order Low, Medium, High, Top."""
    return ranking.sort_by_tier(reports.feed_tier_distribution(_gold(spark, source_dir)))


def reverse_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top-20 extract, lowest rank first."""
    return ranking.reverse_ranking(reports.feed_top_movies(_gold(spark, source_dir)))


# ---------------------------------------------------------------- profiles


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of every raw input."""
    frames = [aggregates.table_shape(n, read_stored(spark, source_dir, n)) for n in SHAPED_INPUTS]
    return _union_all(frames)


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation of each numeric input column."""
    frames = [aggregates.numeric_profile(n, read_stored(spark, source_dir, n)) for n in PROFILED_INPUTS]
    return _union_all([f for f in frames if f is not None])


# ---------------------------------------------------------------- SQL models and variants


def model_silver_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog movies with the average and count of their raw ratings."""
    return models.model_silver_ratings(spark, read_raw(spark, source_dir, "movies"), read_raw(spark, source_dir, "ratings"))


def model_gold_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies with at least 100 ratings, categorised, one row per genre token."""
    return models.model_gold_genres(spark, model_silver_ratings(spark, source_dir))


def analytics_variant_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labels of the four analytics variants per movie."""
    return variants.analytics_variant_comparison(read_raw(spark, source_dir, "movies"), read_raw(spark, source_dir, "ratings"))


# ---------------------------------------------------------------- stored layers and extracts


def build_bronze_layer(spark: SparkSession, source_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Store bronze movies, ratings and tags under a new root; report counts."""
    return layers.build_bronze_layer(spark, source_dir, fresh_dir(spark, "layers"), at)


def build_silver_layer(spark: SparkSession, source_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Store bronze, then refine it into silver; report the silver tables."""
    root = fresh_dir(spark, "layers")
    layers.build_bronze_layer(spark, source_dir, root, at)
    return layers.build_silver_layer(spark, root)


def build_gold_layer(spark: SparkSession, source_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Store bronze and silver, then build the gold tables; report them."""
    root = fresh_dir(spark, "layers")
    layers.build_layers(spark, source_dir, root, "bronze", at)
    layers.build_layers(spark, source_dir, root, "silver", at)
    return layers.build_gold_layer(spark, root)


def build_all_layers(
    spark: SparkSession, source_dir: str, at: dt.datetime | None = None, layer: str = "all", root: str | None = None
) -> DataFrame:
    """Build bronze, silver and gold in order, or one ``layer`` over those stored under ``root``."""
    return layers.build_layers(spark, source_dir, root or fresh_dir(spark, "layers"), layer, at)


def _stored_layers(spark: SparkSession, source_dir: str) -> str:
    root = fresh_dir(spark, "layers")
    layers.build_layers(spark, source_dir, root, "all")
    return root


def _stored_gold(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    """Store gold movie analytics alone, for jobs that read no other layer table."""
    root = fresh_dir(spark, "layers")
    path = layers.layer_path(root, "gold", "movie_analytics")
    layers.replace_parquet(_gold(spark, source_dir), path)
    return root, path


def serving_extracts(spark: SparkSession, source_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Store gold movie analytics, then write the three serving extracts."""
    root, gold_path = _stored_gold(spark, source_dir)
    return reports.serving_extracts(spark, gold_path, f"{root}/serving", as_of_year or current_year())


def gold_analytics_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store gold movie analytics, then write the tier statistics and the top-100 report."""
    root, gold_path = _stored_gold(spark, source_dir)
    return reports.gold_analytics_report(spark, gold_path, f"{root}/report")


def dashboard_data(spark: SparkSession, source_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Store gold movie analytics and the extracts, then read the chart series back from JSON."""
    root, gold_path = _stored_gold(spark, source_dir)
    year = as_of_year or current_year()
    reports.serving_extracts(spark, gold_path, f"{root}/serving", year)
    return reports.dashboard_data(spark, f"{root}/serving", year)


# ---------------------------------------------------------------- catalog and versioned tables


def _catalog_space(spark: SparkSession, label: str) -> tuple[str, str]:
    """A new namespace and the folder its tables live in."""
    location = fresh_dir(spark, "catalog")
    namespace = unique_name(label)
    catalog.create_namespace(spark, namespace, f"{location}/{namespace}.db")
    return namespace, f"{location}/{namespace}.db"


def _raw_tables(spark: SparkSession, source_dir: str, namespace: str) -> tuple[str, str]:
    """Register raw movies and ratings as catalog tables over their stored files."""
    names = []
    for t in ("movies", "ratings"):
        name = f"{namespace}.{t}"
        catalog.create_table_over(spark, name, input_path(source_dir, t), RAW_SCHEMAS[t])
        names.append(name)
    return names[0], names[1]


def replace_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create or replace a catalog table with the movies rows."""
    namespace, where = _catalog_space(spark, "tables")
    name = f"{namespace}.movies_copy"
    return catalog.replace_table(read_raw(spark, source_dir, "movies"), name, f"{where}/movies_copy")


def append_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append a movies table to itself once, as a new version; every row then occurs twice as often."""
    namespace, where = _catalog_space(spark, "tables")
    name = f"{namespace}.movies_copy"
    table = versioned.register_versioned(read_raw(spark, source_dir, "movies"), name, f"{where}/movies_copy")
    return versioned.append_to(table, name)


def restore_table(spark: SparkSession, source_dir: str, version: int = 1) -> DataFrame:
    """Undo a mistaken load: append gold movie analytics to itself, then restore ``version`` by table name."""
    namespace, where = _catalog_space(spark, "gold")
    name = f"{namespace}.gold_movie_analytics"
    table = versioned.register_versioned(_gold(spark, source_dir), name, f"{where}/gold_movie_analytics")
    versioned.append_to(table, name)
    restored = versioned.restore_table(spark, name, version)
    return restored.select("movieId", "title", "year", "avg_rating", "num_ratings", "rating_tier")


def append_evolving(spark: SparkSession, source_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Append the movies rows again with a new ``last_updated`` column."""
    namespace, where = _catalog_space(spark, "tables")
    name = f"{namespace}.movies_copy"
    movies = read_raw(spark, source_dir, "movies")
    catalog.replace_table(movies, name, f"{where}/movies_copy")
    wider = movies.withColumn("last_updated", update_stamp(at))
    return catalog.append_evolving(wider, name)


def _three_loads(spark: SparkSession, source_dir: str, at: dt.datetime | None) -> str:
    location = fresh_dir(spark, "versioned-movies")
    movies = read_raw(spark, source_dir, "movies")
    versioned.versioned_replace(movies, location)
    versioned.versioned_append(movies, location)
    versioned.versioned_append(movies.withColumn("last_updated", update_stamp(at)), location, evolve=True)
    return location


def table_history(spark: SparkSession, source_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """History of a movies table after a replace, an append and a wider append."""
    return versioned.table_history(spark, _three_loads(spark, source_dir, at))


def read_as_of(spark: SparkSession, source_dir: str, version: int = 1) -> DataFrame:
    """The movies table of the three-load history as it stood at ``version``."""
    location = _three_loads(spark, source_dir, None)
    return versioned.read_as_of(spark, location, version).select("movieId", "title", "genres")


def table_changes(
    spark: SparkSession, source_dir: str, from_version: int = 1, to_version: int = 2, cutoff: int = 1577836800
) -> DataFrame:
    """Which movies' number of ratings or tier changed with the ratings since ``cutoff`` (default: the start of 2020).

    Version 1 of a table of gold movie analytics leaves these ratings out, version
    2 replaces it with all ratings.
    """
    location = fresh_dir(spark, "analytics-versions")
    movies, ratings = read_raw(spark, source_dir, "movies"), read_raw(spark, source_dir, "ratings")
    for known in (ratings.where(F.col("timestamp").isNull() | (F.col("timestamp") < cutoff)), ratings):
        gold = layers.gold_movie_analytics(movies, known)
        versioned.versioned_replace(gold.select("movieId", "title", "num_ratings", "rating_tier"), location)
    return versioned.changes_between(spark, location, from_version, to_version)


def describe_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and types of the stored gold movie_analytics table."""
    root, gold_path = _stored_gold(spark, source_dir)
    namespace, where = _catalog_space(spark, "gold")
    name = f"{namespace}.movie_analytics"
    catalog.create_table_over(spark, name, gold_path, spark.read.parquet(gold_path).schema)
    return catalog.describe_table(spark, name)


def register_layer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the layers, then register the seven layer tables in a new namespace."""
    root = _stored_layers(spark, source_dir)
    return catalog.register_layers(spark, root, unique_name("layers"), fresh_dir(spark, "catalog"), copy=False)


def list_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tables of a new namespace after the layer tables were registered."""
    root = _stored_layers(spark, source_dir)
    namespace = unique_name("layers")
    catalog.register_layers(spark, root, namespace, fresh_dir(spark, "catalog"), copy=False)
    return catalog.list_tables(spark, namespace)


def table_versioning_demo(spark: SparkSession, source_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """History, self-append, as-of read and a wider append on the registered gold movie analytics table."""
    namespace, where = _catalog_space(spark, "gold")
    name, location = f"{namespace}.gold_movie_analytics", f"{where}/gold_movie_analytics"
    table = versioned.register_versioned(_gold(spark, source_dir), name, location)
    registered = versioned.table_history(spark, location).first()["total_rows"]
    doubled = versioned.append_to(table, name)
    if versioned.read_as_of(spark, location, 1).count() != registered:
        raise RuntimeError("version 1 changed after a later load")
    versioned.append_to(doubled.withColumn("last_updated", update_stamp(at)), name, evolve=True)
    return versioned.table_history(spark, location)


def build_sql_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the silver SQL model as a view and the gold SQL model as a table."""
    namespace, where = _catalog_space(spark, "models")
    movies, ratings = _raw_tables(spark, source_dir, namespace)
    return models.build_sql_models(spark, movies, ratings, namespace, f"{where}/gold_movie_analytics")


# ---------------------------------------------------------------- topics and streams

TOPIC_LOG_FILE = "topic_messages.parquet"


def _stored_messages(spark: SparkSession, source_dir: str, topic: str) -> DataFrame:
    return topics.read_log(spark, source_dir, TOPIC_LOG_FILE).where(F.col("topic") == F.lit(topic))


def decode_movie_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows decoded from every stored movies message."""
    return ingest.decode_movies(_stored_messages(spark, source_dir, "movies"))


def decode_rating_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating rows decoded from every stored ratings message."""
    return ingest.decode_ratings(_stored_messages(spark, source_dir, "ratings"))


def drain_topic(spark: SparkSession, source_dir: str, topic: str = "ratings") -> DataFrame:
    """Every message of ``topic`` held in the stored log, then stop."""
    return topics.drain_topic(spark, topic, source_dir, TOPIC_LOG_FILE)


def _ingest(spark: SparkSession, log_dir: str, file_glob: str | None) -> tuple[str, DataFrame]:
    namespace, where = _catalog_space(spark, "streamed")
    counts = ingest.stream_ingest_all(
        spark, namespace, where, f"{where}/_checkpoints", log_dir=log_dir, file_glob=file_glob
    )
    return namespace, counts


def stream_ingest_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both stored topics into two tables until everything is consumed."""
    return _ingest(spark, source_dir, TOPIC_LOG_FILE)[1]


def streamed_gold_movie_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold movie analytics over the stream-ingested movies and ratings."""
    namespace, _ = _ingest(spark, source_dir, TOPIC_LOG_FILE)
    movies = spark.table(f"{namespace}.streamed_movies").select("movieId", "title", "genres")
    ratings = spark.table(f"{namespace}.streamed_ratings")
    gold = layers.gold_movie_analytics(movies, ratings)
    return gold.select("movieId", "title", "avg_rating", "num_ratings", "rating_tier")


def stream_current_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's current rating per movie, streamed from the stored topic; unusable messages are set aside."""
    namespace, where = _catalog_space(spark, "current")
    return current.store_current_ratings(spark, namespace, where, log_dir=source_dir, file_glob=TOPIC_LOG_FILE)


def rating_rate_stream(spark: SparkSession, source_dir: str, minutes: int = 1) -> DataFrame:
    """How many ratings messages were produced in each window of ``minutes``, and how many of them are unusable."""
    return watch.update_message_rates(spark, fresh_dir(spark, "message-rates"), minutes, log_dir=source_dir, file_glob=TOPIC_LOG_FILE)


def first_rating_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert for each movie, with the first usable message on the ratings topic that rates it."""
    return watch.update_first_ratings(spark, fresh_dir(spark, "first-ratings"), log_dir=source_dir, file_glob=TOPIC_LOG_FILE)


def publish_topics(spark: SparkSession, source_dir: str, max_ratings: int | None = None) -> DataFrame:
    """Publish every movies row and the ratings rows as JSON messages to a new log."""
    log_dir = fresh_dir(spark, "topics")
    topics.publish_topic(read_raw(spark, source_dir, "movies"), "movies", log_dir)
    topics.publish_topic(read_raw(spark, source_dir, "ratings"), "ratings", log_dir, max_rows=max_ratings)
    return topics.read_log(spark, log_dir).select("topic", F.col("value").cast("string").alias("value"))


def topic_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish catalog and ratings to a new log, stream them back, return the ratings table."""
    log_dir = fresh_dir(spark, "topics")
    topics.publish_topic(read_raw(spark, source_dir, "movies"), "movies", log_dir)
    topics.publish_topic(read_raw(spark, source_dir, "ratings"), "ratings", log_dir)
    namespace, _ = _ingest(spark, log_dir, None)
    return spark.table(f"{namespace}.streamed_ratings")


# ---------------------------------------------------------------- files


def csv_typed_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write tags as a CSV folder and read them back under the declared schema."""
    out = fresh_dir(spark, "tags-csv")
    csv.csv_sink(read_raw(spark, source_dir, "tags"), out)
    return csv.csv_scan_typed(spark, out, TAGS)


def land_raw_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the six raw inputs unchanged under a new bronze/raw prefix."""
    return publish.land_raw_files(spark, source_dir, fresh_dir(spark, "landing"))


def publish_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the layers, then copy every layer table to a second root."""
    root = _stored_layers(spark, source_dir)
    return publish.publish_layers(spark, root, fresh_dir(spark, "published"))


def scheduled_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land raw files, publish both topics, then build the SQL models."""
    root = fresh_dir(spark, "flow")
    return flow.scheduled_flow(spark, source_dir, root, f"{root}/topics", unique_name("flow"))


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    at: dt.datetime | None = None,
    as_of_year: int | None = None,
    dst_root: str | None = None,
) -> DataFrame:
    """Build and publish all layers, then write the report, the serving extracts and the chart series."""
    target = dst_root or fresh_dir(spark, "published")
    return flow.full_refresh(spark, source_dir, fresh_dir(spark, "layers"), target, as_of_year or current_year(), at)


# ---------------------------------------------------------------- tag analytics


def popular_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 normalised user tags applied to the most distinct movies."""
    return tags.popular_tags(layers.silver_frames(spark, source_dir)["tags"])


def genome_top_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most relevant genome tags of each movie with genome scores."""
    return tags.genome_top_tags(read_raw(spark, source_dir, "genome_scores"), read_raw(spark, source_dir, "genome_tags"))


def links_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """External-id coverage of the catalog and tmdb ids shared by several movies."""
    return quality.links_coverage(read_raw(spark, source_dir, "movies"), read_raw(spark, source_dir, "links"))


def rating_activity_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings, their mean and distinct raters per calendar year of rating."""
    ratings = layers.silver_frames(spark, source_dir)["ratings"]
    return aggregates.rating_activity_by_year(ratings)


def genome_tag_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per genome tag: movies scored, movies where it is relevant, mean relevance."""
    scores, names = read_raw(spark, source_dir, "genome_scores"), read_raw(spark, source_dir, "genome_tags")
    return tags.genome_tag_coverage(scores, names)


def most_active_users(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` users with the most rating rows, with their rating profile."""
    profile = aggregates.user_rating_profile(read_raw(spark, source_dir, "ratings"))
    order = [F.col("rating_rows").desc(), F.col("userId").asc()]
    top = ranking.top_k(profile, order, k).select("position", "userId", "rating_rows", "num_ratings", "avg_rating", "movies")
    return top.orderBy("position")


def tag_genre_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each genre, the five normalised user tags applied most often to its movies."""
    movie_genres = unnest_valid_genres(read_raw(spark, source_dir, "movies").select("movieId", "genres"))
    return tags.tag_genre_affinity(layers.silver_frames(spark, source_dir)["tags"], movie_genres)


def movie_tag_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per movie, its user tags with their uses, beside its ten most relevant genome tags."""
    inputs = [read_raw(spark, source_dir, name) for name in ("tags", "genome_scores", "genome_tags")]
    return tags.movie_tag_summary(*inputs)


# ---------------------------------------------------------------- viewers and data quality


def genre_rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How ratings spread over the star values, per genre and year of rating."""
    return viewers.genre_rating_distribution(read_raw(spark, source_dir, "movies"), read_raw(spark, source_dir, "ratings"))


def viewer_genre_preferences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much and how well each user rates each genre, compared with all they rate."""
    return viewers.viewer_genre_preferences(read_raw(spark, source_dir, "movies"), read_raw(spark, source_dir, "ratings"))


def trending_movies(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Per month, the ``k`` movies that gained the most raters over the month before."""
    return viewers.trending_movies(read_raw(spark, source_dir, "movies"), read_raw(spark, source_dir, "ratings"), k)


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values, repeated keys, unknown references and values out of range in the raw tables."""
    return quality.data_quality_report({name: read_stored(spark, source_dir, name) for name in PROFILED_INPUTS})


# ---------------------------------------------------------------- recommendations


def rating_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's latest rated movie with its rating and the prediction learned from everything else."""
    return recommend.rating_predictions(read_raw(spark, source_dir, "ratings"))


def movie_recommendations(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """For every user, the ``k`` unrated catalog movies with the highest predicted rating."""
    return recommend.movie_recommendations(read_raw(spark, source_dir, "movies"), read_raw(spark, source_dir, "ratings"), k)


def similar_movies(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """For every movie with genome scores, the ``k`` movies most like it."""
    return related.similar_movies(read_raw(spark, source_dir, "genome_scores"), k)


def movies_liked_together(spark: SparkSession, source_dir: str, min_rating: float = 4.0, min_users: int = 50) -> DataFrame:
    """Pairs of movies that many of the same users like, and how much more often than chance."""
    return related.movies_liked_together(read_raw(spark, source_dir, "ratings"), min_rating, min_users)


def merge_duplicate_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog movies that are the same film under different ids, with their ratings combined."""
    return related.merge_duplicate_movies(*[read_raw(spark, source_dir, name) for name in ("movies", "links", "ratings")])


# ---------------------------------------------------------------- users over time


def viewing_sessions(spark: SparkSession, source_dir: str, gap: int = 1800) -> DataFrame:
    """Each user's ratings in sittings, which a pause of more than ``gap`` seconds ends."""
    return viewing.viewing_sessions(read_raw(spark, source_dir, "ratings"), gap)


def rating_before_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every tag with the last rating that its user had given the movie by then."""
    return viewing.rating_before_tag(read_raw(spark, source_dir, "tags"), read_raw(spark, source_dir, "ratings"))


def monthly_reach(spark: SparkSession, source_dir: str, spans: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Different users who rated in the last 1, 3 and 12 months, for every month, from stored monthly summaries."""
    path = fresh_dir(spark, "monthly-summaries")
    viewing.monthly_summaries(read_raw(spark, source_dir, "ratings")).write.parquet(path)
    return viewing.reach(spark.read.parquet(path), spans)


def viewer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the users who began rating in a month, how many still rate in each later month."""
    return viewing.viewer_retention(read_raw(spark, source_dir, "ratings"))


# ---------------------------------------------------------------- upkeep of stored layers


def erase_users(spark: SparkSession, source_dir: str, user_ids: list[int] | None = None) -> DataFrame:
    """Build and publish all layers, then erase everything these users contributed from both places.

    Without ``user_ids``, the user with the most ratings is erased.
    """
    roots = {"stored": fresh_dir(spark, "layers"), "published": fresh_dir(spark, "published")}
    layers.build_layers(spark, source_dir, roots["stored"])
    publish.publish_layers(spark, roots["stored"], roots["published"])
    if user_ids is None:
        user_ids = upkeep.most_active_user(read_raw(spark, source_dir, "ratings"))
    return upkeep.erase_users(spark, roots, user_ids)
