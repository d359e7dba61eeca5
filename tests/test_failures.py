"""Failure and skip rules of the layered pipeline, publishing, registration and the flow."""

from __future__ import annotations

import pytest

from reelhouse.plans import flow, layers, publish
from reelhouse.session import fresh_dir, unique_name
from reelhouse.sources.files import path_exists
from tests.conftest import data_dir


def test_missing_layer_is_skipped_when_publishing(spark):
    root = fresh_dir(spark, "test-layers")
    layers.build_layers(spark, data_dir("sf0.001"), root, "bronze")
    dst = fresh_dir(spark, "test-published")
    out = publish.publish_layers(spark, root, dst, ["bronze", "silver"], prefix="copy")
    rows = {(r["layer"], r["table_name"]): r["row_count"] for r in out.collect()}
    assert set(rows) == {("bronze", "movies"), ("bronze", "ratings"), ("bronze", "tags")}
    assert spark.read.parquet(f"{dst}/copy/bronze/ratings").count() == rows[("bronze", "ratings")]
    assert not path_exists(spark, f"{dst}/copy/silver")


def test_silver_fails_without_bronze_and_stops_later_layers(spark):
    root = fresh_dir(spark, "test-layers")
    with pytest.raises(Exception):
        layers.build_layers(spark, data_dir("sf0.001"), root, "silver")
    with pytest.raises(Exception):
        layers.build_layers(spark, data_dir("sf0.001"), root, "gold")
    assert not path_exists(spark, f"{root}/gold")
    with pytest.raises(ValueError):
        layers.build_layers(spark, data_dir("sf0.001"), root, "platinum")


def test_flow_stops_at_the_first_failed_step(spark):
    root = fresh_dir(spark, "test-flow")
    with pytest.raises(flow.FlowStepFailed, match="land_raw_files"):
        flow.scheduled_flow(spark, f"{root}/no-such-input", root, f"{root}/topics", unique_name("flow"))
    assert not path_exists(spark, f"{root}/topics")


def test_reruns_with_the_same_time_give_identical_tables(spark):
    import datetime as dt

    at = dt.datetime(2027, 1, 1, 0, 0, 0, 1)
    first, second = fresh_dir(spark, "test-layers"), fresh_dir(spark, "test-layers")
    for root in (first, second):
        layers.build_layers(spark, data_dir("sf0.001"), root, "all", at)
    for layer, table in [("bronze", "movies"), ("silver", "tags"), ("gold", "movie_analytics"), ("gold", "genre_stats")]:
        a = spark.read.parquet(layers.layer_path(first, layer, table))
        b = spark.read.parquet(layers.layer_path(second, layer, table))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    stamp = spark.read.parquet(layers.layer_path(first, "bronze", "movies")).select("_ingestion_timestamp").distinct().collect()
    assert [r[0] for r in stamp] == ["2027-01-01T00:00:00.000001"]


def test_genre_tables_are_written_empty_and_typed_when_no_genre_is_valid(spark, tmp_path):
    from pyspark.sql import functions as F

    src = str(tmp_path / "src")
    base = data_dir("sf0.001")
    movies = spark.read.parquet(f"{base}/movies.parquet")
    # First a normal run, so that older genre rows exist.
    root = fresh_dir(spark, "test-layers")
    layers.build_layers(spark, base, root, "all")
    assert spark.read.parquet(layers.layer_path(root, "gold", "movie_genres")).count() > 0
    # Then a catalog whose genres are all missing or the no-genres marker.
    no_genres = F.when(F.col("movieId") % 2 == 0, F.lit("(no genres listed)")).otherwise(F.lit(None))
    movies.withColumn("genres", no_genres).write.parquet(f"{src}/movies.parquet")
    for t in ("ratings", "tags"):
        spark.read.parquet(f"{base}/{t}.parquet").write.parquet(f"{src}/{t}.parquet")
    out = {r["table_name"]: r["row_count"] for r in layers.build_layers(spark, src, root, "all").collect()}
    assert out["movie_genres"] == 0 and out["genre_stats"] == 0
    bridge = spark.read.parquet(layers.layer_path(root, "gold", "movie_genres"))
    stats = spark.read.parquet(layers.layer_path(root, "gold", "genre_stats"))
    assert bridge.count() == 0 and stats.count() == 0
    assert bridge.columns == ["movieId", "genre", "title", "year", "avg_rating", "num_ratings"]
    assert dict(stats.dtypes) == {"genre": "string", "avg_genre_rating": "double", "total_movies": "bigint", "total_ratings": "bigint"}
