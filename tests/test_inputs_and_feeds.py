"""Inputs as stored, feed files, message decoding and link coverage on hand-written rows."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans.profile import _row_counts, profile_files
from reelhouse.plans.publish import land_raw_files
from reelhouse.plans.quality import links_coverage
from tests.conftest import data_dir


def test_inputs_keep_columns_that_no_schema_declares(spark, tmp_path):
    source = str(tmp_path / "raw")
    movies = spark.createDataFrame([(1, "One (2001)", "Drama", 90.5), (2, "Two (2002)", "Drama", 91.0)], "movieId long, title string, genres string, runtime double")
    movies.write.parquet(f"{source}/movies.parquet")
    land_raw_files(spark, source, str(tmp_path / "landed"), ["movies"])
    landed = spark.read.parquet(str(tmp_path / "landed/bronze/raw/movies"))
    assert landed.schema == spark.read.parquet(f"{source}/movies.parquet").schema
    assert sorted(r["runtime"] for r in landed.collect()) == [90.5, 91.0]


def test_profile_reports_exact_means(spark):
    got = {(r["table_name"], r["column_name"]): r["mean"] for r in jobs.numeric_profile(spark, data_dir("sf0.001")).collect()}
    times = [r[0] for r in spark.read.parquet(data_dir("sf0.001") + "/ratings.parquet").select("timestamp").collect()]
    times = [t for t in times if t is not None]
    assert got["ratings", "timestamp"] == pytest.approx(sum(times) / len(times), rel=1e-14)


@pytest.mark.parametrize(
    ("job", "name", "fields"),
    [
        (jobs.feed_top_movies, "top_movies", ["title", "avg_rating", "num_ratings"]),
        (jobs.feed_tier_distribution, "rating_distribution", ["tier", "count"]),
        (jobs.feed_year_trend, "year_analysis", ["year", "movie_count", "avg_rating", "total_ratings"]),
    ],
)
def test_feeds_write_both_files_in_order(spark, tmp_path, job, name, fields):
    rows = [tuple(r[f] for f in fields) for r in job(spark, data_dir("sf0.001"), out_dir=str(tmp_path)).collect()]
    with open(tmp_path / f"{name}.json") as f:
        assert [tuple(r[c] for c in fields) for r in json.load(f)] == rows
    with open(tmp_path / f"{name}.csv") as f:
        lines = f.read().splitlines()
    assert lines[0] == ",".join(fields) and len(lines) == len(rows) + 1


def _messages(spark, bodies):
    return spark.createDataFrame([(b.encode(),) for b in bodies], "value binary")


def test_ids_shared_with_unknown_movies_are_not_shared_in_the_catalog(spark):
    movies = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "movieId long")
    links = spark.createDataFrame(
        [(1, 10, 100), (2, 20, 200), (3, 30, 200), (9, 90, 100)], "movieId long, imdbId long, tmdbId long"
    )
    assert tuple(links_coverage(movies, links).first()) == (4, 3, 3, 3, 1, 2)


def test_year_and_layer_can_be_chosen(spark, tmp_path):
    source, root = data_dir("sf0.001"), str(tmp_path / "layers")
    assert max(r["year"] for r in jobs.year_stats(spark, source, as_of_year=1999).collect()) <= 1999
    built = jobs.build_all_layers(spark, source, layer="bronze", root=root).collect()
    assert {r["layer"] for r in built} == {"bronze"}
    assert os.listdir(root) == ["bronze"]


def test_csv_files_without_quotes_are_counted_in_several_tasks(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "numbers.csv").write_text("a,b\n" + "1,2\n" * 50_000)
    (folder / "texts.csv").write_text('a,b\n1,"two\nlines"\n2,x\n')
    (folder / "empty.csv").write_text("a,b\n")
    (folder / "note.txt").write_text("a,b\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        got = {r["file_name"]: r["row_count"] for r in profile_files(spark, str(folder)).collect()}
        tasks = spark.read.csv(str(folder / "numbers.csv")).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {"numbers.csv": 50_000, "texts.csv": 2, "empty.csv": 0, "note.txt": None}
    assert tasks >= 4


def test_csv_files_with_quotes_are_counted_in_several_tasks(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    # Made-up rows: line breaks, commas and doubled quotes inside quotes, and a stray quote outside.
    rows = '1,"two\nlines, ""a"",\n\n"\n2,5" wide\n"3\n",""\n\n4,x\n'
    (folder / "texts.csv").write_text("a,b\n" + rows * 5_000)
    (folder / "open.csv").write_text('a,b\n1,x\n2,"never closed\n3,y\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    status = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("count-quoted", "count")
    try:
        counted = _row_counts(spark, [str(folder / "texts.csv"), str(folder / "open.csv")]).collect()
        stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("count-quoted") for s in status.getJobInfo(j).stageIds]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {r["path"].rsplit("/", 1)[-1]: r["row_count"] for r in counted} == {"texts.csv": 20_000, "open.csv": 2}
    # Both scans, for quotes and for rows, read the file in pieces.
    assert sum(s.numTasks >= 10 for s in stages if s) >= 2
