"""Stored order, extract files, catalog and versioned tables, and streams."""

from __future__ import annotations

import csv
import glob
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import layers, reports
from reelhouse.session import fresh_dir
from reelhouse.sources.raw import head_in_stored_order, read_raw
from reelhouse.tables import versioned
from tests.conftest import assert_same_rows, data_dir, duck_views


def _duck_prefix(scale, n):
    con = duck_views(scale)
    path = os.path.join(data_dir(scale), "ratings.parquet")
    return con.sql(
        f"SELECT file_row_number + 1, userId, movieId, rating, timestamp "
        f"FROM read_parquet('{path}', file_row_number = true) WHERE file_row_number < {n}"
    ).fetchall()


def test_prefix_follows_stored_order_with_many_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = head_in_stored_order(read_raw(spark, data_dir("sf0.01"), "ratings"), 50000).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert_same_rows([tuple(r) for r in got], _duck_prefix("sf0.01", 50000))


def test_prefix_over_several_files_in_name_order(spark, tmp_path):
    ratings = read_raw(spark, data_dir("sf0.001"), "ratings")
    folder = str(tmp_path / "parts")
    ratings.repartitionByRange(3, "userId", "timestamp").write.parquet(folder)
    files = sorted(glob.glob(folder + "/part-*.parquet"))
    import pyarrow.parquet as pq

    stored = [row for f in files for row in pq.read_table(f).to_pylist()]
    df = spark.read.schema(ratings.schema).parquet(folder)
    got = head_in_stored_order(df, 7000).orderBy("position").collect()
    want = stored[:7000]
    assert [r["position"] for r in got] == list(range(1, len(want) + 1))
    assert [(r["userId"], r["movieId"], r["timestamp"]) for r in got] == [(w["userId"], w["movieId"], w["timestamp"]) for w in want]


def test_capped_gold_counts_only_the_prefix(spark):
    capped = layers.gold_analytics_capped(spark, data_dir("odd"), 5000)
    con = duck_views("odd")
    path = os.path.join(data_dir("odd"), "ratings.parquet")
    expected = dict(
        con.sql(
            f"SELECT movieId, count(CASE WHEN NOT isnan(rating) THEN rating END) FROM read_parquet('{path}', file_row_number = true) "
            f"WHERE file_row_number < 5000 GROUP BY movieId"
        ).fetchall()
    )
    for r in capped.select("movieId", "num_ratings").collect():
        assert r["num_ratings"] == expected.get(r["movieId"])


def test_extract_files_are_single_and_ordered(spark):
    gold_root = fresh_dir(spark, "test-layers")
    layers.build_layers(spark, data_dir("sf0.01"), gold_root, "all")
    out = fresh_dir(spark, "test-serving").replace("file:", "")
    counts = {r["extract_name"]: r["row_count"] for r in reports.serving_extracts(spark, layers.layer_path(gold_root, "gold", "movie_analytics"), out, 2027).collect()}
    top = json.loads(open(f"{out}/top_movies.json").read())
    assert len(top) == counts["top_movies"] == 20 and list(top[0]) == ["title", "avg_rating", "num_ratings"]
    ranked = reports.feed_top_movies(spark.read.parquet(layers.layer_path(gold_root, "gold", "movie_analytics"))).collect()
    assert [t["title"] for t in top] == [r["title"] for r in ranked]
    rows = list(csv.reader(io.StringIO(open(f"{out}/year_analysis.csv").read())))
    assert rows[0] == ["year", "movie_count", "avg_rating", "total_ratings"]
    years = [int(r[0]) for r in rows[1:]]
    assert years == sorted(years) and len(years) == counts["year_analysis"]
    tiers = json.loads(open(f"{out}/rating_distribution.json").read())
    assert sorted(t["tier"] for t in tiers) == ["High", "Low", "Medium", "Top"]
    assert [t["count"] for t in tiers] == sorted((t["count"] for t in tiers), reverse=True)
    series = reports.dashboard_data(spark, out, 2027).collect()
    assert [r["label"] for r in series if r["chart"] == "tier_share"] == ["Low", "Medium", "High", "Top"]
    assert [r["label"] for r in series if r["chart"] == "top_movies"][-1] == top[0]["title"]


def test_versions_are_stable_and_failed_loads_leave_none(spark):
    loc = fresh_dir(spark, "test-versioned")
    movies = read_raw(spark, data_dir("sf0.001"), "movies")
    n = movies.count()
    versioned.versioned_replace(movies, loc)
    versioned.versioned_append(movies, loc)
    with pytest.raises(ValueError):
        versioned.versioned_append(movies.withColumn("extra", F.lit(1)), loc)
    bad = movies.withColumn("movieId", F.expr("raise_error('load fails')").cast("bigint"))
    with pytest.raises(Exception):
        versioned.versioned_append(bad, loc)
    v = versioned.versioned_append(movies.withColumn("last_updated", F.current_timestamp()), loc, evolve=True)
    hist = [tuple(r) for r in versioned.table_history(spark, loc).collect()]
    assert [h[0] for h in hist] == [1, 2, v] and v >= 3
    assert [h[3] for h in hist] == [n, 2 * n, 3 * n]
    assert versioned.read_as_of(spark, loc, 1).count() == n
    assert versioned.read_as_of(spark, loc, 2).columns == ["movieId", "title", "genres"]
    current = versioned.read_current(spark, loc)
    assert current.where(F.col("last_updated").isNull()).count() == 2 * n
    with pytest.raises(ValueError):
        versioned.read_as_of(spark, loc, 99)
    versioned.versioned_replace(movies.limit(3), loc)
    assert versioned.read_as_of(spark, loc, 2).count() == 2 * n


def test_stream_equals_batch(spark):
    streamed = jobs.streamed_gold_movie_analytics(spark, data_dir("odd"))
    movies = jobs.decode_movie_messages(spark, data_dir("odd")).select("movieId", "title", "genres")
    ratings = jobs.decode_rating_messages(spark, data_dir("odd"))
    batch = layers.gold_movie_analytics(movies, ratings).select(streamed.columns)
    assert_same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])


def test_results_do_not_depend_on_partitioning(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append([tuple(r) for r in jobs.genre_stats(spark, data_dir("odd")).collect()])
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1])


def test_prefix_of_csv_files_in_stored_order(spark, tmp_path):
    from reelhouse.schemas import RATINGS
    from reelhouse.sources.csv import WRITE_OPTIONS, csv_scan_typed

    ratings = read_raw(spark, data_dir("sf0.001"), "ratings")
    folder = str(tmp_path / "csv_parts")
    ratings.repartitionByRange(4, "userId", "timestamp").write.options(**WRITE_OPTIONS).csv(folder)
    stored = []
    for f in sorted(glob.glob(folder + "/part-*.csv")):
        with open(f, newline="") as fh:
            stored += [(int(r["userId"]), int(r["movieId"]), int(r["timestamp"]) if r["timestamp"] else None) for r in csv.DictReader(fh)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for n in (9000, 2000, 5000):
            got = head_in_stored_order(csv_scan_typed(spark, folder, RATINGS), n).orderBy("position").collect()
            assert [(r["userId"], r["movieId"], r["timestamp"]) for r in got] == stored[:n]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_single_file_sink_replaces_earlier_file(spark, tmp_path):
    from reelhouse.sources.csv import csv_sink_single

    target = str(tmp_path / "out" / "numbers.csv")
    csv_sink_single(spark.range(5).toDF("n"), target, ["n"])
    csv_sink_single(spark.range(3).toDF("n").selectExpr("n * 10 AS n"), target, [F.col("n").desc()])
    assert open(target).read().split() == ["n", "20", "10", "0"]
    assert [name for name in os.listdir(tmp_path / "out") if not name.startswith(".")] == ["numbers.csv"]


def test_profile_lists_other_files_with_size_only(spark, tmp_path):
    from reelhouse.plans.profile import profile_files

    folder = tmp_path / "raw"
    folder.mkdir()
    # Made-up files: a CSV with a quoted line break and a note that is not CSV.
    (folder / "small.csv").write_text('a,b\n1,"x\ny"\n2,z\n')
    (folder / "README.txt").write_text("not a table\n")
    got = {r["file_name"]: tuple(r)[1:] for r in profile_files(spark, str(folder)).collect()}
    assert got["small.csv"][1:] == (2, 2, "a,b")
    assert got["README.txt"][1:] == (None, None, None)
    assert abs(got["README.txt"][0] - 12 / 1048576) < 1e-12


def test_csv_profiles_and_samples(spark, tmp_path):
    from reelhouse.plans.profile import csv_numeric_profile, csv_samples

    folder = tmp_path / "raw"
    folder.mkdir()
    # Made-up files: numbers with a missing value, and text only.
    (folder / "nums.csv").write_text("a,b,c\n1,2.5,x\n3,,y\n5,4.5,z\n")
    (folder / "words.csv").write_text('w\n"p, q"\nr\n')
    prof = {(r["table_name"], r["column_name"]): (r["count"], r["mean"], r["stddev"]) for r in csv_numeric_profile(spark, str(folder)).collect()}
    assert prof[("nums.csv", "a")] == (3, 3.0, 2.0)
    assert prof[("nums.csv", "b")][0] == 2 and prof[("nums.csv", "b")][1] == 3.5
    assert ("words.csv", "w") not in prof
    samples = [(r["file_name"], r["position"], json.loads(r["record"])) for r in csv_samples(spark, str(folder), 2).collect()]
    assert samples == [
        ("nums.csv", 1, {"a": "1", "b": "2.5", "c": "x"}),
        ("nums.csv", 2, {"a": "3", "b": None, "c": "y"}),
        ("words.csv", 1, {"w": "p, q"}),
        ("words.csv", 2, {"w": "r"}),
    ]


def test_empty_append_is_a_version_with_no_rows(spark):
    loc = fresh_dir(spark, "test-versioned")
    movies = read_raw(spark, data_dir("sf0.001"), "movies")
    n = movies.count()
    versioned.versioned_replace(movies, loc)
    v = versioned.versioned_append(movies.where("false"), loc)
    hist = [tuple(r) for r in versioned.table_history(spark, loc).collect()]
    assert hist == [(1, "replace", n, n), (v, "append", 0, n)]
    assert versioned.read_as_of(spark, loc, v).count() == n


def test_csv_words_stay_text_unless_listed(spark, tmp_path):
    from reelhouse.schemas import TAGS
    from reelhouse.sources.csv import csv_scan_typed

    # Made-up tags holding words that some readers treat as missing.
    path = tmp_path / "tags.csv"
    path.write_text('userId,movieId,tag,timestamp\n1,2,NA,3\n1,2,null,4\n1,2,"",5\n1,2,,6\n1,2,ok,7\n')
    plain = [r["tag"] for r in csv_scan_typed(spark, str(path), TAGS).orderBy("timestamp").collect()]
    assert plain == ["NA", "null", "", None, "ok"]
    listed = [r["tag"] for r in csv_scan_typed(spark, str(path), TAGS, na_values=["NA", "null"]).orderBy("timestamp").collect()]
    assert listed == [None, None, "", None, "ok"]


def test_evolving_append_adds_the_column_last(spark):
    import datetime as dt

    at = dt.datetime(2027, 1, 2, 3, 4, 5)
    rows = jobs.append_evolving(spark, data_dir("odd"), at)
    assert rows.columns == ["movieId", "title", "genres", "last_updated"]
    assert dict(rows.dtypes)["last_updated"] == "timestamp"
    movies = read_raw(spark, data_dir("odd"), "movies")
    older = rows.where(F.col("last_updated").isNull()).drop("last_updated")
    newer = rows.where(F.col("last_updated").isNotNull())
    assert older.exceptAll(movies).count() == 0 and movies.exceptAll(older).count() == 0
    assert newer.count() == movies.count()
    assert {r[0] for r in newer.select(F.col("last_updated").cast("string")).distinct().collect()} == {"2027-01-02 03:04:05"}


def test_dashboard_skips_missing_or_empty_extracts(spark, tmp_path):
    out = tmp_path / "serving"
    out.mkdir()
    # Made-up extracts: two tiers only, an empty ranking and no year file.
    (out / "rating_distribution.json").write_text('[{"tier": "Top", "count": 1}, {"tier": "Low", "count": 3}]')
    (out / "top_movies.json").write_text("[]")
    rows = [tuple(r) for r in reports.dashboard_data(spark, str(out), 2027).collect()]
    assert rows == [("tier_share", "Low", 75.0, 1), ("tier_share", "Top", 25.0, 2)]


def test_json_array_extract_round_trip_with_awkward_text(spark, tmp_path):
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

    from reelhouse.sources.extracts import json_array_scan, json_array_sink

    # Made-up titles with quotes, commas, a line break, non-Latin text and a null.
    rows = [(1, 'Say "Salt", Bo', 3.5, 10), (2, "Line\nbreak", None, 0), (3, "東京 café ☕", 4.25, 7), (4, None, 1.0, None)]
    df = spark.createDataFrame(rows, "position int, title string, avg_rating double, num_ratings bigint")
    path = str(tmp_path / "out" / "top.json")
    json_array_sink(df, path, ["position"], ["title", "avg_rating", "num_ratings"])
    parsed = json.loads(open(path, encoding="utf-8").read())
    assert parsed == [
        {"title": 'Say "Salt", Bo', "avg_rating": 3.5, "num_ratings": 10},
        {"title": "Line\nbreak", "avg_rating": None, "num_ratings": 0},
        {"title": "東京 café ☕", "avg_rating": 4.25, "num_ratings": 7},
        {"title": None, "avg_rating": 1.0, "num_ratings": None},
    ]
    schema = StructType(
        [StructField("title", StringType()), StructField("avg_rating", DoubleType()), StructField("num_ratings", LongType())]
    )
    back = [tuple(r) for r in json_array_scan(spark, path, schema).orderBy("position").collect()]
    assert back == [(i + 1, r[1], r[2], r[3]) for i, r in enumerate(rows)]


def test_a_prefix_opens_only_the_files_that_hold_it(spark, tmp_path):
    path = str(tmp_path / "many files")
    spark.range(0, 1000, 1, 50).write.parquet(path)
    table = spark.read.parquet(path)
    for name in sorted(p for p in os.listdir(path) if p.endswith(".parquet"))[4:]:
        with open(os.path.join(path, name), "wb") as broken:
            broken.write(b"not a Parquet file, made so for the test")
    rows = head_in_stored_order(table, 75).collect()
    assert sorted(r["position"] for r in rows) == list(range(1, 76))
    assert sorted(r["id"] for r in rows) == list(range(75))
