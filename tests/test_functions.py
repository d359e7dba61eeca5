"""Column rules checked against plain Python on edge values and on the stored tables."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.functions.text import normalize_tag
from reelhouse.functions.time import epoch_to_date, epoch_to_timestamp
from tests.conftest import data_dir

PY_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def py_tag(tag):
    return None if tag is None else tag.lower().strip(PY_SPACE)


def test_tag_rule_matches_python_on_stored_tags(spark):
    for scale in ("sf0.01", "odd"):
        rows = jobs.silver_tags(spark, data_dir(scale)).select("tag", "tag_clean").collect()
        for r in rows:
            assert r["tag_clean"] == py_tag(r["tag"]), repr(r["tag"])


def test_tag_rule_edges_and_laws(spark):
    # Made-up tags covering the white-space kinds and case rules.
    tags = ["  Dark COMEDY ", "\tNoir\n", " CAFÉ　", "   ", None, "\x1cNA\x1f", "a  b", "Ünïcödé\r\n", ""]
    df = spark.createDataFrame([(t,) for t in tags], "tag string")
    once = df.select("tag", normalize_tag("tag").alias("c"))
    twice = once.select("c", normalize_tag("c").alias("cc")).collect()
    assert all(r["c"] == r["cc"] for r in twice)
    got = {r["tag"]: r["c"] for r in once.collect()}
    assert got["  Dark COMEDY "] == "dark comedy" and got[" CAFÉ　"] == "café"
    assert got["   "] == "" and got[None] is None and got["\x1cNA\x1f"] == "na" and got["a  b"] == "a  b"


def test_epoch_conversions_ignore_session_zone(spark):
    df = spark.createDataFrame([(0,), (86399,), (86400,), (-1,), (None,), (4102444800,)], "n bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(epoch_to_timestamp("n").cast("string"), epoch_to_date("n").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in got] == [
        ("1970-01-01 00:00:00", "1970-01-01"),
        ("1970-01-01 23:59:59", "1970-01-01"),
        ("1970-01-02 00:00:00", "1970-01-02"),
        ("1969-12-31 23:59:59", "1969-12-31"),
        (None, None),
        ("2100-01-01 00:00:00", "2100-01-01"),
    ]


def _whole(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if isinstance(v, float) and (math.isnan(v) or math.isinf(v) or v != math.floor(v)):
        return None
    return int(v)


def _text(v):
    return v if isinstance(v, str) else None


def _number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return None if isinstance(v, float) and math.isnan(v) else float(v)


def _loads(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return {}
    return obj if isinstance(obj, dict) else {}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoders_match_python_json(spark, scale):
    raw = spark.read.parquet(f"{data_dir(scale)}/topic_messages.parquet")
    values = {t: [bytes(r["value"]).decode("utf-8") for r in raw.where(F.col("topic") == t).orderBy("partition", "offset").collect()] for t in ("movies", "ratings")}

    movies = jobs.decode_movie_messages(spark, data_dir(scale)).collect()
    expected = []
    for v in values["movies"]:
        o = _loads(v)
        g = _text(o.get("genres"))
        expected.append((_whole(o.get("movieId")), _text(o.get("title")), g, None if g is None else g.split("|")))
    got = [(r["movieId"], r["title"], r["genres"], r["genres_array"]) for r in movies]
    key = repr
    assert sorted(got, key=key) == sorted(expected, key=key)

    ratings = jobs.decode_rating_messages(spark, data_dir(scale)).collect()
    expected = []
    for v in values["ratings"]:
        o = _loads(v)
        expected.append((_whole(o.get("userId")), _whole(o.get("movieId")), _number(o.get("rating")), _whole(o.get("timestamp"))))
    got = [(r["userId"], r["movieId"], r["rating"], r["timestamp"]) for r in ratings]
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_title_and_genre_rules_match_python_on_stored_movies(spark):
    import re

    year_suffix = re.compile(r"\s*\(([0-9]{4})\)\Z")
    for scale in ("sf0.01", "odd"):
        for r in jobs.silver_movies(spark, data_dir(scale)).collect():
            m = year_suffix.search(r["title"]) if r["title"] is not None else None
            assert r["year"] == (m.group(1) if m else None), repr(r["title"])
            assert r["title_clean"] == (r["title"][: m.start()] if m else r["title"]), repr(r["title"])
            assert r["genres_array"] == (None if r["genres"] is None else r["genres"].split("|"))


def test_epoch_values_beyond_any_timestamp_give_null(spark):
    # Made-up extreme values, as a corrupt message might carry.
    values = [9223372036854775807, -9223372036854775808, 99999999999999999, 253402300799]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = df.select(epoch_to_timestamp("n").cast("string"), epoch_to_date("n").cast("string")).collect()
    assert [tuple(r) for r in got[:3]] == [(None, None)] * 3
    assert tuple(got[3]) == ("9999-12-31 23:59:59", "9999-12-31")


def test_white_space_set_is_unicode_white_space():
    from reelhouse.functions.text import WHITE_SPACE

    assert WHITE_SPACE == PY_SPACE


def test_significant_rounding(spark):
    from reelhouse.functions.numbers import round_significant

    vals = [2.1400000000000006, 3.3333333333333335, 1234567890.123, -4.55555555555, 99999999995.0, 0.0, None, 1e-300]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_significant("x", 10)).collect()]
    assert got[:6] == [2.14, 3.333333333, 1234567890.0, -4.555555556, 100000000000.0, 0.0]
    assert got[6] is None and got[7] == 1e-300
    # Values that differ only in their last bits round to the same figure.
    jitter = spark.createDataFrame([(2.75,), (2.7500000000000004,), (2.7499999999999996,)], "x double")
    assert {r[0] for r in jitter.select(round_significant("x")).collect()} == {2.75}
