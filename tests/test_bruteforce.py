"""Jobs whose rows carry the load time, checked column by column against a
brute-force pandas computation with the load time pinned."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from reelhouse.plans import layers, reports
from tests.conftest import data_dir

AT = dt.datetime(2026, 12, 31, 23, 59, 58, 123456)
STAMP = "2026-12-31T23:59:58.123456"
YEAR = re.compile(r"\s*\(([0-9]{4})\)\Z")
TIERS = [(0.0, 2.5, "Low"), (2.5, 3.5, "Medium"), (3.5, 4.2, "High"), (4.2, 5.0, "Top")]


def _tier(x):
    for lo, hi, name in TIERS:
        if lo < x <= hi:
            return name
    return None


def _year(title):
    m = YEAR.search(title) if title is not None else None
    return m.group(1) if m else None


def _clean(title):
    m = YEAR.search(title) if title is not None else None
    return title[: m.start()] if m else title


def brute_gold(scale, max_rows=None):
    movies = pq.read_table(os.path.join(data_dir(scale), "movies.parquet")).to_pandas()
    ratings = pq.read_table(os.path.join(data_dir(scale), "ratings.parquet")).to_pandas()
    if max_rows is not None:
        ratings = ratings.iloc[:max_rows]
    stats = ratings.groupby("movieId")["rating"].agg(["mean", "count"])  # pandas skips NaN in both
    rows = []
    for m in movies.itertuples(index=False):
        has = m.movieId in stats.index
        avg = stats.at[m.movieId, "mean"] if has else float("nan")
        avg = 0.0 if (avg is None or (isinstance(avg, float) and math.isnan(avg))) else float(avg)
        num = int(stats.at[m.movieId, "count"]) if has else None
        genres = None if m.genres is None else m.genres.split("|")
        rows.append(
            (int(m.movieId), m.title, m.genres, STAMP, genres, _clean(m.title), _year(m.title), avg, num, _tier(avg))
        )
    return rows


def _canon(rows):
    def key(r):
        return tuple("" if v is None else repr(v) for v in r)

    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) else (tuple(v) if isinstance(v, list) else v) for v in r))
    return sorted(out, key=key)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gold_movie_analytics_every_column(spark, scale):
    got = [tuple(r) for r in layers.gold_analytics_from_raw(spark, data_dir(scale), AT).collect()]
    assert _canon(got) == _canon(brute_gold(scale))


def test_capped_gold_every_column(spark):
    got = [tuple(r) for r in layers.gold_analytics_capped(spark, data_dir("odd"), 20000, AT).collect()]
    assert _canon(got) == _canon(brute_gold("odd", 20000))


def test_wide_ranking_and_preview(spark):
    gold = layers.gold_analytics_from_raw(spark, data_dir("odd"), AT)
    expected = sorted((r for r in brute_gold("odd") if r[8] is not None and r[8] >= 50), key=lambda r: (-r[7], r[0]))[:100]
    wide = reports.top_movies_wide(gold, 50, 100).collect()
    assert [r["position"] for r in wide] == list(range(1, len(expected) + 1))
    assert [(r["movieId"], r["avg_rating"], r["num_ratings"], r["_ingestion_timestamp"]) for r in wide] == [
        (e[0], e[7], e[8], STAMP) for e in expected
    ]
    preview = reports.preview_rows(gold, 5).collect()
    assert [r["movieId"] for r in preview] == sorted(r[0] for r in brute_gold("odd"))[:5]


def test_silver_ratings_every_column(spark):
    got = layers.silver_frames(spark, data_dir("odd"), AT)["ratings"].collect()
    raw = pq.read_table(os.path.join(data_dir("odd"), "ratings.parquet")).to_pandas()
    expected = []
    for r in raw.itertuples(index=False):
        ts = None if pd.isna(r.timestamp) else int(r.timestamp)
        when = None if ts is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts)
        rating = None if (r.rating is None or np.isnan(r.rating)) else float(r.rating)
        expected.append((int(r.userId), int(r.movieId), rating, ts, STAMP, when))
    assert _canon([tuple(r) for r in got]) == _canon(expected)
