"""Erasing users and adding deliveries leave the layers as a full build would make them."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import layers, publish, upkeep
from reelhouse.session import fresh_dir
from reelhouse.sources.files import list_dir
from reelhouse.sources.raw import read_raw
from tests.conftest import assert_same_rows, data_dir

AT = dt.datetime(2024, 5, 1)


def _build(spark, keep=None):
    """Layers built from the rows of the small data set that pass ``keep``."""
    source, root = fresh_dir(spark, "source"), fresh_dir(spark, "layers")
    for name in layers.BRONZE_TABLES:
        rows = read_raw(spark, data_dir("odd"), name)
        (rows if keep is None or "userId" not in rows.columns else keep(name, rows)).write.parquet(f"{source}/{name}.parquet")
    layers.build_layers(spark, source, root, at=AT)
    return root


def _assert_same_layers(spark, got, expected):
    for layer, table in upkeep.STORED_TABLES:
        a, b = (spark.read.parquet(layers.layer_path(root, layer, table)) for root in (got, expected))
        assert a.schema == b.schema
        if layer == "gold":
            assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
        else:
            assert Counter(map(str, a.collect())) == Counter(map(str, b.collect())), (layer, table)


def test_erased_users_leave_no_trace(spark, monkeypatch):
    stored, published = _build(spark), fresh_dir(spark, "published")
    publish.publish_layers(spark, stored, published)
    ratings = read_raw(spark, data_dir("odd"), "ratings")
    users = upkeep.most_active_user(ratings) + [r[0] for r in read_raw(spark, data_dir("odd"), "tags").select("userId").limit(1).collect()]
    roots = {"stored": stored, "published": published}

    # The first run fails while it corrects the gold tables; the second completes it.
    with monkeypatch.context() as patch:
        patch.setattr(upkeep, "build_gold_layer", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.erase_users(spark, roots, users)
    rows = upkeep.erase_users(spark, roots, [*users, -5]).collect()

    expected = _build(spark, lambda _, rows: rows.where(~F.coalesce(F.col("userId").isin(users), F.lit(False))))
    for root in roots.values():
        _assert_same_layers(spark, root, expected)
    assert len(rows) == 18
    assert all(r["rows_after"] < r["rows_before"] for r in rows if (r["location"], r["layer"], r["table_name"]) == ("published", "silver", "ratings"))
    again = upkeep.erase_users(spark, roots, users)
    assert again.where("rows_before <> rows_after").isEmpty()


def test_files_without_erased_rows_are_not_written(spark):
    rows = spark.range(0, 400, 1, 4).selectExpr("id AS userId", "id AS movieId", "4.0D AS rating", "id AS timestamp")
    tags = rows.selectExpr("userId", "movieId", "'a' AS tag", "timestamp")
    source, root = fresh_dir(spark, "source"), fresh_dir(spark, "layers")
    for name, table in {"ratings": rows, "tags": tags, "movies": rows.selectExpr("movieId", "'A (1999)' AS title", "'Drama' AS genres")}.items():
        table.write.parquet(f"{source}/{name}.parquet")
    layers.build_layers(spark, source, root, at=AT)
    path = layers.layer_path(root, "bronze", "ratings")
    spark.read.parquet(path).repartitionByRange(4, "userId").write.parquet(f"{root}/spread")
    layers.replace_parquet(spark.read.parquet(f"{root}/spread"), path)

    def written():
        return {f.name: f.stat().st_ino for f in Path(path).glob("part-*")}

    before = written()
    upkeep.erase_users(spark, {"stored": root}, [7])
    after = written()
    assert len(before) > 1 and before.keys() == after.keys()
    assert sum(before[f] != after[f] for f in before) == 1
    assert spark.read.parquet(path).count() == 399


def test_a_delivery_counts_once_also_after_a_failure(spark, monkeypatch):
    ratings = read_raw(spark, data_dir("odd"), "ratings")
    late = F.coalesce(F.pmod("timestamp", F.lit(3)) == 0, F.lit(False))
    root = _build(spark, lambda name, rows: rows.where(~late) if name == "ratings" else rows)
    for broken in ("move_parts", "replace_parquet", "genre_stats"):
        with monkeypatch.context() as patch:
            patch.setattr(upkeep, broken, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                upkeep.add_ratings(spark, root, ratings.where(late), "may", AT)
    for _ in range(2):
        upkeep.add_ratings(spark, root, ratings.where(late), "may", AT)
    upkeep.add_ratings(spark, root, ratings.limit(0), "nothing", AT)
    _assert_same_layers(spark, root, _build(spark))
    # Delivered rows are in the tables alone, so erasing a user there leaves no copy.
    for layer in ("bronze", "silver"):
        assert not [name for name, *_ in list_dir(spark, f"{root}/deliveries/may/{layer}-ratings") if name.startswith("part-")]
    with pytest.raises(ValueError):
        upkeep.add_ratings(spark, root, ratings, "../may")
