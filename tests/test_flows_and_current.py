"""The full refresh, and current ratings kept from a stream across restarts."""

from __future__ import annotations

import json

import pytest

from reelhouse import jobs
from reelhouse.plans import flow, publish
from reelhouse.streaming.current import update_current_ratings
from tests.conftest import data_dir


def test_full_refresh_lists_every_output(spark, tmp_path):
    source = data_dir("sf0.001")
    rows = jobs.full_refresh(spark, source, dst_root=str(tmp_path)).collect()
    got = {(r["step"], r["output"]): r["row_count"] for r in rows}
    assert len(rows) == len(got) == 25
    movies = spark.read.parquet(f"{source}/movies.parquet").count()
    assert got["build_all_layers", "gold/movie_analytics"] == got["publish_layers", "gold/movie_analytics"] == movies
    assert spark.read.parquet(str(tmp_path / "gold/movie_analytics")).count() == movies
    assert got["dashboard_data", "tier_share"] == 4


def test_refresh_stops_at_the_first_failure(spark, tmp_path, monkeypatch):
    def broken(*_):
        raise OSError("no space left")

    monkeypatch.setattr(publish, "publish_layers", broken)
    with pytest.raises(flow.FlowStepFailed, match="step publish_layers failed"):
        flow.full_refresh(spark, data_dir("sf0.001"), str(tmp_path / "layers"), str(tmp_path / "out"), 2025)
    assert not (tmp_path / "layers/report").exists()


def _message(offset, user, movie, rating, time, partition=0):
    body = json.dumps({"userId": user, "movieId": movie, "rating": rating, "timestamp": time})
    return (None, body.encode(), "ratings", partition, offset)


def test_current_ratings_do_not_depend_on_arrival(spark, tmp_path):
    # Made-up messages: repeats, ties, a late one, and bodies that hold no rating.
    first = [_message(0, 1, 1, 3.0, 50), _message(1, 1, 1, 4.0, 60), _message(2, 2, 1, 2.0, 10), (None, b'{"userId": 1, "mo', "ratings", 0, 3)]
    second = [_message(4, 1, 1, 1.0, 55), _message(5, 2, 1, 5.0, 10), _message(5, 2, 1, 4.5, 10, 1), _message(6, 3, 9, None, 5), _message(7, 1, 1, 4.0, 60)]
    second.append((None, b'{"userId": 4, "movieId": 1, "rating": NaN, "timestamp": 5}', "ratings", 0, 8))
    schema = "key binary, value binary, topic string, partition int, offset bigint"
    expected = {(1, 1, 4.0, 60), (2, 1, 4.5, 10)}
    for name, arrivals in {"forward": [first, second], "backward": [second, first], "at once": [first + second]}.items():
        log, root = str(tmp_path / name / "log"), str(tmp_path / name / "state")
        for messages in arrivals:
            rows = spark.createDataFrame(messages, schema).selectExpr("*", "timestamp_seconds(0) AS timestamp", "0 AS timestampType")
            rows.write.mode("append").parquet(log)
            current, quarantine = update_current_ratings(spark, root, log_dir=log)
        got = [tuple(r) for r in current.collect()]
        assert len(got) == 2 and set(got) == expected
        assert sorted((r["partition"], r["offset"]) for r in quarantine.collect()) == [(0, 3), (0, 6), (0, 8)]
