"""Message rates and first-rating alerts across several arrivals; all messages are made up for the tests."""

from __future__ import annotations

import json

from reelhouse.streaming.watch import message_rates, update_first_ratings, update_message_rates

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, seconds double"


def _message(offset, movie, seconds, partition=0, rating=4.0):
    body = json.dumps({"userId": offset, "movieId": movie, "rating": rating, "timestamp": 5})
    return (None, body.encode(), "ratings", partition, offset, seconds)


def _arrive(spark, log, messages):
    rows = spark.createDataFrame(messages, SCHEMA).selectExpr("* except (seconds)", "timestamp_seconds(seconds) AS timestamp", "0 AS timestampType")
    rows.coalesce(1).write.mode("append").parquet(log)


def test_late_messages_count_in_their_window_after_a_restart(spark, tmp_path):
    log, root = str(tmp_path / "log"), str(tmp_path / "state")
    _arrive(spark, log, [_message(0, 1, 0.0), _message(1, 1, 119.999), _message(2, 1, 120.0), _message(3, 1, -0.5, rating=None)])
    assert update_message_rates(spark, root, 2, log_dir=log).count() == 3
    _arrive(spark, log, [_message(4, 1, 60.0), (None, b'{"userId": 4, "mo', "ratings", 0, 5, 500.0)])
    update_message_rates(spark, root, 2, log_dir=log)
    update_message_rates(spark, root, 2, log_dir=log)
    got = {(r["seconds"], r["message_count"], r["unusable_count"]) for r in message_rates(spark, root).selectExpr("*", "unix_seconds(window_start) AS seconds").collect()}
    assert got == {(-120, 1, 1), (0, 3, 0), (120, 1, 0), (480, 1, 1)}


def test_a_movie_is_announced_once(spark, tmp_path):
    log, root = str(tmp_path / "log"), str(tmp_path / "state")
    _arrive(spark, log, [_message(0, 7, 0.0, rating=None), _message(2, 7, 0.0), _message(1, 7, 9.0), _message(0, 8, 0.0, partition=1)])
    first = sorted(tuple(r)[:3] for r in update_first_ratings(spark, root, log_dir=log).collect())
    assert first == [(7, 0, 1), (8, 1, 0)]
    _arrive(spark, log, [_message(1, 7, 9.0), _message(5, 8, 0.0), _message(6, 9, 0.0), _message(7, 9, 0.0)])
    for _ in range(2):
        again = sorted(tuple(r)[:3] for r in update_first_ratings(spark, root, log_dir=log).collect())
        assert again == [*first, (9, 0, 6)]
