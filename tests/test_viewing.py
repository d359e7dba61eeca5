"""Sittings, ratings before tags, reach and table changes against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import viewing
from reelhouse.tables import versioned
from tests.conftest import data_dir, duck_views

RATINGS = "userId long, movieId long, rating double, timestamp long"


def _sittings(rows, gap):
    found = []
    moments = defaultdict(list)
    for user, movie, _, at in rows:
        if at is not None:
            moments[user].append((at, movie))
    for user, events in moments.items():
        events.sort()
        current = [events[0]]
        for event in events[1:]:
            if event[0] - current[-1][0] > gap:
                found.append((user, current))
                current = []
            current.append(event)
        found.append((user, current))
    return sorted((u, e[0][0], e[-1][0], len(e), len({m for _, m in e})) for u, e in found)


@pytest.mark.parametrize("span", [50, 7 * 86400])
def test_sittings_join_across_the_spans_that_tasks_order(spark, monkeypatch, span):
    monkeypatch.setattr(viewing, "SPAN_SECONDS", span)
    rng = random.Random(1)
    rows = [(rng.randint(1, 3), rng.randint(1, 9), rng.choice([None, float("nan"), 4.0]), rng.choice([None, rng.randint(-900, 6000)])) for _ in range(500)]
    # One user rates without a pause for many spans, and one after exactly the longest pause.
    rows += [(4, 1, 3.0, t) for t in range(0, 2000, 29)] + [(5, 1, 3.0, 0), (5, 2, 3.0, 30), (5, 3, 3.0, 61)]
    got = viewing.viewing_sessions(spark.createDataFrame(rows, RATINGS), gap=30)
    assert sorted(map(tuple, got.collect())) == _sittings(rows, 30)
    assert viewing.viewing_sessions(got.sparkSession.createDataFrame([], RATINGS)).isEmpty()


def test_sittings_are_joined_without_the_ratings(spark):
    got = viewing.viewing_sessions(spark.createDataFrame([(1, 2, 3.0, 5), (1, 3, 3.0, 9)], RATINGS))
    assert got.inputFiles() and all("/sittings-" in f for f in got.inputFiles())


def test_reach_is_close_to_exact_counts(spark):
    got = {(str(r["month"]), r["span"]): r["raters"] for r in jobs.monthly_reach(spark, data_dir("sf0.01")).collect()}
    months = duck_views("sf0.01").sql(
        "SELECT DISTINCT userId, date_trunc('month', DATE '1970-01-01' + (floor(timestamp / 86400.0)::INT))::DATE FROM ratings WHERE timestamp IS NOT NULL"
    ).fetchall()
    users = defaultdict(set)
    for user, month in months:
        users[month.year * 12 + month.month - 1].add(user)
    assert len(got) == 3 * len(users)
    errors = []
    for month in users:
        for span in (1, 3, 12):
            exact = len(set().union(*(users.get(month - k, set()) for k in range(span))))
            errors.append(abs(got[f"{month // 12:04d}-{month % 12 + 1:02d}-01", span] / exact - 1))
    assert max(errors) < 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_changes_turn_one_version_into_the_other(spark, tmp_path):
    location = str(tmp_path / "t")
    first = [(1, None), (1, None), (2, "a"), (3, "b ")]
    second = [(1, None), (2, "a"), (2, "a"), (3, "b"), (None, "")]
    for rows in (first, second):
        versioned.versioned_replace(spark.createDataFrame(rows, "copies long, `a.b` string"), location)
    forth = versioned.changes_between(spark, location, 1, 2)
    assert forth.columns == ["change", "copies", "a.b", "copies"]
    table = Counter(first)
    for change, *row, copies in map(tuple, forth.collect()):
        table[tuple(row)] += copies if change == "added" else -copies
    assert +table == Counter(second)
    back = {("added" if c == "removed" else "removed", *rest) for c, *rest in map(tuple, versioned.changes_between(spark, location, 2, 1).collect())}
    assert back == set(map(tuple, forth.collect())) and versioned.changes_between(spark, location, 2, 2).isEmpty()
    with pytest.raises(ValueError, match="version 5 does not exist"):
        versioned.changes_between(spark, location, 1, 5)


def test_versions_with_other_columns_can_be_compared(spark, tmp_path):
    location = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a")], "id long, name string")
    versioned.versioned_replace(rows, location)
    versioned.versioned_append(rows.withColumn("extra", F.lit(5)), location, evolve=True)
    assert list(map(tuple, versioned.changes_between(spark, location, 1, 2).collect())) == [("added", 1, "a", 5, 1)]
