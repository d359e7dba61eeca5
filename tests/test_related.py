"""Same films, similar movies and movies liked together against plain Python versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from reelhouse.plans import related
from tests.conftest import assert_same_rows

RATINGS = "userId long, movieId long, rating double, timestamp long"
NAN = float("nan")


@pytest.mark.parametrize("block, part, matrix", [(1000, 8192, 2048), (7, 40, 16)])
def test_pairs_liked_together_equal_counting_by_hand(spark, monkeypatch, block, part, matrix):
    monkeypatch.setattr(related, "BLOCK_MOVIES", block)
    monkeypatch.setattr(related, "PART_USERS", part)
    monkeypatch.setattr(related, "MATRIX_USERS", matrix)
    rng = random.Random(4)
    rows = [(rng.randint(1, 150), int(40 * rng.random() ** 2), rng.choice([None, NAN, 2.0, 4.0, 5.0]), 0) for _ in range(4000)]
    # One user likes every movie, and rated each of them twice.
    rows += [(999, m, 5.0, t) for m in range(40) for t in (1, 2)]
    likes = defaultdict(set)
    for user, movie, rating, _ in rows:
        if rating is not None and rating >= 4:
            likes[movie].add(user)
    n = len(set().union(*likes.values()))
    expected = []
    for a, b in combinations(sorted(likes), 2):
        both = len(likes[a] & likes[b])
        if both >= 10:
            expected.append((a, b, both, len(likes[a]), len(likes[b]), both * n / (len(likes[a]) * len(likes[b]))))
    got = related.movies_liked_together(spark.createDataFrame(rows, RATINGS), min_users=10)
    assert len(expected) > 50
    assert_same_rows([tuple(r) for r in got.collect()], expected)
    assert related.movies_liked_together(spark.createDataFrame([], RATINGS)).isEmpty()


def test_likes_travel_once_for_each_pair_of_blocks_that_a_user_likes():
    lists = pa.array([[1, 2, 3], [2], [5, 1]], pa.list_(pa.int64()))
    batch = pa.RecordBatch.from_arrays([lists], ["movies"])
    rows = [part.slice(i, 1) for part in related._likes_by_blocks(50, 2)(iter([batch])) for i in range(part.num_rows)]
    # A user with n likes is in at most n * (n + 1) / 2 rows, however many blocks there are.
    assert len(rows) <= 6 + 1 + 3
    pairs = [tuple(x.values()) for r in rows for x in related._both_liked(1, 2)(pa.Table.from_batches([r])).to_pylist()]
    assert sorted(pairs) == [(1, 2, 1), (1, 3, 1), (1, 5, 1), (2, 3, 1)]


@pytest.mark.parametrize("block", [1000, 6])
def test_similar_movies_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(related, "BLOCK_MOVIES", block)
    rng = random.Random(2)
    profiles = {m: [round(rng.random(), 4) for _ in range(12)] for m in range(40)}
    profiles[41] = profiles[42] = profiles[43] = profiles[7]
    profiles[50] = [0.0] * 12
    rows = [(m, t, x) for m, p in profiles.items() for t, x in enumerate(p)] + [(51, 1, NAN), (51, 2, None), (7, 900, None)]
    del profiles[50]

    def cosine(a, b):
        return round(sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(x * x for x in b)), 12)

    expected = []
    for m, p in profiles.items():
        best = sorted((-cosine(p, q), o) for o, q in profiles.items() if o != m)[:5]
        expected += [(m, i + 1, o, -s) for i, (s, o) in enumerate(best)]
    schema = "movieId long, tagId long, relevance double"
    got = related.similar_movies(spark.createDataFrame(rows, schema), 5)
    assert_same_rows([tuple(r) for r in got.collect()], expected)
    few = related.similar_movies(spark.createDataFrame([(1, 1, 0.5), (2, 1, 0.1), (2, 2, 0.1), (3, 1, 0.0)], schema))
    assert sorted((r["movieId"], r["similar_movieId"]) for r in few.collect()) == [(1, 2), (2, 1)]
    assert related.similar_movies(spark.createDataFrame([], schema)).isEmpty()


def test_films_are_joined_over_chains_of_ids_and_titles(spark):
    movies = [
        (1, "Heat (1995)"), (2, "Blaze (1990)"), (3, " HEAT  (1995)"), (3, " HEAT  (1995)"), (4, "Other (1995)"), (5, "Heat"),
        (6, "Heat"), (7, " (1995)"), (8, "(1995)"), (9, "Lone (2001)"), (10, "Blaze (1991)"),
    ]
    links = [(1, 100, None), (2, 200, 7), (3, 300, 7), (4, 400, None), (5, 500, None), (9, 900, 8), (77, 900, 9), (10, 999, 9)]
    ratings = [(1, 1, 4.0, 0), (1, 1, 4.0, 0), (2, 2, 1.0, 0), (2, 3, NAN, 0), (3, 9, None, 0), (3, 77, 5.0, 0), (4, 4, 2.0, 0)]
    got = related.merge_duplicate_movies(
        spark.createDataFrame([(*m, "") for m in movies], "movieId long, title string, genres string"),
        spark.createDataFrame(links, "movieId long, imdbId long, tmdbId long"),
        spark.createDataFrame(ratings, RATINGS),
    )
    rows = {r["movieId"]: (r["film_id"], r["avg_rating"], r["num_ratings"]) for r in got.collect()}
    assert got.count() == len(rows) == 10
    assert rows.pop(4) == (4, 2.0, 1)
    assert all(rows.pop(m) == (1, 3.0, 3) for m in (1, 2, 3))
    assert rows == {m: (m, None, 0) for m in (5, 6, 7, 8, 9, 10)}
