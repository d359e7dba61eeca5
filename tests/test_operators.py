"""Building blocks on small made-up frames, including odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.operators import relational as rel
from reelhouse.operators.aggregates import movie_rating_stats


def _movies(spark):
    # Made-up catalog rows: a copy, a null genre list, an unrated movie.
    return spark.createDataFrame(
        [(1, "A (2000)", "Drama|Comedy"), (1, "A (2000)", "Drama|Comedy"), (2, "B", None), (3, "C (1890)", "Drama")],
        "movieId bigint, title string, genres string",
    )


def _ratings(spark):
    # Made-up ratings: a NaN, a null, an orphan movie.
    return spark.createDataFrame(
        [(1, 1, 4.0, 1), (2, 1, float("nan"), 2), (3, 2, None, 3), (4, 9, 5.0, 4), (5, 1, 3.0, 5)],
        "userId bigint, movieId bigint, rating double, timestamp bigint",
    )


def test_joins_keep_movies_as_the_preserved_side(spark):
    movies, stats = _movies(spark), movie_rating_stats(_ratings(spark))
    inner = sorted(tuple(r) for r in rel.join_inner_stats(movies, stats).select("movieId", "num_ratings").collect())
    assert inner == [(1, 2), (1, 2), (2, 0)]
    left = {r["movieId"]: r["num_ratings"] for r in rel.join_left_stats(movies, stats).collect()}
    assert left == {1: 2, 2: 0, 3: None}
    filled = {r["movieId"]: (r["avg_rating"], r["num_ratings"]) for r in rel.lookup_with_default(movies, stats).collect()}
    assert filled == {1: (3.5, 2), 2: (0.0, 0), 3: (0.0, 0)}


def test_unnest_and_projection_helpers(spark):
    movies = _movies(spark)
    genres = rel.unnest_valid_genres(movies).select("movieId", "genre").collect()
    assert sorted(tuple(r) for r in genres) == [(1, "Comedy"), (1, "Comedy"), (1, "Drama"), (1, "Drama"), (3, "Drama")]
    renamed = rel.project_rename(movies, {"title": "name", "movieId": "id"})
    assert renamed.columns == ["name", "id"]
    nested = movies.select(F.struct("movieId", "title").alias("data"))
    assert rel.flatten_struct(nested, "data").columns == ["movieId", "title"]


def test_filters(spark):
    df = spark.createDataFrame(
        [(1, 100, "1999", 1999), (2, None, None, None), (3, 49, "2026", 2026), (4, 50, "1899", 1899)],
        "movieId bigint, num_ratings bigint, year string, year_num bigint",
    )
    def ids(d):
        return sorted(r["movieId"] for r in d.collect())

    assert ids(rel.filter_min_support(df, 50)) == [1, 4]
    assert ids(rel.filter_year_range(df, 1900, 2025)) == [1]
    assert ids(rel.filter_year_text(df, "1900", "2025")) == [1]
    assert ids(rel.filter_not_null(df, "year")) == [1, 3, 4]
    assert ids(rel.filter_recent_years(df, 2027, 50, "year_num")) == [1, 3]
    assert ids(rel.filter_recent_years(df, 2027, 20, "year_num")) == [3]


def test_tier_share_rounds_exact_halves_up(spark):
    from reelhouse.operators.ranking import tier_share

    dist = spark.createDataFrame([("Low", 1), ("Medium", 7), ("High", 0), ("Top", 0)], "rating_tier string, count bigint")
    got = {r["rating_tier"]: r["percent"] for r in tier_share(dist).collect()}
    assert got == {"Low": 13, "Medium": 88, "High": 0, "Top": 0}
    empty = spark.createDataFrame([("Low", 0), ("Top", 0)], "rating_tier string, count bigint")
    assert {r["percent"] for r in tier_share(empty).collect()} == {None}
