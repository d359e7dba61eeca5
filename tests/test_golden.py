"""Golden values on a small hand-made catalog.

The rows below are made up for the test.  They sit on the tier edges (2.5,
3.5, 4.2), hold null, empty and marker genres, titles with quotes, commas,
trailing spaces and no year, unrated movies, null ratings, a null timestamp
and a rating of a movie missing from the catalog.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import aggregates, ranking
from reelhouse.plans import layers, models, reports, variants
from reelhouse.schemas import MOVIES, RATINGS
from reelhouse.sources.csv import csv_scan_typed

MOVIES_CSV = """movieId,title,genres
1,Paper Moonrise (1995),Adventure|Comedy
2,"Harbor, The (1995)",Drama
3,"Say ""Salt"", Bo (Sel) (2001)",Comedy|Drama
4,No Year Here,Drama
5,"Trailing Space (1999) ",Comedy
6,Never Rated (2001),Drama
7,Blank Slate (1899),(no genres listed)
8,Echo (2026),Comedy||Comedy
9,Null Genre (1900),
10,Unseen (1950),Western
"""

RATINGS_CSV = """userId,movieId,rating,timestamp
1,1,4.0,0
2,1,4.0,86399
3,1,4.0,86400
4,1,4.5,951782400
5,1,4.5,4102444800
1,2,3.5,1000000000
1,3,2.0,1000000001
1,3,3.0,1000000002
2,4,5.0,1000000003
2,5,3.0,
3,5,,1000000005
3,7,4.0,1000000006
4,8,0.5,1000000007
4,9,,1000000008
5,99,5.0,1000000009
"""

AT = dt.datetime(2027, 1, 2, 3, 4, 5)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    (d / "movies.csv").write_text(MOVIES_CSV)
    (d / "ratings.csv").write_text(RATINGS_CSV)
    movies = csv_scan_typed(spark, str(d / "movies.csv"), MOVIES)
    ratings = csv_scan_typed(spark, str(d / "ratings.csv"), RATINGS)
    return movies, ratings


@pytest.fixture(scope="module")
def gold(inputs):
    movies, ratings = inputs
    silver = layers.silver_movies(layers.bronze(movies, AT))
    return layers.gold_movie_analytics(silver, layers.silver_ratings(ratings))


def by_id(df, *cols):
    return {r["movieId"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_csv_quotes_and_years(gold):
    got = by_id(gold, "title", "title_clean", "year")
    assert got[3] == ('Say "Salt", Bo (Sel) (2001)', 'Say "Salt", Bo (Sel)', "2001")
    assert got[2] == ("Harbor, The (1995)", "Harbor, The", "1995")
    assert got[4][2] is None and got[5] == ("Trailing Space (1999) ", "Trailing Space (1999) ", None)
    assert got[7][2] == "1899"


def test_gold_values_and_tiers(gold):
    expected = {
        1: (4.2, 5, "High"),
        2: (3.5, 1, "Medium"),
        3: (2.5, 2, "Low"),
        4: (5.0, 1, "Top"),
        5: (3.0, 1, "Medium"),
        6: (0.0, None, None),
        7: (4.0, 1, "High"),
        8: (0.5, 1, "Low"),
        9: (0.0, 0, None),
        10: (0.0, None, None),
    }
    assert by_id(gold, "avg_rating", "num_ratings", "rating_tier") == expected
    row = gold.where("movieId = 1").first()
    assert row["_ingestion_timestamp"] == "2027-01-02T03:04:05.000000"
    assert row["genres_array"] == ["Adventure", "Comedy"]
    assert gold.where("movieId = 9").first()["genres_array"] is None
    assert gold.where("movieId = 8").first()["genres_array"] == ["Comedy", "", "Comedy"]


def test_variant_categories(spark, inputs):
    movies, ratings = inputs
    rated = by_id(variants.batch_analytics_rated(movies, ratings), "rating_category")
    every = by_id(variants.batch_analytics_all(movies, ratings), "rating_category", "num_ratings")
    assert set(rated) == {1, 2, 3, 4, 5, 7, 8, 9}
    assert [rated[i][0] for i in (1, 2, 3, 4, 5, 7, 8, 9)] == ["High", "Medium", "Low", "High", "Medium", "High", "Low", "Low"]
    assert every[6] == ("Unknown", None) and every[9] == ("Unknown", 0) and every[10] == ("Unknown", None)
    silver_model = by_id(models.model_silver_ratings(spark, movies, ratings), "rating_count")
    assert {k: v[0] for k, v in silver_model.items()} == {1: 5, 2: 1, 3: 2, 4: 1, 5: 1, 6: 0, 7: 1, 8: 1, 9: 0, 10: 0}
    cmp = by_id(variants.analytics_variant_comparison(movies, ratings, 2), "tier_layered", "category_batch", "category_all", "category_model")
    assert cmp[1] == ("High", "High", "High", "High")
    assert cmp[6] == (None, None, "Unknown", None)
    assert cmp[9] == (None, "Low", "Unknown", None)
    assert cmp[4] == ("Top", "High", "High", None)


def test_bridge_and_genre_stats(gold):
    bridge = layers.movie_genres_from_analytics(gold)
    counts = {r["movieId"]: r["n"] for r in bridge.groupBy("movieId").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 2, 2: 1, 3: 2, 4: 1, 5: 1, 6: 1, 8: 2, 10: 1}
    stats = {r["genre"]: (round(r["avg_genre_rating"], 6), r["total_movies"], r["total_ratings"]) for r in aggregates.genre_stats(bridge).collect()}
    assert stats == {"Adventure": (4.2, 1, 5), "Comedy": (2.14, 4, 10), "Drama": (2.75, 4, 4), "Western": (0.0, 1, 0)}


def test_year_statistics(gold):
    pandas_like = {r["year"]: (r["movie_count"], round(r["avg_rating"], 6), r["total_ratings"]) for r in reports.year_stats(gold, 2027).collect()}
    assert pandas_like == {1900: (1, 0.0, 0), 1950: (1, 0.0, 0), 1995: (2, 3.85, 6), 2001: (2, 1.25, 2), 2026: (1, 0.5, 1)}
    sql_like = {r["year"]: (r["movie_count"], round(r["avg_rating"], 6), r["total_ratings"]) for r in reports.year_stats_sql(gold).collect()}
    assert sql_like == {"1900": (1, 0.0, 0), "1950": (1, 0.0, None), "1995": (2, 3.85, 6), "2001": (2, 1.25, 2)}
    trend = [r["year"] for r in reports.recent_year_trend(gold, 2027).collect()]
    assert trend == [1995, 2001, 2026]


def test_tier_reports(gold):
    stats = {r["rating_tier"]: (round(r["avg_rating"], 6), r["total_ratings"]) for r in aggregates.tier_stats(gold).collect()}
    assert stats == {"Low": (1.5, 3), "Medium": (3.25, 2), "High": (4.1, 6), "Top": (5.0, 1), None: (0.0, 0)}
    dist = [tuple(r) for r in reports.tier_distribution(gold).collect()]
    assert dist == [(1, "Low", 2), (2, "Medium", 2), (3, "High", 2), (4, "Top", 1)]
    sql = [tuple(r) for r in reports.tier_distribution_sql(gold).collect()]
    assert sql == [(1, "High", 2), (2, "Low", 2), (3, "Medium", 2), (4, "Top", 1), (5, None, 3)]
    share = {r["rating_tier"]: r["percent"] for r in reports.tier_share(gold).collect()}
    assert share == {"Low": 29, "Medium": 29, "High": 29, "Top": 14}
    no_top = reports.tier_distribution(gold.where("movieId <> 4")).collect()
    assert [(r["rating_tier"], r["count"]) for r in no_top][-1] == ("Top", 0)
    assert "Top" not in [r["rating_tier"] for r in reports.tier_distribution_sql(gold.where("movieId <> 4")).collect()]


def test_rankings(gold):
    top = [(r["position"], r["movieId"]) for r in ranking.top_movies(gold, 2, 100).collect()]
    assert top == [(1, 1), (2, 3)]
    feed = reports.feed_top_movies(gold, k=20, min_ratings=1).collect()
    assert [r["title"] for r in feed][:2] == ["No Year Here", "Paper Moonrise (1995)"]
    rev = ranking.reverse_ranking(reports.feed_top_movies(gold, k=20, min_ratings=1)).collect()
    assert [r["title"] for r in rev][-1] == "No Year Here" and rev[0]["position"] == 1
    prev = reports.preview_rows(gold, 3).collect()
    assert [(r["position"], r["movieId"]) for r in prev] == [(1, 1), (2, 2), (3, 3)]


def test_sort_by_tier_rules(spark):
    rows = spark.createDataFrame([(1, "Top", 5), (2, "weird", 9), (3, "Low", 7), (4, "high", 1)], "position int, tier string, count bigint")
    out = [(r["position"], r["tier"]) for r in ranking.sort_by_tier(rows).collect()]
    assert out == [(1, "Low"), (2, "Top")]
    unknown = spark.createDataFrame([(1, "b", 5), (2, "a", 9)], "position int, tier string, count bigint")
    assert [(r["position"], r["tier"]) for r in ranking.sort_by_tier(unknown).collect()] == [(1, "b"), (2, "a")]


def test_half_even_rounding(spark):
    from reelhouse.functions.numbers import round_half_even

    df = spark.createDataFrame([(3.125,), (3.135,), (2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got[0] == 3.12 and got[2] == 2.5 and got[3] is None
