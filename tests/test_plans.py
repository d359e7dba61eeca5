"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from reelhouse import jobs
from tests.conftest import data_dir

JOBS = [
    "gold_movie_analytics",
    "movie_rating_stats",
    "top_movies",
    "top_movies_wide",
    "gold_movie_genres",
    "genre_stats",
    "tier_stats",
    "tier_distribution",
    "year_stats",
    "feed_top_movies",
    "model_silver_ratings",
    "model_gold_genres",
    "analytics_variant_comparison",
    "head_rows",
    "numeric_profile",
    "decode_rating_messages",
    "popular_tags",
    "genome_top_tags",
    "links_coverage",
    "genome_tag_coverage",
    "rating_activity_by_year",
    "most_active_users",
    "tag_genre_affinity",
    "silver_tags",
    "decode_movie_messages",
]


def plan_of(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_pairing_joins(spark, name):
    plan = plan_of(spark, name)
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF", plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["top_movies", "top_movies_wide", "feed_top_movies", "popular_tags", "most_active_users"])
def test_rankings_take_top_k_per_partition(spark, name):
    assert "TakeOrderedAndProject" in plan_of(spark, name)


def test_ratings_scan_is_pruned_and_filtered(spark):
    plan = plan_of(spark, "top_movies")
    scan = [ln for ln in plan.splitlines() if "ratings.parquet" in ln][0]
    assert "ReadSchema: struct<movieId:bigint,rating:double>" in scan
    assert "IsNotNull(movieId)" in scan


def test_ratings_are_pre_aggregated_before_the_shuffle(spark):
    plan = plan_of(spark, "model_silver_ratings")
    assert re.search(r"partial_avg\(nanvl\(rating", plan)
    assert not re.search(r"Exchange hashpartitioning\(movieId#\d+L, \d+\)[^\n]*\n[^\n]*FileScan parquet \[userId", plan)


def test_genome_ranking_limits_each_group_before_the_shuffle(spark):
    plan = plan_of(spark, "genome_top_tags")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _scan_file_counts(df):
    plan = df._jdf.queryExecution().executedPlan()
    final = plan.finalPhysicalPlan() if "Adaptive" in plan.getClass().getName() else plan
    counts = []

    def walk(node):
        metrics = node.metrics()
        if metrics.contains("numFiles"):
            counts.append(int(metrics.apply("numFiles").value()))
        children = node.children().iterator()
        while children.hasNext():
            walk(children.next())
        if "QueryStage" in node.getClass().getName():
            walk(node.plan())

    walk(final)
    return counts


def test_prefix_reads_only_the_files_it_needs(spark, tmp_path):
    from reelhouse.sources.raw import head_in_stored_order

    folder = str(tmp_path / "parts")
    spark.read.parquet(f"{data_dir('sf0.01')}/ratings.parquet").repartition(10).write.parquet(folder)
    head = head_in_stored_order(spark.read.parquet(folder), 1)
    assert [r["position"] for r in head.collect()] == [1]
    # The rows of all ten files are counted once, before; the plan itself reads one file.
    assert _scan_file_counts(head) == [1]
