"""Keeping stored layers right: erase users on request, and add newly delivered ratings.

Both change tables that exist already and correct the gold tables after them.
Either can fail halfway and be started again with the same arguments.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.labels import rating_tier
from reelhouse.functions.numbers import nan_to_null
from reelhouse.operators.aggregates import genre_stats
from reelhouse.plans.layers import (
    BRONZE_TABLES,
    GOLD_TABLES,
    bronze,
    build_gold_layer,
    layer_path,
    movie_genres_from_analytics,
    replace_parquet,
    silver_ratings,
)
from reelhouse.sources.files import list_dir, move_parts, path_exists, promote_single_part, staging_dir_for
from reelhouse.sources.raw import ratings_nan_as_null

STORED_TABLES = [("bronze", t) for t in BRONZE_TABLES] + [("silver", t) for t in BRONZE_TABLES] + [("gold", t) for t in GOLD_TABLES]
#: Tables with rows of users.  Bronze comes last: while it holds a user's rows, the erasure is not complete.
USER_TABLES = [("silver", "ratings"), ("silver", "tags"), ("bronze", "tags"), ("bronze", "ratings")]


def most_active_user(ratings: DataFrame) -> list[int]:
    """The user with the most rating rows, the smaller id on a tie; nobody if there are no ratings."""
    top = ratings.groupBy("userId").count().orderBy(F.col("count").desc(), "userId").limit(1)
    return [r["userId"] for r in top.collect()]


def _row_counts(spark: SparkSession, root: str) -> dict[tuple[str, str], int]:
    return {(layer, t): spark.read.parquet(layer_path(root, layer, t)).count() for layer, t in STORED_TABLES}


def _files_with(spark: SparkSession, path: str, rows: Column) -> list[str]:
    """The files of a table that hold any of these rows."""
    names = spark.read.parquet(path).where(rows).select("_metadata.file_name").distinct()
    wanted = {r["file_name"] for r in names.collect()}
    return [file for name, file, _, _ in list_dir(spark, path) if name in wanted]


def _erase(spark: SparkSession, root: str, user_ids: list[int]) -> None:
    """Erase the users below one root; files without a row of theirs are not written."""
    theirs = F.coalesce(F.col("userId").isin(user_ids), F.lit(False))
    held = {t: _files_with(spark, layer_path(root, *t), theirs) for t in USER_TABLES}
    rated = False

    def without_them(file: str) -> None:
        # The rows that stay are complete in a file of their own before it takes the place of the old one.
        kept = staging_dir_for(file)
        spark.read.parquet(file).where(~theirs).coalesce(1).write.parquet(kept)
        promote_single_part(spark, kept, file, ".parquet")

    for (layer, table), files in held.items():
        if not files:
            continue
        rated = rated or table == "ratings"
        if (layer, table) == ("bronze", "ratings"):
            build_gold_layer(spark, root)
            rated = False
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(without_them, files))
    if rated:
        build_gold_layer(spark, root)


def erase_users(spark: SparkSession, roots: dict[str, str], user_ids: Iterable[int]) -> DataFrame:
    """Remove all ratings and tags of these users from every layer and correct the gold tables.

    ``roots`` names each place that holds the layers, such as the stored tables
    and their published copy.  All other rows stay as they are; unknown users
    change nothing.  Returns ``location, layer, table_name, rows_before,
    rows_after`` for every table.
    """
    user_ids = sorted(set(user_ids))
    rows = []
    for location, root in roots.items():
        before = _row_counts(spark, root)
        if user_ids:
            _erase(spark, root, user_ids)
        after = _row_counts(spark, root)
        rows += [(location, *table, before[table], after[table]) for table in STORED_TABLES]
    return spark.createDataFrame(rows, "location string, layer string, table_name string, rows_before bigint, rows_after bigint")


def _with_more_ratings(analytics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Gold movie analytics after these ratings came in.

    The earlier sum is mean times count, to six decimals: that removes what the
    division lost, so means at the border of two tiers stay exact.
    """
    rating = nan_to_null("rating")
    sums = ratings.groupBy("movieId").agg(
        F.coalesce(F.sum(rating), F.lit(0.0)).alias("new_total"), F.count(rating).alias("new_ratings")
    )
    n = F.coalesce("num_ratings", F.lit(0)) + F.col("new_ratings")
    total = F.round(F.col("avg_rating") * F.coalesce("num_ratings", F.lit(0)), 6) + F.col("new_total")
    changed = F.col("new_ratings").isNotNull()
    new = {"avg_rating": F.when(n > 0, total / n).otherwise(0.0), "num_ratings": n}
    joined = analytics.join(sums, "movieId", "left").select(
        *[F.when(changed, new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in analytics.columns]
    )
    return joined.withColumn("rating_tier", rating_tier("avg_rating"))


def add_ratings(spark: SparkSession, root: str, batch: DataFrame, name: str, at: dt.datetime | None = None) -> DataFrame:
    """Add a delivery of raw ratings to the stored layers without reading earlier ratings.

    Bronze and silver ratings get the new rows; the gold tables are worked out
    from their present rows and the delivery.  Returns gold movie analytics.

    ``name`` (letters, digits, ``.``, ``_`` and ``-``) identifies the delivery.
    Every step is first written whole below ``<root>/deliveries/<name>`` and
    then applied in a way that may be repeated, so a delivery counts once, also
    if it comes again or a run failed halfway.  One delivery runs at a time, and
    one that failed must be completed before the next.
    """
    if not re.fullmatch(r"\w[\w.-]*", name, re.ASCII):
        raise ValueError(f"not a name for a delivery: {name!r}")
    log = f"{root.rstrip('/')}/deliveries/{name}"
    gold = {table: layer_path(root, "gold", table) for table in GOLD_TABLES}

    def once(step: str, make) -> str:
        """The folder of a step's rows, written unless an earlier run completed it."""
        path = f"{log}/{step}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            make().write.mode("overwrite").parquet(path)
        return path

    if not path_exists(spark, f"{log}/done/_SUCCESS"):
        new = {"bronze": once("bronze-ratings", lambda: bronze(ratings_nan_as_null(batch), at))}
        new["silver"] = once("silver-ratings", lambda: silver_ratings(spark.read.parquet(new["bronze"])))
        analytics = once(
            "analytics",
            lambda: _with_more_ratings(spark.read.parquet(gold["movie_analytics"]), spark.read.parquet(new["bronze"])),
        )
        # All that needs the delivered rows is stored by now; moving them leaves no second copy behind.
        for layer, path in new.items():
            move_parts(spark, path, layer_path(root, layer, "ratings"))
        replace_parquet(spark.read.parquet(analytics), gold["movie_analytics"])
        bridge = movie_genres_from_analytics(spark.read.parquet(analytics))
        replace_parquet(bridge, gold["movie_genres"])
        replace_parquet(genre_stats(bridge), gold["genre_stats"])
        once("done", lambda: spark.range(1))
    return spark.read.parquet(gold["movie_analytics"])
