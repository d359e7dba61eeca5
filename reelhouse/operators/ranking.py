"""Rankings, fixed orders and positions.

A ranking is ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by one merge of at most ``k`` rows per task
(``TakeOrderedAndProject``).  Positions are numbered only after the cut, so
the single-partition window that numbers them never sees more than ``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.labels import TIER_ORDER
from reelhouse.operators.relational import filter_min_support


def _ranking_order(score: str, key: str) -> list[Column]:
    return [F.col(score).desc(), F.col(key).asc()]


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows 1..n in ``order``. Use only on bounded inputs."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 as ``position``."""
    return with_position(df.orderBy(*order).limit(k), order)


def top_movies(gold: DataFrame, min_ratings: int = 100, k: int = 100, columns: list[str] | None = None) -> DataFrame:
    """Best average first among movies with at least ``min_ratings`` ratings.

    Ties on the average are broken by ascending movie id.  A null count
    never qualifies.
    """
    order = _ranking_order("avg_rating", "movieId")
    ranked = top_k(filter_min_support(gold, min_ratings), order, k)
    cols = columns or ["movieId", "title", "avg_rating", "num_ratings"]
    return ranked.select("position", *cols).orderBy("position")


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Ascending order on ``key``, nulls last."""
    return df.orderBy(F.col(key).asc_nulls_last())


def preview(df: DataFrame, n: int = 5, key: str = "movieId") -> DataFrame:
    """The ``n`` rows with the smallest ``key``, numbered in that order."""
    order = [F.col(key).asc()]
    return top_k(df, order, n).select("position", *df.columns).orderBy("position")


def tier_rank(tier: Column) -> Column:
    """1 for Low up to 4 for Top; null for any other label (case matters)."""
    order = F.array(*[F.lit(t) for t in TIER_ORDER])
    pos = F.array_position(order, tier)
    return F.when(pos > 0, pos)


def rank_by_count(counts: DataFrame, tier_col: str = "rating_tier") -> DataFrame:
    """Position by count descending, ties in tier order (four rows)."""
    order = [F.col("count").desc(), tier_rank(F.col(tier_col)).asc()]
    return with_position(counts, order)


def sort_by_tier(df: DataFrame, tier_col: str = "tier", input_order: str = "position") -> DataFrame:
    """Rows in the order Low, Medium, High, Top, unknown labels dropped.

    If no row carries a known label, every row is kept in its input order.
    Positions are dense: missing tiers leave no gap.
    """
    rank = tier_rank(F.col(tier_col))
    everything = Window.partitionBy()
    known = F.count(rank).over(everything)
    staged = df.withColumn("_rank", rank).withColumn("_known", known)
    kept = staged.where(F.col("_rank").isNotNull() | (F.col("_known") == 0))
    key = F.when(F.col("_known") > 0, F.col("_rank")).otherwise(F.col(input_order))
    out = kept.withColumn("_key", key).drop(input_order)
    out = with_position(out, [F.col("_key").asc()])
    cols = [c for c in df.columns if c != input_order]
    return out.select("position", *cols).orderBy("position")


def reverse_ranking(ranked: DataFrame, position_col: str = "position") -> DataFrame:
    """The same rows, last-ranked first, renumbered from 1."""
    total = F.count(F.lit(1)).over(Window.partitionBy())
    out = ranked.withColumn(position_col, (total + 1 - F.col(position_col)).cast("int"))
    return out.orderBy(position_col)


def tier_share(distribution: DataFrame) -> DataFrame:
    """Each tier's whole-number share of all tiered rows, halves rounded up.

    Integer arithmetic keeps exact halves exact: round(100 c / s) with halves
    up equals floor((200 c + s) / (2 s)).  A total of 0 gives null.
    """
    total = F.sum("count").over(Window.partitionBy())
    c = F.col("count")
    percent = F.when(total > 0, F.floor((c * 200 + total) / (total * 2)))
    return distribution.select("rating_tier", "count", percent.cast("bigint").alias("percent"))
