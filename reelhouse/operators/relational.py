"""Projections, filters and joins of movies with their rating statistics.

Movies are always the preserved side; ratings of movies missing from the
catalog never reach a result.  No join carries a hint: the planner picks
broadcast or sort-merge from sizes, and adaptive execution re-plans at run time
once the aggregated side's real size is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import valid_genres


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping``, in its order, renamed to its values."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Lift the fields of a struct column to top-level columns."""
    return df.select(f"{column}.*")


def filter_min_support(df: DataFrame, min_ratings: int, count_col: str = "num_ratings") -> DataFrame:
    """Rows whose count reaches ``min_ratings``; a null count never does."""
    return df.where(F.col(count_col) >= F.lit(min_ratings))


def filter_year_range(df: DataFrame, lo: int, hi: int, year_col: str = "year_num") -> DataFrame:
    """Rows whose numeric year lies in ``[lo, hi]``."""
    return df.where(F.col(year_col).between(lo, hi))


def filter_year_text(df: DataFrame, lo: str = "1900", hi: str = "2025", year_col: str = "year") -> DataFrame:
    """Rows whose year *text* lies in ``[lo, hi]`` in string order."""
    y = F.col(year_col)
    return df.where(y.isNotNull() & (y >= F.lit(lo)) & (y <= F.lit(hi)))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is set."""
    return df.where(F.col(column).isNotNull())


def filter_recent_years(df: DataFrame, as_of_year: int, span: int = 50, year_col: str = "year") -> DataFrame:
    """Rows with year at least ``as_of_year - span`` (``span + 1`` calendar years)."""
    return df.where(F.col(year_col) >= F.lit(as_of_year - span))


def _stats_columns(stats: DataFrame) -> list[str]:
    return [c for c in stats.columns if c != "movieId"]


def _join(movies: DataFrame, stats: DataFrame, how: str) -> DataFrame:
    m, s = movies.alias("m"), stats.alias("s")
    joined = m.join(s, F.col("m.movieId") == F.col("s.movieId"), how)
    return joined.select(*[F.col(f"m.{c}") for c in movies.columns], *[F.col(f"s.{c}") for c in _stats_columns(stats)])


def join_inner_stats(movies: DataFrame, stats: DataFrame) -> DataFrame:
    """Movies that have statistics; unrated movies vanish."""
    return _join(movies, stats, "inner")


def join_left_stats(movies: DataFrame, stats: DataFrame) -> DataFrame:
    """Every movie; unrated ones get null statistics."""
    return _join(movies, stats, "left")


def lookup_with_default(movies: DataFrame, stats: DataFrame, default: float = 0.0) -> DataFrame:
    """Every movie with its statistics; a miss gives ``default`` for each of them."""
    joined = join_left_stats(movies, stats)
    filled = {c: F.coalesce(F.col(c), F.lit(default).cast(dict(stats.dtypes)[c])) for c in _stats_columns(stats)}
    return joined.withColumns(filled)


def unnest_genres(df: DataFrame, genres: Column, name: str = "genre") -> DataFrame:
    """One row per element of the array ``genres``; a null array gives none."""
    return df.withColumn(name, F.explode(genres))


def unnest_valid_genres(df: DataFrame, genres_col: str = "genres", name: str = "genre") -> DataFrame:
    """One row per genre token that is neither empty nor the no-genres marker."""
    return unnest_genres(df, valid_genres(genres_col), name)
