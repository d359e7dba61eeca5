"""Raw inputs under declared schemas, and the stored order of their rows."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.numbers import nan_to_null
from reelhouse.schemas import RAW_SCHEMAS
from reelhouse.session import input_path


def read_parquet_typed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet under a declared schema; columns are matched by name."""
    return spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Raw input ``name`` (movies, ratings, tags, links, genome_tags,
    genome_scores) from ``<source_dir>/<name>.parquet`` under its schema."""
    return read_parquet_typed(spark, input_path(source_dir, name), RAW_SCHEMAS[name])


def read_stored(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Any stored input with all the columns and types that it has."""
    return spark.read.parquet(input_path(source_dir, name))


def ratings_nan_as_null(ratings: DataFrame) -> DataFrame:
    """Ratings with a NaN rating stored as null; all other values untouched."""
    return ratings.withColumn("rating", nan_to_null("rating"))


def _stored_parts(df: DataFrame):
    """Rows tagged with their stored unit and their index inside it."""
    meta = F.col("_metadata")
    try:
        tagged = df.select("*", meta.file_path.alias("_file"), meta.row_index.alias("_row"))
        # Resolving the schema fails for formats that have no row index.
        _ = tagged.schema
        return tagged, ["_file"], F.col("_row")
    except AnalysisException:
        tagged = df.select(
            "*",
            meta.file_path.alias("_file"),
            meta.file_block_start.alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
        )
        return tagged, ["_file", "_block"], None


def _first_files(df: DataFrame, tagged: DataFrame, limit: int) -> list[tuple[str, int]]:
    """The files that hold the first ``limit`` rows, each with the number of rows before it.

    Files are counted in path order, a few and then ever more at once, until
    they hold enough; the others are never opened.
    """
    # A listing spells local paths file:///x, row metadata file:/x.
    files = sorted(re.sub("^file:/+", "file:/", path) for path in df.inputFiles())
    found, rows, at, step = [], 0, 0, 4
    while at < len(files) and rows < limit:
        some = tagged.where(F.col("_file").isin(files[at : at + step])).groupBy("_file").count()
        for path, n in sorted(map(tuple, some.collect())):
            if rows < limit:
                found.append((path, rows))
            rows += n
        at, step = at + step, 4 * step
    return found


def with_stored_position(df: DataFrame, name: str = "position", limit: int | None = None) -> DataFrame:
    """Number rows 1.. in stored order: file by file in path order, then row order.

    Parquet rows carry their index inside the file, so no global sort is
    needed: one aggregate counts the rows of each file, a window over those
    per-file counts (one row per file) gives each file's first position, and a
    join adds it back.  With ``limit``, Parquet files are counted in path order only
    until it is reached, and all others are pruned from the scan.  Other formats
    fall back to the order in which a task reads its split.

    ``df`` must be a file scan as read (columns may be selected, but no rows
    filtered), since positions count the rows stored in each file.
    """
    tagged, unit, local = _stored_parts(df)
    if limit is not None and local is not None:
        found = _first_files(df, tagged, limit)
        tagged = tagged.where(F.col("_file").isin([path for path, _ in found]))
        # Every file before the limit holds some of its rows, so this is small.
        starts = F.broadcast(df.sparkSession.createDataFrame(found, "_file string, _start bigint"))
    else:
        sizes = tagged.groupBy(*unit).agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
        before = Window.orderBy(*unit).rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        if limit is not None:
            starts = F.broadcast(starts.where(F.col("_start") < F.lit(limit)))
    joined = tagged.join(starts, unit)
    offset = local if local is not None else F.col("_row") - F.col("_first")
    pos = (F.col("_start") + offset + F.lit(1)).cast("bigint")
    out = joined.withColumn(name, pos)
    if limit is not None:
        out = out.where(F.col(name) <= F.lit(limit))
    return out.select(name, *df.columns)


def head_in_stored_order(df: DataFrame, n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows of a file scan in stored order, with 1-based positions."""
    return with_stored_position(df, name, limit=n)


def ratings_from_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ratings read from CSV with inferred types, cast to the declared types.

    Empty fields are null and a NaN rating reads as null.
    """
    from reelhouse.sources.csv import csv_scan_inferred

    raw = csv_scan_inferred(spark, path, multi_line=False)
    return raw.select(
        F.col("userId").try_cast("bigint").alias("userId"),
        F.col("movieId").try_cast("bigint").alias("movieId"),
        nan_to_null(F.col("rating").try_cast("double")).alias("rating"),
        F.col("timestamp").try_cast("bigint").alias("timestamp"),
    )
