"""Profiles of raw files: size, shape, header, numeric statistics and a sample
of each file in a folder."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.aggregates import numeric_profile
from reelhouse.sources.csv import READ_OPTIONS
from reelhouse.sources.raw import head_in_stored_order

_MIB = 1048576.0


#: Finished values, then a quoted one that is still open at the end of the line.
_OPEN_AT_END = re.compile(r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|,)*+"(?:[^"]++|"")*+\Z')


def _rows_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that end in each block of a file, and whether its last line ends inside quotes.

    A block does not show whether it begins inside quotes, so both answers are given:
    ``rows`` and ``quoted`` hold the one for a beginning outside, then the one inside.
    """
    found: dict[tuple[str, int], tuple[list[int], list[bool]]] = {}
    for batch in batches:
        for path, start, line in zip(*(column.to_pylist() for column in batch.columns)):
            rows, quoted = found.setdefault((path, start), ([0, 0], [False, True]))
            if '"' in line:
                after = {q: bool(_OPEN_AT_END.match('"' + line if q else line)) for q in set(quoted)}
                quoted[:] = [after[q] for q in quoted]
            if line:
                rows[:] = [n + (not q) for n, q in zip(rows, quoted)]
    blocks = [{"path": p, "start": s, "rows": rows, "quoted": quoted} for (p, s), (rows, quoted) in found.items()]
    if blocks:
        yield pa.RecordBatch.from_pylist(blocks)


def _quoted_row_counts(spark: SparkSession, csv_paths: list[str]) -> DataFrame:
    """``path, row_count`` of CSV files whose quoted values may hold line breaks.

    Blocks of a file are counted apart and then put together in order.
    """
    # Only quotes and commas matter, so other text is shortened.
    lines = spark.read.text(csv_paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.regexp_replace("value", '[^",]+', "a").alias("line"),
    )
    blocks = lines.mapInArrow(_rows_by_block, "path string, start bigint, rows array<bigint>, quoted array<boolean>")
    in_order = F.sort_array(F.collect_list(F.struct("start", "rows", "quoted")))

    def add(total: Column, block: Column) -> Column:
        side = total["quoted"].cast("int")
        return F.struct((total["rows"] + F.get(block["rows"], side)).alias("rows"), F.get(block["quoted"], side).alias("quoted"))

    # The header is no row; a value that is never closed ends with the file.
    nothing = F.struct(F.lit(-1).cast("bigint").alias("rows"), F.lit(False).alias("quoted"))
    total = F.aggregate("blocks", nothing, add, lambda t: t["rows"] + t["quoted"].cast("bigint"))
    return blocks.groupBy("path").agg(in_order.alias("blocks")).select("path", total.alias("row_count"))


def _row_counts(spark: SparkSession, csv_paths: list[str]) -> DataFrame:
    """``path, row_count`` of each CSV file that has rows.

    Only a quoted value can hold a line break, so files without any quote are
    parsed line by line.  All files are split across tasks.
    """
    quoted = F.max(F.col("value").contains('"'))
    marks = spark.read.text(csv_paths).groupBy(F.col("_metadata.file_path").alias("path")).agg(quoted.alias("quoted"))
    found = {r["path"]: r["quoted"] for r in marks.collect()}
    counts = []
    plain = [p for p, q in found.items() if not q]
    if plain:
        rows = spark.read.options(**READ_OPTIONS).option("multiLine", "false").csv(plain)
        counts.append(rows.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("row_count")))
    with_quotes = [p for p, q in found.items() if q]
    if with_quotes:
        counts.append(_quoted_row_counts(spark, with_quotes))
    return reduce(DataFrame.union, counts) if counts else spark.createDataFrame([], "path string, row_count bigint")


def profile_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: ``file_name, size_mib, row_count, column_count, column_names``.

    Sizes come from a file listing (contents are not read).  Rows of CSV files
    are counted in distributed scans that split every file; each file's header
    gives its column names.  Files that are not CSV get size only.
    """
    listing = (
        spark.read.format("binaryFile")
        .load(folder)
        .select(F.col("path"), F.col("length"))
        .withColumn("file_name", F.element_at(F.split("path", "/"), -1))
    )
    csv_paths = [r["path"] for r in listing.where(F.col("file_name").endswith(".csv")).select("path").collect()]
    counts = None
    headers = []
    if csv_paths:
        counts = _row_counts(spark, csv_paths)
        for p in csv_paths:
            names = spark.read.options(**READ_OPTIONS).csv(p).columns
            headers.append((p, len(names), ",".join(names)))
    head = spark.createDataFrame(headers, "path string, column_count int, column_names string")
    out = listing.join(head, "path", "left")
    if counts is not None:
        out = out.join(counts, "path", "left")
        csv = F.col("column_count").isNotNull()
        row_count = F.when(csv, F.coalesce(F.col("row_count"), F.lit(0)))
    else:
        row_count = F.lit(None)
    return out.select(
        "file_name",
        (F.col("length") / F.lit(_MIB)).alias("size_mib"),
        row_count.cast("bigint").alias("row_count"),
        "column_count",
        "column_names",
    )


def _csv_files(spark: SparkSession, folder: str) -> list[str]:
    listing = spark.read.format("binaryFile").load(folder).select("path")
    return sorted(r["path"] for r in listing.where(F.col("path").endswith(".csv")).collect())


def _file_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def csv_numeric_profile(spark: SparkSession, folder: str) -> DataFrame | None:
    """Count, mean and sample standard deviation of each numeric column of each
    CSV file in ``folder`` (types inferred), as ``table_name`` = file name."""
    frames = []
    for path in _csv_files(spark, folder):
        df = spark.read.options(**READ_OPTIONS).option("multiLine", "true").option("inferSchema", "true").csv(path)
        prof = numeric_profile(_file_name(path), df)
        if prof is not None:
            frames.append(prof)
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def csv_samples(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each CSV file in stored order, as JSON text:
    ``file_name, position, record``."""
    frames = []
    for path in _csv_files(spark, folder):
        df = spark.read.options(**READ_OPTIONS).option("multiLine", "true").csv(path)
        head = head_in_stored_order(df, n)
        frames.append(
            head.select(
                F.lit(_file_name(path)).alias("file_name"),
                "position",
                F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("record"),
            )
        )
    if not frames:
        return spark.createDataFrame([], "file_name string, position bigint, record string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy("file_name", "position")
