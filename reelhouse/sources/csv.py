"""CSV scans and sinks that round-trip any text.

A doubled quote escapes a quote (Spark's default escape is a backslash), no
white space is trimmed on write, null is an empty field and the empty string
is ``""``.  Reads use ``multiLine`` so quoted line breaks stay inside a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from reelhouse.sources.files import promote_single_part, staging_dir_for

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
# On read, Spark's default null marker "" would also turn a quoted "" into
# null; U+0000 as the marker leaves an empty field null and "" empty.
READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def with_na_values(df: DataFrame, na_values: list[str] | None) -> DataFrame:
    """Text columns with the words in ``na_values`` read as null.

    By default nothing is replaced: words such as ``NA`` or ``null`` stay text.
    """
    if not na_values:
        return df
    words = F.array(*[F.lit(w) for w in na_values])
    return df.select(
        *[
            F.when(F.array_contains(words, F.col(f.name)), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def csv_scan_typed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multi_line: bool | None = None,
    na_values: list[str] | None = None,
) -> DataFrame:
    """Read CSV with a header under a declared, nullable schema.

    Quoted line breaks need ``multiLine``, which makes each file a single
    split.  By default it is on only when the schema has text columns, so
    purely numeric files (ratings) keep parallel, splittable reads.
    """
    if multi_line is None:
        multi_line = any(isinstance(f.dataType, StringType) for f in schema.fields)
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
    return with_na_values(reader.schema(schema).csv(path), na_values)


def csv_scan_inferred(
    spark: SparkSession, path: str, multi_line: bool = True, na_values: list[str] | None = None
) -> DataFrame:
    """Read CSV with a header, inferring column types from the data.

    Pass ``multi_line=False`` for files known to hold no quoted line breaks,
    so that large files are split across tasks.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
    return with_na_values(reader.option("inferSchema", "true").csv(path), na_values)


def nested_as_json(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text, since CSV holds only flat values."""
    cols: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def csv_sink(df: DataFrame, path: str) -> None:
    """Replace a multi-part CSV folder with header; nested values as JSON text."""
    nested_as_json(df).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def csv_sink_single(
    df: DataFrame,
    path: str,
    order: list[Column | str],
    columns: list[str] | None = None,
) -> None:
    """Write one CSV file at ``path`` with rows in ``order``, replacing it.

    For bounded results only: all rows go through one task.  Spark writes a
    folder, so the single part is written to a new staging folder and then
    moved to ``path``.  ``columns`` (default: all) are written; ordering
    columns need not be among them.
    """
    staging_dir = staging_dir_for(path)
    one = df.repartition(1)
    one = one.sortWithinPartitions(*order) if order else one
    one = nested_as_json(one.select(*(columns or df.columns)))
    one.write.mode("overwrite").options(**WRITE_OPTIONS).csv(staging_dir)
    promote_single_part(df.sparkSession, staging_dir, path, ".csv")
