"""Serving extracts: small ordered results as one CSV file and one JSON array.

Extracts are bounded (tens of rows); they are gathered into a single task on
purpose so that each lands as a single ordered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.sources.files import promote_single_part, staging_dir_for


def json_array_text(df: DataFrame, order: list[str], fields: list[str]) -> DataFrame:
    """One row holding the records ``fields`` of ``df`` as a JSON array in ``order``."""
    keyed = df.select(
        F.struct(*[F.col(c) for c in order]).alias("k"),
        F.struct(*[F.col(c).alias(c) for c in fields]).alias("r"),
    )
    packed = keyed.agg(F.sort_array(F.collect_list(F.struct("k", "r"))).alias("a"))
    records = F.transform(F.coalesce(F.col("a"), F.array()), lambda e: e["r"])
    return packed.select(F.to_json(records, {"ignoreNullFields": "false"}).alias("value"))


def json_array_sink(df: DataFrame, path: str, order: list[str], fields: list[str]) -> None:
    """Write ``fields`` of ``df`` as one JSON array file at ``path``, in ``order``."""
    staging_dir = staging_dir_for(path)
    text = json_array_text(df, order, fields)
    text.coalesce(1).write.mode("overwrite").text(staging_dir)
    promote_single_part(df.sparkSession, staging_dir, path, ".txt")


def json_array_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file holding one JSON array of records, with position (1-based)."""
    raw = spark.read.text(path, wholetext=True)
    arr = F.from_json(F.col("value"), "array<string>")
    items = raw.select(F.posexplode(arr).alias("i", "rec"))
    return items.select(
        (F.col("i") + 1).cast("int").alias("position"), F.from_json("rec", schema).alias("r")
    ).select("position", "r.*")
