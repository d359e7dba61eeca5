"""Copying data sets between storage roots with Spark.

Copies are distributed reads and writes, so they scale with the cluster and
work between any Hadoop URIs (local folders, HDFS, object stores).  Each copy
is read back and counted at the destination.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.layers import LAYERS
from reelhouse.sources.files import list_dir, path_exists
from reelhouse.sources.raw import read_stored

LOG = logging.getLogger(__name__)

RAW_INPUTS = ["movies", "ratings", "tags", "links", "genome_tags", "genome_scores"]


def _copy(spark: SparkSession, df: DataFrame, dst: str) -> int:
    df.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst).count()


def land_raw_files(spark: SparkSession, source_dir: str, dst_root: str, inputs: list[str] | None = None) -> DataFrame:
    """Land each raw input with its own columns under ``<dst_root>/bronze/raw/<input>``.

    No stamp, cleaning or deduplication.  Returns ``table_name, row_count``
    counted on the landed copy.
    """
    rows = []
    for name in inputs or RAW_INPUTS:
        dst = f"{dst_root.rstrip('/')}/bronze/raw/{name}"
        rows.append((name, _copy(spark, read_stored(spark, source_dir, name), dst)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def publish_layers(
    spark: SparkSession,
    src_root: str,
    dst_root: str,
    layers: list[str] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Copy every table of each present layer to ``<dst_root>/<prefix>/<layer>/<table>``.

    A layer missing at the source is reported and skipped.  Returns
    ``layer, table_name, row_count`` per copied table.
    """
    base = dst_root.rstrip("/") + (f"/{prefix.strip('/')}" if prefix.strip("/") else "")
    rows = []
    for layer in layers or LAYERS:
        src_layer = f"{src_root.rstrip('/')}/{layer}"
        if not path_exists(spark, src_layer):
            LOG.warning("layer %s not found under %s; skipped", layer, src_root)
            continue
        for name, path, _, is_dir in list_dir(spark, src_layer):
            if not is_dir or name.startswith(("_", ".")):
                continue
            rows.append((layer, name, _copy(spark, spark.read.parquet(path), f"{base}/{layer}/{name}")))
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
