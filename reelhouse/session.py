"""Session helpers: shared work folders and the settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def input_path(source_dir: str, name: str) -> str:
    """Location of raw input ``name`` stored as Parquet under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that store layers, tables, extracts or stream checkpoints without
    being given a root put them here, so that every executor sees them.  On a
    cluster the setting must name shared storage; only a local session gets a
    fresh folder of its own when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="reelhouse-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: it writes under the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


# Run-time settings the jobs are designed for.  All are SQL settings that can
# be changed on a running session.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
}


def configure_for_scale(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Apply :data:`SCALE_SETTINGS`, and the shuffle partition count if given.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time, so a generous ``shuffle_partitions`` (a few times the
    cluster's cores) is safe for both small and very large inputs.
    """
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    if shuffle_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
