"""File-system steps done through Hadoop's FileSystem API, so that any
Hadoop URI (local, HDFS, object stores) works the same way."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, str, int, bool]]:
    """``(name, full path, length, is_dir)`` of each entry of a folder."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        q = st.getPath()
        out.append((q.getName(), q.toString(), int(st.getLen()), bool(st.isDirectory())))
    return sorted(out)


def staging_dir_for(target: str) -> str:
    """A new hidden folder beside ``target`` for one single-file write."""
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/.staging-{name}-{uuid.uuid4().hex[:12]}"


def promote_single_part(spark: SparkSession, staging_dir: str, target: str, suffix: str) -> None:
    """Move the one ``part-*`` file Spark wrote in ``staging_dir`` to ``target``.

    ``staging_dir`` is a folder the caller created in this run (see
    :func:`staging_dir_for`); it is removed afterwards.  An earlier file at
    ``target`` is replaced by an atomic overwriting rename.
    """
    jvm = spark.sparkContext._jvm
    fs, staging = _fs_path(spark, staging_dir)
    parts = [
        st.getPath()
        for st in fs.listStatus(staging)
        if st.getPath().getName().startswith("part-") and st.getPath().getName().endswith(suffix)
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging_dir}, found {len(parts)}")
    _, dst = _fs_path(spark, target)
    if fs.exists(dst) and fs.getFileStatus(dst).isDirectory():
        raise RuntimeError(f"{target} is a folder, not a file")
    fs.mkdirs(dst.getParent())
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    gateway = spark.sparkContext._gateway
    options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(parts[0], dst, options)
    fs.delete(staging, True)


def move_parts(spark: SparkSession, staging_dir: str, table_dir: str) -> None:
    """Move the part files that Spark wrote in ``staging_dir`` into the folder of a table.

    Their names are unique, so a move that stopped halfway can be repeated: it
    goes on with the files that are left.
    """
    fs, staging = _fs_path(spark, staging_dir)
    _, table = _fs_path(spark, table_dir)
    for status in fs.listStatus(staging):
        part = status.getPath()
        if part.getName().startswith("part-") and not fs.rename(part, table.suffix(f"/{part.getName()}")):
            raise RuntimeError(f"cannot move {part.toString()} to {table_dir}")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller created under a fresh name in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
