"""Versioned tables on plain Parquet: history, reads as of a version, and restores.

Every load is stored once, in its own folder ``_version=<n>``, and recorded
afterwards as one row of a small history table, which also lists the loads that
make up the table at that version: a *replace* starts with its own load, an
*append* adds one, and a *restore* lists those of an earlier version again and
stores nothing.  Reading a version is therefore a pruned scan, and later loads
never change what an earlier version reads.

A table can be registered in the catalog.  Its name then always shows the current
version, and appends, reads and restores can address it by that name.

The history row is written last, so a load that fails leaves no version; its
partial folder is ignored and its number is never reused.  One writer at a
time is assumed.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelhouse.session import unique_name
from reelhouse.sources.files import list_dir, path_exists
from reelhouse.tables.catalog import quote_name, sql_string

VERSION_COLUMN = "_version"
HISTORY_COLUMNS = "version bigint, operation string, rows_added bigint, total_rows bigint, loaded_at timestamp, schema_json string, loads array<bigint>"
#: Property of a registered name that holds the folder of its versioned table.
LOCATION_PROPERTY = "versioned_location"


def quote_column(name: str) -> str:
    """A column name in back quotes, also if it holds dots or back quotes."""
    return "`" + name.replace("`", "``") + "`"


def _data(location: str) -> str:
    return f"{location.rstrip('/')}/data"


def _history_path(location: str) -> str:
    return f"{location.rstrip('/')}/history"


def _history_rows(spark: SparkSession, location: str) -> list:
    if not path_exists(spark, _history_path(location)):
        return []
    return sorted(spark.read.parquet(_history_path(location)).collect(), key=lambda r: r["version"])


def _next_version(spark: SparkSession, location: str, history: list) -> int:
    """One past every recorded version and every partition ever started."""
    top = max([r["version"] for r in history], default=0)
    prefix = f"{VERSION_COLUMN}="
    for name, _, _, is_dir in list_dir(spark, _data(location)):
        if is_dir and name.startswith(prefix) and name[len(prefix):].isdigit():
            top = max(top, int(name[len(prefix):]))
    return top + 1


def _load(df: DataFrame, location: str, operation: str, schema: StructType, history: list) -> int:
    spark = df.sparkSession
    v = _next_version(spark, location, history)
    cols = [
        F.col(quote_column(f.name)) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    rows = df.select(*cols).withColumn(VERSION_COLUMN, F.lit(v).cast("bigint"))
    # Rows are counted by the write job itself; an empty load is still a version.
    seen = Observation(unique_name("rows_loaded"))
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy(VERSION_COLUMN).parquet(
        _data(location)
    )
    added = int(seen.get["rows"])
    before, loads = (0, []) if operation == "replace" else (history[-1]["total_rows"], history[-1]["loads"])
    _record(spark, location, v, operation, added, before + added, schema.json(), [*loads, v])
    return v


def _record(spark: SparkSession, location: str, version: int, operation: str, added: int, total: int, schema: str, loads: list[int]) -> None:
    record = [(version, operation, added, total, dt.datetime.now(), schema, loads)]
    spark.createDataFrame(record, HISTORY_COLUMNS).coalesce(1).write.mode("append").parquet(_history_path(location))


def versioned_replace(df: DataFrame, location: str) -> int:
    """Replace the table's contents with ``df`` as a new version; returns it."""
    history = _history_rows(df.sparkSession, location)
    return _load(df, location, "replace", df.schema, history)


def versioned_append(df: DataFrame, location: str, evolve: bool = False) -> int:
    """Append ``df`` as a new version; with ``evolve``, new columns are added last.

    Without ``evolve`` the rows must carry exactly the table's columns.
    """
    spark = df.sparkSession
    history = _history_rows(spark, location)
    if not history:
        return _load(df, location, "replace", df.schema, history)
    schema = StructType.fromJson(json.loads(history[-1]["schema_json"]))
    names = set(schema.fieldNames())
    extra = [f for f in df.schema.fields if f.name not in names]
    if extra and not evolve:
        raise ValueError(f"columns {[f.name for f in extra]} are not in the table; append with evolve=True")
    evolved = StructType(schema.fields + [StructField(f.name, f.dataType, True) for f in extra])
    return _load(df, location, "append", evolved, history)


def table_history(spark: SparkSession, location: str) -> DataFrame:
    """``version, operation, rows_added, total_rows`` of each completed load, in order."""
    rows = [(r["version"], r["operation"], r["rows_added"], r["total_rows"]) for r in _history_rows(spark, location)]
    return spark.createDataFrame(rows, "version bigint, operation string, rows_added bigint, total_rows bigint").orderBy(
        "version"
    )


def _stored_loads(spark: SparkSession, location: str, loads: list[int]) -> list[int]:
    """Those of the loads that hold rows; a load of none leaves no folder."""
    folders = {name for name, _, _, is_dir in list_dir(spark, _data(location)) if is_dir}
    return [v for v in loads if f"{VERSION_COLUMN}={v}" in folders]


def _version_row(history: list, version: int) -> Row:
    by_version = {r["version"]: r for r in history}
    if version not in by_version:
        raise ValueError(f"version {version} does not exist; known versions: {sorted(by_version)}")
    return by_version[version]


def read_as_of(spark: SparkSession, location: str, version: int) -> DataFrame:
    """The table as it stood right after load ``version``; unknown versions raise."""
    row = _version_row(_history_rows(spark, location), version)
    schema = StructType.fromJson(json.loads(row["schema_json"]))
    read_schema = StructType(schema.fields + [StructField(VERSION_COLUMN, LongType(), True)])
    loads = _stored_loads(spark, location, row["loads"])
    if not loads:
        return spark.createDataFrame([], schema)
    data = spark.read.schema(read_schema).parquet(_data(location))
    return data.where(F.col(VERSION_COLUMN).isin(loads)).drop(VERSION_COLUMN)


def changes_between(spark: SparkSession, location: str, from_version: int, to_version: int) -> DataFrame:
    """The rows by which two versions differ, as multisets.

    Returns ``change`` ("added" or "removed"), the table's columns and ``copies``, by
    how many the row occurs more often in one version.  Nulls equal each other; a
    column that only one version has is null in the other.  Each version is read
    once, and its rows are counted before they meet those of the other.  Columns of
    type map can't be compared.
    """
    sides = []
    for version, sign in ((from_version, -1), (to_version, 1)):
        rows = read_as_of(spark, location, version)
        sides.append(rows.select(F.struct(*[quote_column(c) for c in rows.columns]).alias("row"), F.lit(sign).alias("copies")))
    names = list(dict.fromkeys(f for side in sides for f in side.schema["row"].dataType.fieldNames()))
    flat = []
    for side in sides:
        held = side.schema["row"].dataType.fieldNames()
        columns = [(F.col("row")[n] if n in held else F.lit(None)).alias(f"c{i}") for i, n in enumerate(names)]
        flat.append(side.select(*columns, "copies"))
    keys = [f"c{i}" for i in range(len(names))]
    counts = flat[0].union(flat[1]).groupBy(*keys).agg(F.sum("copies").alias("copies")).where("copies <> 0")
    return counts.select(
        F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change"),
        *[F.col(k).alias(n) for k, n in zip(keys, names)],
        F.abs("copies").alias("copies"),
    )


def restore_version(spark: SparkSession, location: str, version: int) -> int:
    """Bring back an earlier version as a new one, without copying rows; returns the new version.

    Versions in between stay readable, so a restore can be undone.  An unknown
    version raises and changes nothing.
    """
    history = _history_rows(spark, location)
    row = _version_row(history, version)
    v = _next_version(spark, location, history)
    _record(spark, location, v, "restore", 0, row["total_rows"], row["schema_json"], row["loads"])
    return v


def read_current(spark: SparkSession, location: str) -> DataFrame:
    """The table at its latest version."""
    history = _history_rows(spark, location)
    if not history:
        raise ValueError(f"no versioned table at {location}")
    return read_as_of(spark, location, history[-1]["version"])


# ---------------------------------------------------------------- by catalog name


def _publish(spark: SparkSession, name: str, location: str) -> None:
    """Point ``name`` at the current version: a view over the folders of its loads."""
    history = _history_rows(spark, location)
    schemas = {r["version"]: StructType.fromJson(json.loads(r["schema_json"])) for r in history}
    scans = []
    for load in _stored_loads(spark, location, history[-1]["loads"]):
        # An older load has no columns that came later.
        stored = set(schemas[load].fieldNames())
        columns = [
            quote_column(f.name) if f.name in stored else f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote_column(f.name)}"
            for f in schemas[history[-1]["version"]].fields
        ]
        scans.append(f"SELECT {', '.join(columns)} FROM parquet.`{_data(location)}/{VERSION_COLUMN}={load}`")
    if not scans:
        columns = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote_column(f.name)}" for f in schemas[history[-1]["version"]].fields]
        scans = [f"SELECT {', '.join(columns)} WHERE false"]
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_name(name)} TBLPROPERTIES ({sql_string(LOCATION_PROPERTY)} = {sql_string(location)}) "
        f"AS {' UNION ALL '.join(scans)}"
    )


def location_of(spark: SparkSession, name: str) -> str:
    """The folder of the versioned table registered as ``name``."""
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect()}
    if LOCATION_PROPERTY not in properties:
        raise ValueError(f"{name} is not a versioned table")
    return properties[LOCATION_PROPERTY]


def register_versioned(df: DataFrame, name: str, location: str) -> DataFrame:
    """Store ``df`` as a new version at ``location`` and register it as catalog table ``name``."""
    versioned_replace(df, location)
    _publish(df.sparkSession, name, location)
    return df.sparkSession.table(name)


def append_to(df: DataFrame, name: str, evolve: bool = False) -> DataFrame:
    """Append ``df`` to the registered table ``name`` as a new version; ``df`` may read the table itself."""
    spark = df.sparkSession
    location = location_of(spark, name)
    versioned_append(df, location, evolve)
    _publish(spark, name, location)
    return spark.table(name)


def restore_table(spark: SparkSession, name: str, version: int) -> DataFrame:
    """Bring the registered table ``name`` back to an earlier version, recorded as a new one."""
    location = location_of(spark, name)
    restore_version(spark, location, version)
    _publish(spark, name, location)
    return spark.table(name)
