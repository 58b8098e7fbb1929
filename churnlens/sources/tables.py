"""Writing and reading warehouse tables and publishing views.

Tables live under one root folder, one sub-folder per table.  The root is
taken from the session: ``churnlens.warehouse.dir`` if set, else Spark's own
``spark.sql.warehouse.dir``, which on a cluster names shared storage.
Every write adds a complete new version of a table and then records it in the
table's pointer, so readers never see half a write, and DataFrames that still read
an earlier version keep working.  Old versions are kept; removing them is up to the
operator of the warehouse.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WAREHOUSE_DIR_KEY = "churnlens.warehouse.dir"

#: A table's pointer has one row per version: its name and its schema as JSON.
POINTER_SCHEMA = "version string, schema string"


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse tables for this session."""
    root = spark.conf.get(WAREHOUSE_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    When the session names none, a ``_checkpoints`` folder under the warehouse
    root is used and registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Make ``df`` the newest version of table ``name`` under ``root`` and return that version read back.

    Reading back means downstream steps start from the stored files, which cuts
    the lineage and lets a lost executor be recovered from storage.
    """
    version = new_version()
    path = f"{table_path(root, name)}/versions/{version}"
    if partition_by:
        # Rebalance on the partition columns: each partition value is written by a
        # few evenly sized tasks (AQE splits large ones), not by every task.
        writer = df.hint("rebalance", *partition_by).write.format("parquet")
        writer = writer.partitionBy(*partition_by)
    else:
        writer = df.write.format("parquet")
    writer.save(path)
    pointer = df.sparkSession.createDataFrame([(version, df.schema.json())], POINTER_SCHEMA).coalesce(1)
    pointer.write.mode("append").parquet(f"{table_path(root, name)}/pointer")
    # Read with the written schema: an empty partitioned table has no file to tell it.
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    # Partition columns come back last; restore the declared column order.
    return stored.select(*df.columns)


def new_version() -> str:
    """A version name that sorts by time and never repeats."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet files under ``path``, or None if there is no such path; any other failure is raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _newest_version(spark: SparkSession, root: str, name: str) -> tuple[str, StructType | None] | None:
    """Folder and schema of the newest version of a table, or None if it was never written."""
    pointer = read_if_present(spark, f"{table_path(root, name)}/pointer", POINTER_SCHEMA)
    if pointer is None:
        return None
    newest = pointer.orderBy(F.desc("version")).first()
    schema = StructType.fromJson(json.loads(newest.schema)) if newest.schema else None
    return f"{table_path(root, name)}/versions/{newest.version}", schema


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest version of a table, or None if it was never written."""
    found = _newest_version(spark, root, name)
    if found is None:
        return None
    path, schema = found
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest version of a table, which must exist."""
    table = read_latest(spark, root, name)
    if table is None:
        raise FileNotFoundError(f"no table {name} under {root}")
    return table


def publish_views(views: dict[str, DataFrame]) -> list[str]:
    """Make each DataFrame queryable by name, replacing earlier definitions."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def publish_stored(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    """Make the newest versions of stored tables readable by name in this and all later sessions.

    Each name becomes a view in the session's catalogue, which outlives the session
    where the catalogue is a metastore.  Replacing a view is one step, so a reader
    finds either the earlier version or the new one.
    """
    for name in names:
        found = _newest_version(spark, root, name)
        if found is None:
            raise FileNotFoundError(f"no table {name} under {root}")
        spark.catalog.dropTempView(name)  # a session's own view would hide the lasting one
        path = found[0].replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")


def row_counts(spark: SparkSession, tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, counted in one Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
