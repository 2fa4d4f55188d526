"""Columnar lake tables with snapshot versions.

Typed tables (Parquet) use the same version folders as landed text: each
write makes a new folder, committed when the writer finishes, and readers
see the newest committed one.  Appends add files to the current version
without rewriting existing ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeload.sources import storage


def write_version(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as a new snapshot version under ``root``; returns its folder."""
    path = storage.new_version_path(root)
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def read_current(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The newest committed snapshot under ``root``."""
    path = storage.current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.format(fmt).load(path)


def read_all_versions(spark: SparkSession, root: str, schema: str, fmt: str = "json") -> DataFrame:
    """Every committed version under ``root`` together: an append-only log."""
    committed = [p for p, ok in storage.versions(spark, root) if ok]
    if not committed:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(committed)


def has_snapshot(spark: SparkSession, root: str) -> bool:
    return storage.current_version(spark, root) is not None


def register_table(
    spark: SparkSession, database: str, name: str, path: str, fmt: str = "parquet", ddl: str | None = None
) -> DataFrame:
    """Register (or move) table ``database.name`` over the folder ``path``.

    With its columns declared in ``ddl`` the folder may be absent, as when no
    row belongs there.
    """
    q = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {q}")
    else:
        columns = f"({ddl})" if ddl else ""
        spark.sql(f"CREATE TABLE {q} {columns} USING {fmt} LOCATION '{path}'")
    return spark.table(q)


def ensure_table(spark: SparkSession, table: str, ddl: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Create ``table`` with the declared columns at ``location`` if absent."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING {fmt} LOCATION '{location}'")
    return spark.table(table)
