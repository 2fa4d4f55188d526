"""Validating and converting landed text lines.

Input is a table of landed lines: ``table_name``, ``file_path``,
``line_no`` and the raw ``line``.  A line is checked against its table's
declared layout: the field count, a parsable key, and values that parse
as their lake types.  Good lines become typed tables; bad ones are kept
aside with their reason, never silently dropped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions import text as tx
from lakeload.operators.transforms import lenient_typed, with_split
from lakeload.spec import TableSpec, TextFormat


def _check_type(t: T.DataType) -> T.DataType:
    """Integers are checked as 64-bit values."""
    return T.LongType() if isinstance(t, T.IntegerType) else t


def preview_landed(landed: DataFrame, n: int = 5, fmt: TextFormat = TextFormat()) -> DataFrame:
    """First ``n`` lines of each table by key, file and line number.

    Tasks keep the best ``n`` lines of each table before they are brought
    together, so one pass serves all tables.
    """
    first = Window.partitionBy("table_name").orderBy("key", "file_path", "line_no")
    return (
        with_split(landed, fmt)
        .select(
            "table_name",
            tx.parse_integer(tx.field_at("_f", 0), T.LongType()).alias("key"),
            "file_path",
            "line_no",
            "line",
        )
        .where(F.col("key").isNotNull())
        .withColumn("_place", F.row_number().over(first))
        .where(F.col("_place") <= n)
        .drop("_place")
    )


def classify_lines(
    landed: DataFrame, specs: Mapping[str, TableSpec], fmt: TextFormat = TextFormat()
) -> DataFrame:
    """Add ``reason`` to each landed line: NULL when good, else why it is bad.

    The raw fields are kept as ``_f`` so later steps reuse them.

    field_count: not exactly the table's column count; bad_key: the key
    field is the NULL token or not an integer; bad_value: another non-NULL
    field does not parse as its lake type.  Tables without a spec are
    reported as ``unknown_table``.
    """
    reason = F.lit("unknown_table")
    for name in sorted(specs, reverse=True):
        spec = specs[name]
        f = F.col("_f")
        key_i = spec.column_names.index(spec.primary_key) if spec.primary_key else 0
        key_raw = F.get(f, key_i)
        key_ok = (key_raw != fmt.null_non_string) & tx.parse_integer(key_raw).isNotNull()
        values_ok = F.lit(True)
        for i, c in enumerate(spec.columns):
            if i == key_i:
                continue
            t = _check_type(c.lake_spark_type())
            if isinstance(t, T.StringType):
                continue
            values_ok = values_ok & tx.parses_as(F.get(f, i), t, fmt)
        table_reason = (
            F.when(F.size(f) != len(spec.columns), "field_count")
            .when(~key_ok, "bad_key")
            .when(~values_ok, "bad_value")
        )
        reason = F.when(F.col("table_name") == name, table_reason).otherwise(reason)
    split = landed if "_f" in landed.columns else with_split(landed, fmt)
    return split.withColumn("reason", reason)


def typed_lines(
    lines: DataFrame, spec: TableSpec, fmt: TextFormat = TextFormat(), keep: tuple[str, ...] = ()
) -> DataFrame:
    """Lines of one table typed by its lake schema (lenient).

    Reuses the raw fields in ``_f`` when an earlier step split the lines.
    """
    split = lines if "_f" in lines.columns else with_split(lines, fmt)
    return lenient_typed(split, "_f", spec.lake_schema(), keep, fmt)


def well_formed_distinct(lines: DataFrame, spec: TableSpec, fmt: TextFormat = TextFormat()) -> DataFrame:
    """Distinct well-formed lines of one table, typed.

    Well formed: exactly the declared number of fields, the key an
    integer, and every other non-NULL value parsable.  Each distinct line
    text appears once, so re-landed copies collapse.
    """
    classified = classify_lines(lines.withColumn("table_name", F.lit(spec.name)), {spec.name: spec}, fmt)
    good = classified.where(F.col("reason").isNull()).select("line", "_f").dropDuplicates(["line"])
    return typed_lines(good, spec, fmt)


def register_landed_tables(
    spark,
    database: str,
    specs: Mapping[str, TableSpec],
    folders: Mapping[str, str],
    fmt: TextFormat = TextFormat(mode="plain"),
) -> DataFrame:
    """Register each folder of landed lines as a typed table and report it.

    One row per table: ``lines`` the table returns (every landed line,
    blank and repeated ones included) and ``null_keys`` among them.
    """
    from lakeload.sources import catalog

    parts = []
    for name, spec in specs.items():
        table = catalog.external_table(
            spark, database, name, spec.lake_schema(), folders[name], fmt, versioned=False
        )
        key = spec.primary_key or spec.column_names[0]
        parts.append(
            table.agg(
                F.count(F.lit(1)).alias("lines"), F.count_if(F.col(key).isNull()).alias("null_keys")
            ).select(F.lit(name).alias("table_name"), "lines", "null_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
