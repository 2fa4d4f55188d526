"""Checking declared keys and constraints over whole tables.

The source database enforced these row by row; the lake enforces none of
them.  Each check is an aggregation or anti join over the whole table and
returns the violations, so an empty result means the constraint holds.

Scale notes: groupings use partial (map-side) aggregation, so a hot key is
combined before the shuffle; anti joins let adaptive execution choose a
broadcast when the parent side is small at run time and split skewed
partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.unicode import folded
from lakeload.spec import TableSpec


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, and rows with a NULL key part.

    One row per offending key value with ``rows`` its number of rows; all
    rows with a NULL key part are reported in their NULL group.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") > 1) | any_null)
    )


def check_unique(df: DataFrame, column: str, ids: str, case_and_accent_blind: bool = True) -> DataFrame:
    """Groups of two or more rows with equal non-NULL ``column`` values.

    With ``case_and_accent_blind`` values compare after decomposition,
    removal of accents and case folding; blanks count.  One row per group:
    the smallest original value (code-point order), the number of rows and
    their ``ids`` ascending.
    """
    key = folded(column) if case_and_accent_blind else F.col(column)
    return (
        df.where(F.col(column).isNotNull())
        .select(key.alias("_key"), column, ids)
        .groupBy("_key")
        .agg(
            F.min(column).alias(column),
            F.count(F.lit(1)).alias("accounts"),
            F.sort_array(F.collect_list(ids)).alias(f"{ids}s"),
        )
        .where(F.col("accounts") >= 2)
        .drop("_key")
    )


def unique_violations(df: DataFrame, column: str, case_and_accent_blind: bool = True) -> DataFrame:
    """Rows whose non-NULL value equals another row's, as one count."""
    key = folded(column) if case_and_accent_blind else F.col(column)
    groups = (
        df.where(F.col(column).isNotNull())
        .groupBy(key.alias("_key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return groups.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations")
    )


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row, as one count."""
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(
            F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0)
        ).cast("long").alias("violations")
    )


def check_not_null(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """NULL counts of every column declared NOT NULL, zero counts included.

    One pass per table: all its counts come from a single aggregation,
    then are unpivoted to one row per column.
    """
    parts = []
    for name, spec in specs.items():
        required = [c.name for c in spec.columns if not c.nullable]
        if not required:
            continue
        counts = tables[name].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in required]
        )
        parts.append(
            counts.unpivot([], required, "column_name", "null_rows").select(
                F.lit(name).alias("table_name"), "column_name", "null_rows"
            )
        )
    return _union(parts)


def check_foreign_key(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent value."""
    parents = parent.select(F.col(parent_column).alias("_parent_key"))
    return child.where(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def check_foreign_keys(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Orphans of every declared foreign key: child table, column, key, value."""
    parts = []
    for name, spec in specs.items():
        pk = spec.primary_key
        for c in spec.columns:
            if c.constraint != "foreign":
                continue
            orphans = check_foreign_key(tables[name], c.name, tables[c.ref_table], c.ref_column)
            parts.append(
                orphans.select(
                    F.lit(name).alias("child_table"),
                    F.lit(c.name).alias("child_column"),
                    F.col(pk).cast("long").alias("child_key"),
                    F.col(c.name).cast("long").alias("missing_id"),
                )
            )
    return _union(parts)


def domain_violation(spec_col, value) -> F.Column | None:
    """True where a non-NULL value breaks its declared source type."""
    kind = spec_col.source_kind
    if kind in ("VARCHAR", "TEXT"):
        return F.char_length(value) > F.lit(spec_col.varchar_length)
    if kind == "DECIMAL":
        precision, scale = spec_col.decimal_places
        return F.abs(value) >= F.lit(Decimal(10 ** (precision - scale)))
    if kind in ("DATE", "DATETIME"):
        year = F.year(value)
        return (year < 1000) | (year > 9999)
    return None


def check_domains(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Per declared column, non-NULL values that do not fit the source type.

    Text longer than its declared length in characters, decimals with
    more digits before the point than declared, dates outside years
    1000-9999.  64-bit ids never violate INT here.
    """
    parts = []
    for name, spec in specs.items():
        df = tables[name]
        aggs = []
        for c in spec.columns:
            bad = domain_violation(c, F.col(c.name))
            aggs.append(
                (F.count_if(F.col(c.name).isNotNull() & bad) if bad is not None else F.lit(0))
                .cast("long")
                .alias(c.name)
            )
        counts = df.agg(*aggs)
        parts.append(
            counts.unpivot([], spec.column_names, "column_name", "bad_values").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.create_map(
                    *[x for c in spec.columns for x in (F.lit(c.name), F.lit(c.source_type))]
                )[F.col("column_name")].alias("source_type"),
                "bad_values",
            )
        )
    return _union(parts)


def constraint_report(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """One row per declared check with its violation count, zeros included.

    primary_key: rows whose key is NULL or repeated; unique: rows whose
    value equals another row's under the accent- and case-blind comparison;
    foreign_key: rows with no parent; not_null: NULL rows.
    """
    parts = []
    for name, spec in specs.items():
        df = tables[name]
        for c in spec.columns:
            label = [F.lit(name).alias("table_name"), F.lit(c.name).alias("column_name")]
            if c.constraint == "primary":
                parts.append(primary_key_violations(df, c.name).select(*label, F.lit("primary_key").alias("check"), "violations"))
            elif c.constraint == "unique":
                parts.append(unique_violations(df, c.name).select(*label, F.lit("unique").alias("check"), "violations"))
            elif c.constraint == "foreign":
                orphans = check_foreign_key(df, c.name, tables[c.ref_table], c.ref_column)
                parts.append(
                    orphans.agg(F.count(F.lit(1)).alias("violations")).select(
                        *label, F.lit("foreign_key").alias("check"), "violations"
                    )
                )
        required = [c.name for c in spec.columns if not c.nullable]
        if required:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
            parts.append(
                counts.unpivot([], required, "column_name", "violations").select(
                    F.lit(name).alias("table_name"),
                    "column_name",
                    F.lit("not_null").alias("check"),
                    "violations",
                )
            )
    return _union(parts).withColumn("violations", F.col("violations").cast("long"))


def profile_columns(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Per declared column: rows, NULLs, exact distinct values, text lengths.

    Lengths are in characters and only for text columns.  Each column is read
    alone and reduced to its distinct values, texts to their 128-bit digests,
    so no row is multiplied and no long text shuffled.
    """
    parts = []
    for name, spec in specs.items():
        for c in spec.columns:
            value = F.col(c.name)
            is_text = c.source_kind in ("VARCHAR", "TEXT")
            length = F.char_length(value) if is_text else F.lit(None).cast("int")
            values = (
                tables[name]
                .groupBy((F.unhex(F.md5(value)) if is_text else value).alias("value"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(length).alias("shortest"), F.max(length).alias("longest"))
            )
            nulls = F.sum(F.when(F.col("value").isNull(), F.col("n")))
            parts.append(
                values.agg(
                    F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                    F.coalesce(nulls, F.lit(0)).alias("nulls"),
                    F.count("value").alias("distinct_values"),
                    F.min("shortest").alias("min_length"),
                    F.max("longest").alias("max_length"),
                ).select(F.lit(name).alias("table_name"), F.lit(c.name).alias("column_name"), "*")
            )
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
