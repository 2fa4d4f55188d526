"""Building copies of tables in which every declared constraint holds.

Rows enter as into a database that enforces the constraints: table by table,
parents first, each in the order of its primary key.  A rejected row holds no
unique value and is no parent, so whether a row is accepted depends on others
before it.  This is settled with joins and aggregations, not row by row:

* what a row's own values tell is one projection;
* parents are the accepted keys of tables that are already settled;
* the first acceptable row of each unique value is accepted.  With several
  unique columns a row may lose one value and so free another, so the rows
  still open are settled in rounds, nearly always one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.unicode import folded
from lakeload.operators.constraints import domain_violation
from lakeload.operators.sizing import HOT_SHARE
from lakeload.session import work_root
from lakeload.sources import catalog, lake
from lakeload.spec import ColumnSpec, TableSpec

# Rows that one task joins to their parents, sorts and writes, however large the table is.
TASK_ROWS = 500_000


def parents_first(specs: Mapping[str, TableSpec]) -> Iterator[TableSpec]:
    """The tables in an order in which each comes after those it refers to."""
    left = dict(specs)
    while left:
        ready = [s for s in left.values() if not any(c.ref_table in left for c in s.columns)]
        if not ready:
            raise ValueError(f"tables refer to each other or themselves: {', '.join(left)}")
        for spec in ready:
            yield left.pop(spec.name)


def _any(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _own_fault(spec: TableSpec) -> Column:
    """The first fault that a row's own values show, or null."""
    missing = _any([F.col(c.name).isNull() for c in spec.columns if not c.nullable or c.constraint == "primary"])
    checks = [domain_violation(c, F.col(c.name)) for c in spec.columns]
    unfit = _any([F.coalesce(check, F.lit(False)) for check in checks if check is not None])
    return F.when(missing, "not_null").when(unfit, "bad_value")


def _unique_value(column: ColumnSpec) -> Column:
    """A column's value as its unique constraint compares it: texts without accents and case."""
    return folded(column.name) if column.source_kind in ("VARCHAR", "TEXT") else F.col(column.name).cast("string")


def _holders(rows: DataFrame, unique: list[str]) -> DataFrame:
    """Of rows with a total order ``_at``, those accepted when each may repeat no value of an accepted one."""
    if len(unique) == 1:
        return rows.groupBy(unique[0]).agg(F.min("_at").alias("_at"), F.count(F.lit(1)).alias("n")).where(
            F.col(unique[0]).isNotNull()
        ).drop("n")
    accepted, left = None, rows.select("_at", *unique).checkpoint()
    while not left.isEmpty():
        firsts = left
        for value in unique:
            first = left.where(F.col(value).isNotNull()).groupBy(value).agg(F.min("_at").alias(f"_first_{value}"))
            firsts = firsts.join(first, value, "left")
        is_first = [F.coalesce(F.col(f"_first_{v}") == F.col("_at"), F.lit(True)) for v in unique]
        found = firsts.where(~_any([~first for first in is_first])).select("_at", *unique).checkpoint()
        accepted = found if accepted is None else accepted.unionAll(found)
        left = left.join(found.select("_at"), "_at", "left_anti")
        for value in unique:
            left = left.join(found.where(F.col(value).isNotNull()).select(value), value, "left_anti")
        left = left.select("_at", *unique).checkpoint()
    return rows.select("_at", *unique).limit(0) if accepted is None else accepted


def _with_parent(judged: DataFrame, rows: DataFrame, column: ColumnSpec, known: DataFrame) -> DataFrame:
    """Add ``_has_<column>``: true where the row's parent is among the ``known`` ones, else null.

    Rows are dealt out by their number, as columns of ids take far more memory
    than their compressed size tells.  ``_spread`` parts the children of a parent
    with very many, and rows without a parent; these few parents are looked up first.
    """
    name, has, total = column.name, f"_has_{column.name}", rows.count()
    tasks = total // TASK_ROWS + 1
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return judged.join(known.withColumn(has, F.lit(True)), name, "left")
    # At most 1 / HOT_SHARE keys.
    hot = rows.where(F.col(name).isNotNull()).groupBy(name).count().where(F.col("count") > total * HOT_SHARE).select(name)
    keys = [row[0] for row in hot.collect()]
    found = [row[0] for row in known.where(F.col(name).isin(keys)).distinct().collect()] if keys else []
    apart = F.col(name).isNull() | (F.col(name).isin(keys) if keys else F.lit(False))
    children = judged.withColumn("_spread", F.when(apart, F.xxhash64(*rows.columns).bitwiseOR(F.lit(1))).otherwise(F.lit(0)))
    # Always 0 for a parent, but no constant, which Spark would leave out when it deals out the rows.
    parents = known.select(name, F.col(name).isNull().cast("long").alias("_spread"), F.lit(True).alias(has))
    by = [name, "_spread"]
    joined = children.repartition(tasks, *by).join(parents.repartition(tasks, *by), by, "left").drop("_spread")
    return joined.withColumn(has, F.when(F.col(name).isin(found), True).otherwise(F.col(has))) if found else joined


def settle_rows(rows: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``reason``: why each row is rejected, or null if it is accepted.

    ``parents`` holds the accepted rows of every table that ``spec`` refers to.
    The reason is the first that applies of not_null, bad_value, duplicate and
    no_parent.  Of rows that share a primary key, one is accepted, whatever
    order they are stored in.
    """
    key = spec.primary_key
    judged = rows.select(*spec.column_names, _own_fault(spec).alias("_fault"))
    for c in spec.columns:
        if c.constraint == "foreign":
            judged = _with_parent(judged, rows, c, parents[c.ref_table].select(F.col(c.ref_column).alias(c.name)))
    orphan = _any([
        F.col(c.name).isNotNull() & F.col(f"_has_{c.name}").isNull() for c in spec.columns if c.constraint == "foreign"
    ])
    repeated_key = not rows.groupBy(key).count().where(F.col("count") > 1).isEmpty()
    unique = [c for c in spec.columns if c.constraint == "unique" or repeated_key and c.constraint == "primary"]
    if not unique:
        reason = F.coalesce("_fault", F.when(orphan, "no_parent"))
        return judged.select(*spec.column_names, reason.alias("reason"))

    values = {f"_unique_{c.name}": _unique_value(c) for c in unique}
    # Equal rows can't be told apart, so any order among them will do once it is fixed.
    order = F.struct(key, *([F.xxhash64(*spec.column_names), F.monotonically_increasing_id()] if repeated_key else []))
    judged = judged.select(
        *spec.column_names, "_fault", orphan.alias("_orphan"), order.alias("_at"), *(v.alias(n) for n, v in values.items())
    ).checkpoint()
    accepted = _holders(judged.where(F.col("_fault").isNull() & ~F.col("_orphan")), list(values))
    for value in values:
        holder = accepted.where(F.col(value).isNotNull()).select(value, F.col("_at").alias(f"_held{value}"))
        judged = judged.join(holder, value, "left")
    duplicate = _any([F.coalesce(F.col(f"_held{value}") < F.col("_at"), F.lit(False)) for value in values])
    reason = F.coalesce("_fault", F.when(duplicate, "duplicate").when(F.col("_orphan"), "no_parent"))
    return judged.select(*spec.column_names, reason.alias("reason"))


def build_trusted_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec], lake_root: str, database: str
) -> DataFrame:
    """Write accepted rows as typed tables, registered in ``database``, and rejected ones beside them.

    Each table is written once, its accepted and rejected rows in folders of
    their own.  The rejected rows keep all their values in tables named
    ``<table>_rejected``.  Returns ``table_name``, ``row_key`` and ``reason``
    of every rejected row.
    """
    work_root(spark)
    catalog.ensure_database(spark, database, f"{lake_root}/_database")
    accepted, rejected = {}, []
    for spec in parents_first(specs):
        settled = settle_rows(tables[spec.name], spec, accepted).withColumn("accepted", F.col("reason").isNull())
        path = lake.write_version(settled, f"{lake_root}/{spec.name}", partition_by=["accepted"])
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tables[spec.name].select(*spec.column_names).schema)
        accepted[spec.name] = lake.register_table(
            spark, database, spec.name, f"{path}/accepted=true", ddl=columns
        )
        faulty = lake.register_table(
            spark, database, f"{spec.name}_rejected", f"{path}/accepted=false", ddl=f"{columns}, reason string"
        )
        rejected.append(
            faulty.select(F.lit(spec.name).alias("table_name"), F.col(spec.primary_key).cast("long").alias("row_key"), "reason")
        )
    return reduce(DataFrame.unionAll, rejected)
