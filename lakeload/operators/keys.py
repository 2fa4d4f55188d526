"""Consecutive integer keys, as an auto-increment column assigns them.

``assign_surrogate_keys`` numbers rows 1, 2, 3... in a declared total order
without funnelling the table through one task:

1. a global sort range-partitions the rows on the whole order, so a hot
   leading value (one customer, one product) is still spread over tasks;
2. the sorted table is checkpointed, fixing each partition's rows;
3. a tiny per-partition count gives each partition its starting offset;
4. each row's key is its partition's offset plus its position within the
   partition, which ``monotonically_increasing_id`` encodes in its low bits.

Only step 3 gathers data, one row per partition, and it is joined back by
broadcast: its size is bounded by the partition count, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.session import work_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_surrogate_keys(
    df: DataFrame,
    name: str,
    order_by: Sequence[str | Column],
    start: int | Column = 1,
) -> DataFrame:
    """Add column ``name``: the row's position in ``order_by``, from ``start``.

    ``order_by`` must be a total order (unique over the rows); the keys then
    do not depend on how the input is partitioned.  ``start`` may be a
    one-value Column expression such as a scalar subquery result.
    """
    work_root(df.sparkSession)
    ordered = df.orderBy(*order_by)
    fixed = ordered.checkpoint(eager=True)
    tagged = fixed.withColumns(
        {
            "_pid": F.spark_partition_id(),
            "_local": F.monotonically_increasing_id()
            - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS),
        }
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + start_col).cast("long"))
        .drop("_pid", "_local", "_offset")
    )


def ntile_by_position(position: Column, total: Column, groups: int) -> Column:
    """The ``ntile(groups)`` bucket of a 1-based position among ``total`` rows.

    Buckets differ in size by at most one and earlier buckets are larger,
    as SQL's ``ntile`` assigns them, but computed from a global position so
    no single task has to see all rows.
    """
    q = F.floor(total / groups)
    r = total % groups
    big = r * (q + 1)
    return (
        F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big - 1) / q) + 1)
        .cast("int")
    )


def append_with_keys(
    spark,
    table: str,
    batch: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Append ``batch`` to ``table``, numbering new rows after the largest key.

    New rows get ``M+1, M+2, ...`` in ``order_by`` order, where ``M`` is the
    table's largest key (0 when empty).  Existing files are not rewritten:
    the batch is added as new files.  Assumes a single writer at a time.
    """
    target = spark.table(table)
    largest = target.agg(F.max(key)).first()[0]
    start = (largest or 0) + 1
    keyed = assign_surrogate_keys(batch, key, order_by, start=start)
    keyed.select(*target.columns).write.insertInto(table)
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table)


def next_in_order(
    df: DataFrame,
    group: str,
    order_by: Sequence[str],
    take: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """Add, per row, columns ``take`` of the next row of its group in order.

    The same answer as ``lead`` over a window partitioned by ``group``, but
    without gathering a group into one task: rows get consecutive positions
    in the global order (group, then ``order_by``), and each row is joined
    to the row at the next position, a join on a unique key that spreads
    evenly whatever the group sizes.  The next row counts only if it is in
    the same group; otherwise the added columns are NULL.
    """
    numbered = assign_surrogate_keys(df, "_pos", [group, *order_by])
    following = numbered.select(
        (F.col("_pos") - 1).alias("_pos"),
        F.col(group).alias("_next_group"),
        *[F.col(c).alias(prefix + c) for c in take],
    )
    same = F.col("_next_group").eqNullSafe(F.col(group))
    return (
        numbered.join(following, "_pos", "left")
        .select(
            *[F.col(c) for c in df.columns],
            *[F.when(same, F.col(prefix + c)).alias(prefix + c) for c in take],
        )
    )


def table_load(
    spark,
    batch: DataFrame,
    target: str,
    spec,
    location: str,
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Append a batch to the typed table ``target``, generating its keys.

    The table is created with the spec's declared types at ``location`` if
    it does not exist.  The batch supplies every column but the spec's
    primary key, which is numbered after the table's largest key in
    ``order_by`` order, as an auto-increment column would.  Existing files
    are not rewritten.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {target} ({spec.source_ddl()}) USING parquet LOCATION '{location}'"
    )
    key = spec.primary_key
    others = [c for c in spec.column_names if c != key]
    return append_with_keys(spark, target, batch.select(*others, *order_by_columns(order_by, others)), key, order_by)


def order_by_columns(order_by: Sequence[str | Column], present: Sequence[str]) -> list[str]:
    """Names in ``order_by`` that are plain columns not already in ``present``."""
    return [c for c in order_by if isinstance(c, str) and c not in present]
