"""Broadcasting a join side only after measuring it.

A broadcast ships one side of a join to every task; it is only safe when
that side is known to be small.  ``measured_broadcast`` materializes the
side once (a reliable checkpoint, so it is not recomputed), counts its
rows and returns it with a broadcast hint when rows times the row width
fit the limit, and unchanged otherwise, leaving Spark to shuffle both
sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.session import work_root

# Largest side, in bytes, that is shipped to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def measured_broadcast(
    df: DataFrame, row_bytes: int, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> tuple[DataFrame, int]:
    """``df`` materialized, with a broadcast hint if it fits; and its row count."""
    work_root(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    rows = fixed.count()
    if rows * row_bytes <= limit_bytes:
        return F.broadcast(fixed), rows
    return fixed, rows


# Keys on at least this share of rows are joined apart, so there are at most 200 of them.
HOT_SHARE = 0.005


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, row_bytes: int, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Left join to a table in which ``key`` is unique, without gathering hot keys.

    A dimension that fits is sent to the tasks that hold the facts.  Beyond that
    both sides are shuffled, but for facts with a hot key: only the few dimension
    rows of those keys are sent out, and their facts stay where they are.
    """
    side, rows = measured_broadcast(dimension, row_bytes, limit_bytes)
    if rows * row_bytes <= limit_bytes:
        return facts.join(side, key, "left")
    least = max(1, int(facts.count() * HOT_SHARE))
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    hot = [row[0] for row in counts.where(F.col("n") > least).select(key).collect()]
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    # Rows without a key match nothing and needn't meet in one task either.
    apart = F.col(key).isNull() | is_hot
    spread = facts.where(apart).join(F.broadcast(side.where(is_hot)), key, "left")
    return spread.unionByName(facts.where(~apart).join(side, key, "left"))
