"""Change-data-capture over the receipts change feed.

The feed is delivered at least once and out of order.  Every operator here
first keeps one copy per ``change_id`` (copies are identical rows), and
orders a receipt's changes by commit time, then ``change_id``; arrival
order never matters.

The feed is reduced to the last change of each receipt, which combines
map-side, before it meets the snapshot; applying changes again yields the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.operators.keys import next_in_order
from lakeload.operators.sizing import measured_broadcast

IMAGE = ("shopper_id", "sold_at", "total_amount")


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id; redelivered copies are identical."""
    return changes.dropDuplicates(["change_id"])


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str = "receipt_id") -> DataFrame:
    """The snapshot after applying the change feed.

    Per key the winning change is the one committed last (ties: highest
    change_id).  A winning insert or update sets the row's image, NULLs
    included, even for keys absent from the snapshot; a winning delete
    removes it; keys without changes keep their row.

    The feed is reduced to one change per key first.  If those fit, they are
    sent to the snapshot's tasks, and the snapshot itself is not shuffled.
    """
    latest = changes.groupBy(key).agg(F.max(F.struct("committed_at", "change_id", "op", *IMAGE)).alias("v"))
    winners, _ = measured_broadcast(latest.select(key, "v.op", *[f"v.{c}" for c in IMAGE]), row_bytes=64)
    return (
        snapshot.join(winners.select(key), key, "left_anti")
        .select(key, *IMAGE)
        .unionByName(winners.where(F.col("op") != "D").select(key, *IMAGE))
    )


def change_history(changes: DataFrame, key: str = "receipt_id") -> DataFrame:
    """Versions of each key from inserts and updates, with validity intervals.

    ``valid_to`` is the commit time of the key's next change of any kind,
    NULL for the current version.  The next change is found by position in
    the global order, so a key with a huge share of all changes is still
    spread over many tasks.
    """
    return (
        next_in_order(distinct_changes(changes), key, ["committed_at", "change_id"], ["committed_at"])
        .where(F.col("op").isin("I", "U"))
        .select(
            key,
            "change_id",
            F.col("committed_at").alias("valid_from"),
            F.col("next_committed_at").alias("valid_to"),
            *IMAGE,
        )
    )


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "receipt_id") -> DataFrame:
    """Keys inserted, deleted or updated between two snapshots.

    Values compare NULL-safely; keys with identical rows are not returned.
    Keys are unique within each snapshot, so the full join cannot fan out.
    """
    o = old.select(key, F.struct(*IMAGE).alias("o"))
    n = new.select(key, F.struct(*IMAGE).alias("n"))
    joined = o.join(n, key, "full")
    change = (
        F.when(F.col("o").isNull(), "inserted")
        .when(F.col("n").isNull(), "deleted")
        .when(~F.col("o").eqNullSafe(F.col("n")), "updated")
    )
    return joined.select(key, change.alias("change")).where(F.col("change").isNotNull())


def late_change_report(changes: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per commit date: changes, those arriving over an hour late, max delay."""
    # Zone-free difference of the wall-clock times, in seconds with fractions.
    delay = F.expr("timestampdiff(MICROSECOND, committed_at, arrived_at)") / 1e6
    return (
        distinct_changes(changes)
        .select(F.to_date("committed_at").alias("commit_date"), delay.alias("delay"))
        .groupBy("commit_date")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(F.col("delay") > late_seconds).alias("late_changes"),
            F.max("delay").cast("double").alias("max_delay_seconds"),
        )
    )


def insert_batch(changes: DataFrame) -> DataFrame:
    """Inserted rows of the feed, once per change, with their commit order."""
    return (
        distinct_changes(changes)
        .where(F.col("op") == "I")
        .select("committed_at", "change_id", *IMAGE)
    )


def daily_versions(snapshot: DataFrame, changes: DataFrame, key: str = "receipt_id") -> DataFrame:
    """Every state that a row had at the end of some day, with the days it lasted.

    A version holds at the end of each day from ``from_day`` up to, not
    including, ``to_day``.  Rows of the snapshot have no ``from_day``, and what
    holds today has no ``to_day``.  Of the changes to a key on one day only the
    last one counts, so no key has more versions than the feed has days.
    """
    last = changes.groupBy(key, F.to_date("committed_at").alias("from_day")).agg(
        F.max(F.struct("committed_at", "change_id", "op", *IMAGE)).alias("v")
    )
    in_order = Window.partitionBy(key).orderBy("from_day")
    changed = last.select(
        key, *[f"v.{c}" for c in IMAGE], "v.op", "from_day", F.lead("from_day").over(in_order).alias("to_day")
    )
    first_days, _ = measured_broadcast(
        changes.groupBy(key).agg(F.min(F.to_date("committed_at")).alias("to_day")), row_bytes=32
    )
    imported = snapshot.select(key, *IMAGE, F.lit(None).cast("date").alias("from_day")).join(first_days, key, "left")
    return imported.unionByName(changed.where(F.col("op").isin("I", "U")).drop("op"))


def monthly_totals_by_day(versions: DataFrame, days: DataFrame) -> DataFrame:
    """Receipts and revenue of each sale month as they stood at the end of each of ``days``.

    Each version adds to its month on its first day and takes itself away on the
    day that ends it.  Running sums over these few numbers give every day's
    totals from one pass, without building any day's table.
    """
    bounds = days.agg(F.min("as_of_date").alias("first_day"), F.max("as_of_date").alias("last_day"))
    month = F.substring(F.col("sold_at").cast("string"), 1, 7)
    amount = F.col("total_amount").cast("decimal(20,2)")
    moves = (
        versions.crossJoin(F.broadcast(bounds))
        .select(
            month.alias("sale_month"),
            amount.alias("amount"),
            F.explode(
                F.array(
                    F.struct(F.coalesce("from_day", "first_day").alias("day"), F.lit(1).alias("sign")),
                    F.struct(F.col("to_day").alias("day"), F.lit(-1).alias("sign")),
                )
            ).alias("move"),
        )
        .where("move.day is not null")
        .groupBy("sale_month", "move.day")
        .agg(
            F.sum("move.sign").alias("receipts"),
            F.sum(F.when(F.col("amount").isNotNull(), F.col("move.sign"))).alias("amounts"),
            F.sum(F.when(F.col("move.sign") > 0, F.col("amount")).otherwise(-F.col("amount"))).alias("revenue"),
        )
    )
    by_month = Window.partitionBy("sale_month").orderBy("day")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = moves.select(
        "sale_month",
        "day",
        F.date_sub(F.lead("day").over(by_month), 1).alias("until"),
        *[F.sum(c).over(so_far).alias(c) for c in ("receipts", "amounts", "revenue")],
    )
    every_day = totals.crossJoin(F.broadcast(bounds)).withColumn(
        "as_of_date", F.explode(F.sequence("day", F.coalesce("until", "last_day")))
    )
    return (
        every_day.join(F.broadcast(days), "as_of_date", "left_semi")
        .where("receipts > 0")
        .select(
            "as_of_date",
            "sale_month",
            "receipts",
            F.when(F.col("amounts") > 0, F.col("revenue")).cast("decimal(20,2)").alias("revenue"),
        )
    )
