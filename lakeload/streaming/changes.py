"""Streaming jobs over the receipts change feed.

The feed is at least once (a change can be redelivered, identical) and
out of order (a change can arrive days after later-committed ones).

* ``dedupe_changes`` keeps each change_id once, with the seen ids in
  checkpointed state, so a restart never emits a change twice.
* ``change_window_counts`` counts distinct changes per commit hour and
  operation.  No watermark drops late rows: they update their own window.
* ``ChangeTable`` keeps the lake copy of receipts current.  Each
  micro-batch appends its winning version per receipt as a committed delta
  folder; the table is the base snapshot merged with all deltas, keeping
  per receipt the version committed last (ties: highest change_id).  The
  merge is a max, so replays of a batch after a failure, and late changes
  older than what is stored, cannot change the outcome.  ``compact``
  folds the deltas into a new base.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.changes import IMAGE
from lakeload.operators.sizing import measured_broadcast
from lakeload.sources import lake, storage
from lakeload.streaming.common import MAX_BATCH_BYTES, file_stream, run_until_caught_up

CHANGE_SCHEMA = (
    "change_id bigint, receipt_id bigint, op string, shopper_id bigint, "
    "sold_at timestamp_ntz, total_amount decimal(10,2), "
    "committed_at timestamp_ntz, arrived_at timestamp_ntz"
)


def deduplicated(stream: DataFrame, keys: list[str], time_col: str, max_redelivery_delay: str | None) -> DataFrame:
    """Drop redelivered copies from a stream, keeping the first of each key.

    By default every key seen stays in state, since a copy may arrive any
    time later.  Given ``max_redelivery_delay`` (such as ``"7 days"``), keys
    are forgotten once the watermark on ``time_col`` has passed them by that
    much, which bounds the state; a copy arriving later than that would then
    be kept again.
    """
    if not max_redelivery_delay:
        return stream.dropDuplicates(keys)
    # Watermarks need a zoned timestamp; a fixed zone shift does not matter
    # for a bound measured in hours or days.
    return (
        stream.withColumn("_event", F.col(time_col).cast("timestamp"))
        .withWatermark("_event", max_redelivery_delay)
        .dropDuplicatesWithinWatermark(keys)
        .drop("_event")
    )


def dedupe_changes(
    spark: SparkSession,
    incoming: str,
    sink: str,
    checkpoint: str,
    max_redelivery_delay: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the feed into ``sink`` once per change_id; return the sink.

    See ``deduplicated`` for ``max_redelivery_delay``.
    """
    changes = deduplicated(
        file_stream(spark, incoming, CHANGE_SCHEMA, max_batch_bytes=max_batch_bytes), ["change_id"], "arrived_at", max_redelivery_delay
    )
    run_until_caught_up(
        changes.writeStream.format("parquet").option("path", sink).outputMode("append"),
        checkpoint,
    )
    return spark.read.schema(CHANGE_SCHEMA).parquet(sink)


def change_window_counts(
    spark: SparkSession,
    incoming: str,
    sink_root: str,
    checkpoint: str,
    max_redelivery_delay: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Distinct changes per one-hour commit window and operation.

    Each micro-batch writes the complete, final-so-far counts as a new
    committed version of the sink table; the newest version is the answer.
    The counts are one row per hour and operation; the dedupe state is what
    grows, and ``max_redelivery_delay`` bounds it (see ``deduplicated``).
    """
    changes = deduplicated(
        file_stream(spark, incoming, CHANGE_SCHEMA, max_batch_bytes=max_batch_bytes), ["change_id"], "arrived_at", max_redelivery_delay
    )
    counts = changes.groupBy(F.window("committed_at", "1 hour"), "op").agg(
        F.count(F.lit(1)).alias("changes")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        lake.write_version(
            batch.select(
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "op",
                "changes",
            ),
            sink_root,
        )

    run_until_caught_up(
        counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint
    )
    return lake.read_current(spark, sink_root)


def _versions(df: DataFrame, is_change: int) -> DataFrame:
    if is_change:
        v = F.struct(
            F.lit(1).alias("is_change"), "committed_at", "change_id", "op", *[F.col(c) for c in IMAGE]
        )
    else:
        v = F.struct(
            F.lit(0).alias("is_change"),
            F.lit(None).cast("timestamp_ntz").alias("committed_at"),
            F.lit(None).cast("long").alias("change_id"),
            F.lit("S").alias("op"),
            *[F.col(c) for c in IMAGE],
        )
    return df.select("receipt_id", v.alias("v"))


class ChangeTable:
    """A lake table kept current by merging change batches, merge-on-read.

    Layout under ``root``: ``base/`` holds versioned snapshots of
    (receipt_id, v) where v is the winning version; ``deltas/`` holds one
    committed folder per applied batch.  A base folder is named after the
    last delta it contains, so readers add only newer deltas.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_root = f"{self.root}/base"
        self.delta_root = f"{self.root}/deltas"

    def initialise(self, snapshot: DataFrame) -> None:
        """Seed the table with a snapshot unless it already has one."""
        if storage.current_version(self.spark, self.base_root) is None:
            seed = _versions(snapshot, 0).groupBy("receipt_id").agg(F.max("v").alias("v"))
            seed.write.mode("errorifexists").parquet(
                f"{self.base_root}/{storage.VERSION_PREFIX}{0:020d}-seed"
            )

    def apply_batch(self, changes: DataFrame) -> None:
        """Append one batch: its winning version per receipt, as a new delta."""
        winners = _versions(changes, 1).groupBy("receipt_id").agg(F.max("v").alias("v"))
        lake.write_version(winners, self.delta_root)

    def _parts(self) -> tuple[str, list[str]]:
        base = storage.current_version(self.spark, self.base_root)
        if base is None:
            raise FileNotFoundError(f"change table {self.root} has no base snapshot")
        base_name = base.rsplit("/", 1)[-1]
        deltas = [
            p for p, ok in storage.versions(self.spark, self.delta_root)
            if ok and p.rsplit("/", 1)[-1] > base_name
        ]
        return base, deltas

    def _merged(self) -> DataFrame:
        """One winning version per receipt.  A base already holds exactly
        that, so only its rows that the deltas touch are compared; the rest
        is read as it is, without a shuffle if the deltas are small."""
        base, deltas = self._parts()
        rows = self.spark.read.parquet(base)
        if not deltas:
            return rows
        latest = self.spark.read.parquet(*deltas).groupBy("receipt_id").agg(F.max("v").alias("v"))
        latest, _ = measured_broadcast(latest, row_bytes=96)
        changed = latest.select("receipt_id")
        # A late change may lose to what the base has already.
        newest = (
            rows.join(changed, "receipt_id", "left_semi")
            .unionByName(latest)
            .groupBy("receipt_id")
            .agg(F.max("v").alias("v"))
        )
        return rows.join(changed, "receipt_id", "left_anti").unionByName(newest)

    def read(self) -> DataFrame:
        """Current rows: the latest version per receipt unless it is a delete."""
        return self._merged().where(F.col("v.op") != "D").select(
            "receipt_id", *[F.col(f"v.{c}").alias(c) for c in IMAGE]
        )

    def compact(self, min_deltas: int = 1) -> bool:
        """Fold the committed deltas into a new base once there are enough.

        Compaction rewrites the whole table, so it waits for ``min_deltas``
        deltas; until then readers merge the deltas on read.  Returns
        whether it compacted.
        """
        _, deltas = self._parts()
        if len(deltas) < max(min_deltas, 1):
            return False
        last = deltas[-1].rsplit("/", 1)[-1]
        # Sorts right after the last folded delta, before any newer one.
        name = f"{last}-{uuid.uuid4().hex[:8]}"
        self._merged().write.mode("errorifexists").parquet(f"{self.base_root}/{name}")
        return True


def upsert_changes(
    spark: SparkSession,
    snapshot: DataFrame,
    incoming: str,
    table_root: str,
    checkpoint: str,
    compact_after: int = 16,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Keep a receipts table current from the change feed stream.

    The table starts from ``snapshot``; every micro-batch of changes is
    merged in.  Progress lives in ``checkpoint``, so a stopped job resumes
    without losing or double-applying a change.  The deltas are folded into
    the base once ``compact_after`` of them have accumulated.
    """
    table = ChangeTable(spark, table_root)
    table.initialise(snapshot)
    stream = file_stream(spark, incoming, CHANGE_SCHEMA, max_batch_bytes=max_batch_bytes)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.apply_batch(batch)

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)
    table.compact(min_deltas=compact_after)
    return table.read()
