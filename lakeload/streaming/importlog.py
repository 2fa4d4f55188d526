"""Monitoring the import log as a stream.

Counts, per hour of log time and table, the ERROR lines and the runs that
finished FAILED.  Identical redelivered log lines count once (checkpointed
dedupe state), a run's failure counts once per window, and no watermark
drops late lines: they update their own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.importlog import FINISHED_PREFIX
from lakeload.sources import lake
from lakeload.streaming.changes import deduplicated
from lakeload.streaming.common import MAX_BATCH_BYTES, file_stream, run_until_caught_up

LOG_SCHEMA = "run_id bigint, table_name string, logged_at timestamp_ntz, level string, message string"


def failures_by_hour(
    spark: SparkSession,
    incoming: str,
    sink_root: str,
    checkpoint: str,
    max_redelivery_delay: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Error lines and failed runs per one-hour window and table.

    ``max_redelivery_delay`` bounds the state kept to recognise repeated
    lines (see ``lakeload.streaming.changes.deduplicated``).
    """
    log = deduplicated(
        file_stream(spark, incoming, LOG_SCHEMA, max_batch_bytes=max_batch_bytes),
        ["run_id", "table_name", "logged_at", "level", "message"],
        "logged_at",
        max_redelivery_delay,
    )
    hour = F.window("logged_at", "1 hour")
    marks = log.where(
        (F.col("level") == "ERROR") | (F.col("message") == FINISHED_PREFIX + "FAILED")
    ).select(
        hour.alias("hour"),
        "table_name",
        (F.col("level") == "ERROR").alias("is_error"),
        F.when(F.col("message") == FINISHED_PREFIX + "FAILED", F.col("run_id")).alias("failed_run"),
    )
    counts = marks.groupBy("hour", "table_name").agg(
        F.count_if("is_error").alias("error_lines"),
        F.collect_set("failed_run").alias("failed"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        lake.write_version(
            batch.select(
                F.col("hour.start").alias("window_start"),
                F.col("hour.end").alias("window_end"),
                "table_name",
                "error_lines",
                F.size("failed").cast("long").alias("failed_runs"),
            ),
            sink_root,
        )

    run_until_caught_up(
        counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint
    )
    return lake.read_current(spark, sink_root)
