"""Running streaming jobs over folders of arriving files.

Sources are file streams: each new file in the folder is read once, and
the query's checkpoint records which files were processed, so a restarted
query continues where it stopped.  ``run_until_caught_up`` processes all
files present now (``availableNow``) in micro-batches of a bounded number of
bytes, then stops; scheduling it repeatedly gives an incremental job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

# What a micro-batch reads at most, unless one file alone is larger.
MAX_BATCH_BYTES = 1 << 30


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | str,
    fmt: str = "parquet",
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """A stream of the rows of files arriving in ``folder``.

    A micro-batch takes as many waiting files as fit ``max_batch_bytes``, and
    at least one, so many small files share a batch.
    """
    return (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("maxBytesPerTrigger", str(max_batch_bytes))
        .load(folder)
    )


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Run a stream over everything available now, then stop; raise on failure."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name or query.id} failed: {query.exception()}")
