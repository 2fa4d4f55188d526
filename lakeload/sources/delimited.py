"""Landing tables as delimited text and reading them back.

``delimited_write`` renders rows as lines (see ``lakeload.functions.text``)
and writes UTF-8 text part files with no header, quoting or trimming.
``snapshot_overwrite`` does so into a new version folder and makes it
current only when complete.  ``delimited_scan`` reads a folder of lines as
a typed table, binding fields by position.

Spark's CSV source is not used: it quotes and trims values, turns empty
strings into NULL and cannot express the escape rules of this format.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions import text as tx
from lakeload.sources import storage
from lakeload.spec import TextFormat


def render_lines(df: DataFrame, fmt: TextFormat) -> DataFrame:
    """One ``line`` per row of ``df``: its fields rendered and joined in order."""
    return df.select(tx.render_line(df.schema, fmt).alias("line"))


def delimited_write(df: DataFrame, path: str, fmt: TextFormat = TextFormat()) -> None:
    """Write ``df`` as delimited lines to a new folder ``path``.

    Each task writes its own part file; the folder gets a commit marker only
    once every part is written.  ``path`` must not exist yet.
    """
    (
        render_lines(df, fmt)
        .write.mode("errorifexists")
        .option("compression", fmt.compression)
        .text(path)
    )


@dataclass(frozen=True)
class SnapshotResult:
    """Outcome of landing one snapshot."""

    path: str
    rows: int


def snapshot_overwrite(
    df: DataFrame, root: str, fmt: TextFormat = TextFormat()
) -> SnapshotResult:
    """Land ``df`` as the new current snapshot under ``root``.

    The rows go to a new version folder beside the current one; the switch
    happens when the writer commits, so a failed write keeps the previous
    snapshot current and readable.  Rows are counted while writing.
    """
    path = storage.new_version_path(root)
    obs = Observation("landed")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    delimited_write(observed, path, fmt)
    if not storage.exists(df.sparkSession, f"{path}/{storage.COMMIT_MARKER}"):
        raise RuntimeError(f"snapshot at {path} was not committed")
    return SnapshotResult(path=path, rows=int(obs.get["rows"]))


def partitioned_snapshot(
    df: DataFrame,
    root: str,
    partition_col: str,
    order_col: str,
    fmt: TextFormat = TextFormat(),
) -> str:
    """Land ``df`` as a new snapshot with one folder per ``partition_col`` value.

    Rows are range-partitioned on (``partition_col``, ``order_col``) first,
    so each task writes a contiguous slice: a large partition value is
    spread over several tasks, and no task writes a small file for every
    value.  NULL values go to Spark's default partition folder.  The
    partition column is not repeated inside the lines.
    """
    content = df.drop(partition_col)
    lines = df.select(
        tx.render_line(content.schema, fmt).alias("value"), F.col(partition_col), F.col(order_col)
    )
    path = storage.new_version_path(root)
    (
        lines.repartitionByRange(partition_col, order_col)
        .drop(order_col)
        .write.mode("errorifexists")
        .option("compression", fmt.compression)
        .partitionBy(partition_col)
        .text(path)
    )
    return path


def current_snapshot(spark: SparkSession, root: str) -> str:
    """The folder of the current snapshot under ``root``; raises if none."""
    path = storage.current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of a text folder, blank lines included, as column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def scan_lines(
    lines: DataFrame,
    schema: T.StructType,
    fmt: TextFormat = TextFormat(),
    line_col: str = "line",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Type a table of lines by ``schema``, binding fields by position.

    Missing fields are NULL, extra ones are ignored and unparsable values
    become NULL, so no line is dropped or fails.  ``keep`` names columns of
    ``lines`` to carry along (such as a file name and line number).
    """
    fields = lines.select(*keep, tx.split_fields(line_col, fmt).alias("_fields"))
    decoded = fields.select(*keep, *tx.decoded_fields("_fields", schema, fmt))
    return decoded.select(*keep, *tx.typed_from_text(schema))


def delimited_scan(
    spark: SparkSession, path: str, schema: T.StructType, fmt: TextFormat = TextFormat()
) -> DataFrame:
    """Read a folder of delimited lines as a typed table."""
    return scan_lines(read_lines(spark, path), schema, fmt)
