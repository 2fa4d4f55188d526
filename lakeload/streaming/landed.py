"""Ingesting landed lines as their files arrive.

Incoming files hold landed line records (``file_path``, ``line_no``,
``line``).  Each new file is parsed once into typed rows with the lenient
lake reader and appended to a Parquet lake table; the file sink's log and
the query checkpoint make the append exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.operators.transforms import lenient_cast
from lakeload.sources import catalog, lake
from lakeload.spec import TableSpec, TextFormat
from lakeload.streaming.common import MAX_BATCH_BYTES, file_stream, run_until_caught_up

LINE_SCHEMA = "table_name string, file_path string, line_no bigint, line string"


def ingest_landed_files(
    spark: SparkSession,
    incoming: str,
    spec: TableSpec,
    sink: str,
    checkpoint: str,
    fmt: TextFormat = TextFormat(mode="plain"),
    database: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Parse newly arrived lines of ``spec``'s table and append them to ``sink``.

    With ``database``, the sink is also registered there as a table named
    after the source table; readers of it see committed files only.
    """
    lines = file_stream(spark, incoming, LINE_SCHEMA, max_batch_bytes=max_batch_bytes)
    typed = lenient_cast(lines, spec.lake_schema(), ["file_path", "line_no"], fmt)
    run_until_caught_up(
        typed.writeStream.format("parquet").option("path", sink).outputMode("append"),
        checkpoint,
    )
    if database:
        catalog.ensure_database(spark, database, f"{sink.rstrip('/')}_catalog")
        return lake.register_table(spark, database, spec.name, sink)
    return spark.read.schema(typed.schema).parquet(sink)
