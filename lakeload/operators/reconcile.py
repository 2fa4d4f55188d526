"""Proving that a landed copy matches its source.

Cheapest first: row counts, then an order-free checksum of rendered lines,
then a sampled estimate of the mismatch rate, and finally the exact
multiset difference of lines.  All compare the source rendered exactly as
the writer lands it (``render_lines``) with the landed text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions import text as tx
from lakeload.operators.sizing import measured_broadcast
from lakeload.sources.delimited import render_lines
from lakeload.spec import PLAIN, TableSpec, TextFormat


def line_hash(line) -> F.Column:
    """Integer value of the first 15 hex digits of the line's MD5 digest.

    15 hex digits fit a signed 64-bit integer, so sums over a table stay
    exact in ``DECIMAL(38,0)`` and are independent of row order.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.conv(F.substring(F.md5(F.encode(c, "UTF-8")), 1, 15), 16, 10).cast("decimal(38,0)")


def reconcile_counts(sources: Mapping[str, DataFrame], landed: DataFrame) -> DataFrame:
    """Source rows against landed lines per table, with their difference.

    ``landed`` has ``table_name`` and one row per landed line.
    """
    src = _union(
        [df.agg(F.count(F.lit(1)).alias("source_rows")).select(F.lit(n).alias("table_name"), "source_rows") for n, df in sources.items()]
    )
    lines = landed.groupBy("table_name").agg(F.count(F.lit(1)).alias("landed_lines"))
    return (
        src.join(lines, "table_name", "left")
        .select(
            "table_name",
            "source_rows",
            F.coalesce("landed_lines", F.lit(0)).alias("landed_lines"),
        )
        .withColumn("difference", F.col("landed_lines") - F.col("source_rows"))
    )


def reconcile_checksums(
    sources: Mapping[str, DataFrame], landed: DataFrame, fmt: TextFormat = PLAIN
) -> DataFrame:
    """Row counts and summed line hashes of source and landed copy per table."""
    src = _union(
        [
            render_lines(df, fmt)
            .agg(F.count(F.lit(1)).alias("source_rows"), F.sum(line_hash("line")).alias("source_checksum"))
            .select(F.lit(n).alias("table_name"), "source_rows", "source_checksum")
            for n, df in sources.items()
        ]
    )
    dst = landed.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("landed_lines"), F.sum(line_hash("line")).alias("landed_checksum")
    )
    zero = F.lit(0).cast("decimal(38,0)")
    return src.join(dst, "table_name", "left").select(
        "table_name",
        "source_rows",
        F.coalesce("landed_lines", F.lit(0)).alias("landed_lines"),
        F.coalesce("source_checksum", zero).cast("decimal(38,0)").alias("source_checksum"),
        F.coalesce("landed_checksum", zero).cast("decimal(38,0)").alias("landed_checksum"),
    ).withColumn(
        "same",
        (F.col("source_rows") == F.col("landed_lines"))
        & (F.col("source_checksum") == F.col("landed_checksum")),
    )


def reconcile_rows(expected_lines: DataFrame, landed_lines: DataFrame) -> DataFrame:
    """Lines whose number of copies differs between source and landed copy.

    ``side`` is ``missing`` when the source has more copies and ``extra``
    when the landed copy has; ``copies`` is the difference.

    Two phases keep the shuffle small: net copy counts are first taken per
    128-bit line digest (16-byte keys, combined map-side), and only lines
    whose digest does not net to zero are then counted exactly by their
    text.  Equal lines always share a digest, so no difference is missed.
    The changed digests are broadcast only when measured small enough.
    """
    def signed(df: DataFrame, d: int) -> DataFrame:
        return df.select(F.unhex(F.md5(F.encode("line", "UTF-8"))).alias("h"), "line", F.lit(d).alias("d"))

    both = signed(expected_lines, 1).unionByName(signed(landed_lines, -1))
    changed, _ = measured_broadcast(
        both.groupBy("h").agg(F.sum("d").alias("n")).where(F.col("n") != 0).select("h"),
        row_bytes=32,
    )
    diff = (
        both.join(changed, "h", "left_semi")
        .groupBy("line")
        .agg(F.sum("d").alias("n"))
        .where(F.col("n") != 0)
    )
    return diff.select(
        F.when(F.col("n") > 0, "missing").otherwise("extra").alias("side"),
        "line",
        F.abs("n").cast("long").alias("copies"),
    )


# Sample size giving a 95% interval of +-0.005 for any rate (worst case 0.5).
MISMATCH_SAMPLE_ROWS = math.ceil((1.96 / 0.005) ** 2 * 0.25)


def estimate_mismatch_rate(
    expected_lines: DataFrame,
    landed_lines: DataFrame,
    sample_rows: int = MISMATCH_SAMPLE_ROWS,
    seed: int = 17,
) -> DataFrame:
    """Estimate the share of source lines found in no landed line.

    A Bernoulli sample of about ``sample_rows`` source lines is checked
    against the landed lines by 60-bit line hashes, a few hundred kilobytes
    whatever the table size.  With the
    default size the estimate is within 0.005 of the exact rate with 95%
    probability whatever the rate; small tables are checked whole.
    """
    total = expected_lines.count()
    fraction = 1.0 if total <= sample_rows else min(1.0, 1.3 * sample_rows / total)
    sample = expected_lines.select(line_hash("line").alias("h"))
    if fraction < 1.0:
        sample = sample.sample(fraction=fraction, seed=seed)
    # Fixed-width hashes of the sample, broadcast once measured small, so
    # the landed side is only scanned.
    wanted, _ = measured_broadcast(sample.distinct(), row_bytes=16)
    found = (
        landed_lines.select(line_hash("line").alias("h"))
        .join(wanted, "h", "left_semi")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    checked = sample.join(found, "h", "left")
    return checked.agg(
        (F.count_if(F.col("_hit").isNull()) / F.greatest(F.count(F.lit(1)), F.lit(1)))
        .cast("double")
        .alias("est_rate"),
        F.count(F.lit(1)).cast("long").alias("sampled_rows"),
    )


def audit_structure(
    landed: DataFrame, specs: Mapping[str, TableSpec], fmt: TextFormat = TextFormat()
) -> DataFrame:
    """Landed lines per table and field count, and those with a bad value.

    A value is bad when it is not the NULL token and does not parse as the
    lake type at its position (integers as 64-bit); positions beyond the
    layout are not checked.
    """
    parts = []
    for name, spec in specs.items():
        lines = landed.where(F.col("table_name") == name).select(
            "table_name", tx.split_fields("line", fmt).alias("f")
        )
        bad = F.lit(False)
        for i, c in enumerate(spec.columns):
            t = c.lake_spark_type()
            if isinstance(t, T.StringType):
                continue
            if isinstance(t, T.IntegerType):
                t = T.LongType()
            raw = F.get(F.col("f"), i)
            bad = bad | (raw.isNotNull() & ~tx.parses_as(raw, t, fmt))
        parts.append(lines.select("table_name", F.size("f").cast("int").alias("field_count"), bad.alias("bad")))
    return (
        _union(parts)
        .groupBy("table_name", "field_count")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("bad_value_lines"))
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_column_checksums(
    sources: Mapping[str, DataFrame], landed: DataFrame, fmt: TextFormat = PLAIN
) -> DataFrame:
    """Per table and column: value counts and hash sums on both sides.

    The source side is each field exactly as the writer renders it; the
    landed side is the raw field at the same position of each landed line.
    When a table's checksum differs, this shows which columns drifted (a
    comma inside a value shifts every later column).  Extra landed fields
    beyond the layout are not compared.
    """
    parts = []
    for name, df in sources.items():
        names = [f.name for f in df.schema.fields]
        fields = F.array(*[tx.field_text(f.name, f.dataType, fmt) for f in df.schema.fields])
        src = (
            df.select(F.posexplode(fields).alias("pos", "v"))
            .groupBy("pos")
            .agg(F.count("v").alias("source_values"), F.sum(line_hash("v")).alias("source_checksum"))
        )
        dst = (
            landed.where(F.col("table_name") == name)
            .select(F.posexplode(tx.split_fields("line", fmt)).alias("pos", "v"))
            .where(F.col("pos") < len(names))
            .groupBy("pos")
            .agg(F.count("v").alias("landed_values"), F.sum(line_hash("v")).alias("landed_checksum"))
        )
        zero = F.lit(0).cast("decimal(38,0)")
        parts.append(
            src.join(dst, "pos", "left").select(
                F.lit(name).alias("table_name"),
                F.element_at(F.array(*[F.lit(n) for n in names]), F.col("pos") + 1).alias("column_name"),
                F.col("source_values").cast("long").alias("source_values"),
                F.coalesce("landed_values", F.lit(0)).cast("long").alias("landed_values"),
                F.coalesce("source_checksum", zero).cast("decimal(38,0)").alias("source_checksum"),
                F.coalesce("landed_checksum", zero).cast("decimal(38,0)").alias("landed_checksum"),
            )
        )
    return _union(parts).withColumn(
        "same",
        (F.col("source_values") == F.col("landed_values"))
        & (F.col("source_checksum") == F.col("landed_checksum")),
    )
