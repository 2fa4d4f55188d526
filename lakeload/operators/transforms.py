"""Table transforms applied on the way into the lake.

Each takes and returns a DataFrame and is a single projection, so a chain of
them fuses into one code-generated stage with the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions import text as tx
from lakeload.spec import TableSpec, TextFormat


def project_columns(df: DataFrame, columns: Sequence[str | tuple[str, str] | Column]) -> DataFrame:
    """Pick, order and rename columns; the order becomes the file layout.

    Each entry is a column name, a ``(source, alias)`` pair or a Column.
    """
    out = []
    for c in columns:
        if isinstance(c, tuple):
            out.append(F.col(c[0]).alias(c[1]))
        else:
            out.append(c)
    return df.select(*out)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Up to ``n`` rows with all columns, as a post-load look at a table.

    Without ``order_by`` any ``n`` rows are returned; with it the first
    ``n`` in that order, repeatably.  Either way each task keeps at most
    ``n`` rows (a top-n), so the table is never gathered in one place.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def map_column_types(df: DataFrame, types: Mapping[str, T.DataType | str]) -> DataFrame:
    """Override the type of chosen columns (integer, text or exact decimal).

    Casts are exact: a value that does not fit raises instead of being
    rounded or dropped.
    """
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def format_datetimes(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add ``yyyy-MM-dd HH:mm:ss`` text of date-time columns (output -> input).

    Fractions of a second are cut off and no time-zone shift is applied.
    """
    return df.withColumns({out: tx.datetime_text(src) for out, src in columns.items()})


def format_dates(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add ``yyyy-MM-dd`` text of date columns (output -> input)."""
    return df.withColumns({out: tx.date_text(src) for out, src in columns.items()})


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def drop_record_delimiters(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Delete ``\\n``, ``\\r`` and ``\\x01`` from string columns (all by default)."""
    cols = string_columns(df) if columns is None else list(columns)
    return df.withColumns({c: tx.drop_record_delimiters(c) for c in cols})


def encode_nulls(
    df: DataFrame,
    string_token: str = "\\N",
    other_token: str = "\\N",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Render columns as text, writing NULL as a token per column kind.

    Integers in digits, decimals with their scale, dates and date-times in
    the lake's text forms; strings unchanged.
    """
    cols = df.columns if columns is None else list(columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for c in cols:
        token = string_token if isinstance(types[c], T.StringType) else other_token
        out[c] = F.coalesce(tx.value_text(c, types[c]), F.lit(token))
    return df.withColumns(out)


def with_split(
    lines: DataFrame, fmt: TextFormat = TextFormat(), line_col: str = "line", out: str = "_f"
) -> DataFrame:
    """Add each line's raw fields as column ``out``, computed once per line.

    The split is produced through a one-element generator.  Filters on
    values derived from the fields then stay above it; a plain projection
    would let the optimizer push such a filter below it and repeat the
    regular-expression split once per reference in the predicate.
    """
    return lines.select("*", F.explode(F.array(tx.split_fields(line_col, fmt))).alias(out))


def decode_fields(
    lines: DataFrame, fmt: TextFormat = TextFormat(), line_col: str = "line", out: str = "fields"
) -> DataFrame:
    """Add each line's fields with NULL tokens decoded and escapes removed."""
    raw = tx.split_fields(line_col, fmt)
    return lines.withColumn(out, F.transform(raw, lambda f: tx.decode_field(f, fmt)))


def decode_nulls(
    lines: DataFrame,
    keys: Sequence[str],
    fmt: TextFormat = TextFormat(),
    line_col: str = "line",
) -> DataFrame:
    """One row per field of each line: ``position`` from 1 and its ``value``.

    A field equal to the NULL token is NULL; every other field, the empty
    one included, is kept as raw text with its escapes.
    """
    return lines.select(
        *keys, F.posexplode(tx.split_fields(line_col, fmt)).alias("pos", "raw")
    ).select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("position"),
        tx.decode_null("raw", fmt).alias("value"),
    )


def lenient_typed(
    lines: DataFrame,
    fields: str,
    schema: T.StructType,
    keep: Sequence[str] = (),
    fmt: TextFormat = TextFormat(),
) -> DataFrame:
    """Bind the field array ``fields`` to ``schema``, casting leniently.

    Two projections: each field is decoded once, then cast; a single
    projection would decode a field once per reference in its cast.
    """
    return lines.select(*keep, *tx.decoded_fields(fields, schema, fmt)).select(
        *keep, *tx.typed_from_text(schema)
    )


def lenient_cast(
    lines: DataFrame,
    schema: T.StructType,
    keys: Sequence[str] = (),
    fmt: TextFormat = TextFormat(),
    line_col: str = "line",
) -> DataFrame:
    """Type each line by ``schema``; bad or missing values become NULL."""
    split = lines.select(*keys, tx.split_fields(line_col, fmt).alias("_f"))
    return lenient_typed(split, "_f", schema, keys, fmt)


def rows_as_text(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Each row as its table, its key and its values in column order as text; NULL stays NULL."""
    types = table.schema
    return table.select(
        F.lit(spec.name).alias("table_name"),
        F.col(spec.primary_key).cast("long").alias("row_key"),
        F.array(*[tx.value_text(c, types[c].dataType) for c in spec.column_names]).alias("fields"),
    )
