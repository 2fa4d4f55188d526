"""Declarative specs: one description per table drives every step.

A ``TableSpec`` lists a table's columns in file order with their declared
source type (as the source database declares it) and lake type (as the lake
table declares it).  Extraction, type mapping, the text layout, the lake DDL
and the constraint checks are all derived from it, so the schema is written
once instead of once per tool.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class TextFormat:
    """Layout of landed text: delimiter, escape character and NULL tokens.

    ``mode="escaped"`` puts the escape character before every delimiter and
    escape character inside a value, so any value round-trips.  ``"plain"``
    writes values as they are, the layout of the legacy import tool; a value
    holding the delimiter then shifts later fields.

    ``null_string`` stands for NULL in text columns and ``null_non_string`` in
    all others; each means NULL only in its own kind of column.  In escaped mode
    a token must hold an escape that no written value has, as ``\\N`` does, so
    that no value is mistaken for NULL.  The empty field will also do for
    columns that aren't text, as their values are never empty.
    """

    delimiter: str = ","
    escape: str = "\\"
    null_string: str = "\\N"
    null_non_string: str = "\\N"
    mode: str = "escaped"
    # Codec of landed part files: none, or e.g. bzip2 (splittable) or gzip.
    compression: str = "none"

    def __post_init__(self) -> None:
        if self.mode not in ("escaped", "plain"):
            raise ValueError(f"unknown text mode {self.mode!r}")
        if len(self.delimiter) != 1 or len(self.escape) != 1:
            raise ValueError("delimiter and escape must be single characters")
        if self.mode == "escaped":
            d, e = re.escape(self.delimiter), re.escape(self.escape)
            for token in {self.null_string, self.null_non_string or self.null_string}:
                one_field = re.fullmatch(f"([^{d}{e}\r\n]|{e}[^\r\n])*", token)
                if not one_field or re.fullmatch(f"([^{d}{e}]|{e}[{d}{e}])*", token):
                    raise ValueError(f"NULL token {token!r} can't be told from text in escaped mode")

    @property
    def null_tokens(self) -> tuple[str, ...]:
        """The distinct NULL tokens, that of text columns first."""
        return tuple(dict.fromkeys((self.null_string, self.null_non_string)))


# Metadata of a schema field that holds dates or numbers as text: it takes the
# NULL token of columns that aren't text.
RENDERED = "rendered"


def null_token(field: T.StructField, fmt: TextFormat) -> str:
    """The token that stands for NULL in a column."""
    is_text = isinstance(field.dataType, T.StringType) and not field.metadata.get(RENDERED)
    return fmt.null_string if is_text else fmt.null_non_string


ESCAPED = TextFormat()
PLAIN = TextFormat(mode="plain")

_VARCHAR = re.compile(r"^VARCHAR\((\d+)\)$", re.IGNORECASE)
_DECIMAL = re.compile(r"^DECIMAL\((\d+),\s*(\d+)\)$", re.IGNORECASE)

# Largest number of characters the source's TEXT type holds.
TEXT_MAX_CHARS = 65535


@dataclass(frozen=True)
class ColumnSpec:
    """One declared column.

    ``source_type`` is one of INT, VARCHAR(n), TEXT, DECIMAL(p,s), DATE or
    DATETIME; ``lake_type`` is INT, STRING or DECIMAL(p,s).  Key columns
    (primary or foreign) hold 64-bit ids.
    """

    name: str
    source_type: str
    lake_type: str
    nullable: bool = True
    max_length: int | None = None
    constraint: str | None = None
    ref_table: str | None = None
    ref_column: str | None = None

    @property
    def is_key(self) -> bool:
        return self.constraint in ("primary", "foreign")

    @property
    def source_kind(self) -> str:
        t = self.source_type.upper()
        if _VARCHAR.match(t):
            return "VARCHAR"
        if _DECIMAL.match(t):
            return "DECIMAL"
        return t

    @property
    def varchar_length(self) -> int | None:
        m = _VARCHAR.match(self.source_type)
        if m:
            return int(m.group(1))
        if self.source_kind == "TEXT":
            return TEXT_MAX_CHARS
        return None

    @property
    def decimal_places(self) -> tuple[int, int]:
        """Declared precision and scale of a DECIMAL column."""
        precision, scale = _DECIMAL.match(self.source_type).groups()
        return int(precision), int(scale)

    def lake_spark_type(self) -> T.DataType:
        """The Spark type the lake table exposes for this column."""
        return spark_type_of(self.lake_type, wide_int=self.is_key)

    def source_spark_type(self) -> T.DataType:
        """The Spark type a faithful extraction yields."""
        kind = self.source_kind
        if kind == "INT":
            return T.LongType() if self.is_key else T.IntegerType()
        if kind in ("VARCHAR", "TEXT"):
            return T.StringType()
        if kind == "DECIMAL":
            p, s = _DECIMAL.match(self.source_type).groups()
            return T.DecimalType(int(p), int(s))
        if kind == "DATE":
            return T.DateType()
        if kind == "DATETIME":
            return T.TimestampNTZType()
        raise ValueError(f"unsupported source type {self.source_type}")


def spark_type_of(lake_type: str, wide_int: bool = False) -> T.DataType:
    """Map a lake type name to a Spark type; ids use 64-bit integers."""
    t = lake_type.strip().upper()
    if t in ("INT", "INTEGER"):
        return T.LongType() if wide_int else T.IntegerType()
    if t == "BIGINT":
        return T.LongType()
    if t == "STRING":
        return T.StringType()
    m = _DECIMAL.match(t)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unsupported lake type {lake_type}")


@dataclass(frozen=True)
class TableSpec:
    """A table to migrate: its columns in file order and how to extract it.

    ``query`` replaces the table with a SELECT the source evaluates.
    ``split_by`` names an integer column for reading in key ranges: either
    ``num_partitions`` of them, or, when ``rows_per_partition`` is set, as
    many as the source's row count needs.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    query: str | None = None
    split_by: str | None = None
    num_partitions: int = 1
    rows_per_partition: int | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def primary_key(self) -> str | None:
        for c in self.columns:
            if c.constraint == "primary":
                return c.name
        return None

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def lake_schema(self) -> T.StructType:
        """Schema of the registered lake table, in file order.

        Columns that the source doesn't declare as text but the lake does, such
        as dates, are marked as rendered.
        """
        fields = []
        for c in self.columns:
            rendered = isinstance(c.lake_spark_type(), T.StringType) and c.source_kind not in ("VARCHAR", "TEXT")
            fields.append(T.StructField(c.name, c.lake_spark_type(), True, {RENDERED: True} if rendered else None))
        return T.StructType(fields)

    def source_ddl(self) -> str:
        """Column list with the types a faithful copy of the source has."""
        return ", ".join(
            f"{c.name} {c.source_spark_type().simpleString().upper()}" for c in self.columns
        )

    def lake_ddl(self) -> str:
        """The lake column list, e.g. ``a INT, b STRING``."""
        return ", ".join(f"{c.name} {c.lake_type}" for c in self.columns)


def specs_from_rows(rows) -> dict[str, TableSpec]:
    """Build table specs from declared-column rows (as in ``column_specs``).

    Rows carry table_name, position, column_name, source_type, lake_type,
    nullable, max_length, constraint_kind, ref_table and ref_column.
    """
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append(r)
    specs = {}
    for table, cols in by_table.items():
        cols = sorted(cols, key=lambda r: r["position"])
        specs[table] = TableSpec(
            name=table,
            columns=tuple(
                ColumnSpec(
                    name=r["column_name"],
                    source_type=r["source_type"],
                    lake_type=r["lake_type"],
                    nullable=bool(r["nullable"]),
                    max_length=r["max_length"],
                    constraint=r["constraint_kind"],
                    ref_table=r["ref_table"],
                    ref_column=r["ref_column"],
                )
                for r in cols
            ),
        )
    return specs


def specs_from_frame(column_specs: DataFrame) -> dict[str, TableSpec]:
    """Read table specs from a declared-columns table.

    The declaration holds one row per column of the schema, a fixed and
    small set, so it is brought to the driver to plan the jobs.
    """
    rows = [r.asDict() for r in column_specs.collect()]
    return specs_from_rows(rows)
