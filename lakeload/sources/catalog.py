"""Registering landed folders as external lake tables.

A landed table is exposed under its name as a view over a raw ``text``
table of its lines.  The raw table points at the current snapshot folder and
does not own the files; the view applies the lake schema on read, binding
fields by position with the same rules as ``delimited_scan``.  The default
catalog has no Hive SerDe for delimited text, hence the view.

Registration is idempotent: the database and table are created when absent,
an existing registration of the same root and schema is moved to the newest
snapshot, and one with another root or schema is an error.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions import text as tx
from lakeload.sources import delimited
from lakeload.spec import TextFormat, null_token

ROOT_PROPERTY = "lakeload.root"
SCHEMA_PROPERTY = "lakeload.schema"
FORMAT_PROPERTY = "lakeload.format"
RAW_SUFFIX = "__lines"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _raw(text: str) -> str:
    if "'" in text:
        raise ValueError("pattern may not contain a quote")
    return f"r'{text}'"


def typed_view_sql(raw_table: str, schema: T.StructType, fmt: TextFormat, line_column: str | None = None) -> str:
    """SQL typing the lines of ``raw_table`` by ``schema``.

    The same steps as ``lakeload.functions.text.typed_fields``: split at
    unescaped delimiters, NULL token to NULL, unescape, lenient cast.
    ``line_column`` names a last column for the line that each row comes from.
    """
    split = (
        f"regexp_extract_all(concat({_raw(fmt.delimiter)}, value), "
        f"{_raw(tx._split_pattern(fmt))}, 1)"
    )
    unescape = _raw("(?s)" + re.escape(fmt.escape) + "(.)")
    decoded = [
        f"CASE WHEN instr(_r{i}, {_raw(fmt.escape)}) > 0 THEN regexp_replace(_r{i}, {unescape}, '$1') "
        f"ELSE _r{i} END AS _d{i}"
        for i in range(len(schema.fields))
    ]
    raw_fields = [f"nullif(get(_f, {i}), {_raw(null_token(f, fmt))}) AS _r{i}" for i, f in enumerate(schema.fields)]
    typed = []
    for i, f in enumerate(schema.fields):
        d = f"_d{i}"
        t = f.dataType
        if isinstance(t, T.StringType):
            expr = d
        elif isinstance(t, (T.LongType, T.IntegerType)):
            expr = f"CASE WHEN {d} RLIKE {_raw(tx.INTEGER_TEXT)} THEN try_cast({d} AS {t.simpleString().upper()}) END"
        elif isinstance(t, T.DecimalType):
            expr = f"CASE WHEN {d} RLIKE {_raw(tx.DECIMAL_TEXT)} THEN try_cast({d} AS {t.simpleString().upper()}) END"
        else:
            expr = f"try_cast({d} AS {t.simpleString().upper()})"
        typed.append(f"{expr} AS {_quote(f.name)}")
    split = f"{split} AS _f"
    if line_column:
        typed.append(f"_line AS {_quote(line_column)}")
        decoded.append("_line")
        raw_fields.append("_line")
        split += ", value AS _line"
    return (
        f"SELECT {', '.join(typed)} FROM "
        f"(SELECT {', '.join(decoded)} FROM (SELECT {', '.join(raw_fields)} FROM "
        f"(SELECT {split} FROM {raw_table})))"
    )


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the lake database if absent and make it current."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{location}'"
    )
    spark.catalog.setCurrentDatabase(database)


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    return {r["key"]: r["value"] for r in rows}


def _digest(value: str) -> str:
    """A property's value as it is kept: Spark hides values with words like "token" when they are read."""
    return hashlib.sha256(value.encode("utf-8")).hexdigest()


def _location(spark: SparkSession, table: str) -> str:
    rows = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
        .where("col_name = 'Location'")
        .collect()
    )
    return rows[0]["data_type"] if rows else ""


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return re.sub(r"^file:(//)?", "", p).rstrip("/")

    return norm(a) == norm(b)


def external_table(
    spark: SparkSession,
    database: str,
    name: str,
    schema: T.StructType,
    root: str,
    fmt: TextFormat = TextFormat(),
    database_location: str | None = None,
    versioned: bool = True,
    line_column: str | None = None,
) -> DataFrame:
    """Register the current snapshot under ``root`` as table ``database.name``.

    Creates the database (at ``database_location``) and the table if absent
    and makes the database current.  Raises if ``name`` is already
    registered over another root or with another schema or format.  After a
    new snapshot it moves the table to it and refreshes cached listings.
    With ``versioned=False`` ``root`` is itself the folder of lines, as the
    legacy import tool leaves it; files are read in place, never copied.
    ``line_column`` names a further column with the line each row comes from.
    Returns the table.
    """
    ensure_database(
        spark, database, database_location or f"{root.rstrip('/')}_{database}_catalog"
    )
    snapshot = delimited.current_snapshot(spark, root) if versioned else root
    raw = f"{_quote(database)}.{_quote(name + RAW_SUFFIX)}"
    view = f"{_quote(database)}.{_quote(name)}"
    props = {
        ROOT_PROPERTY: root.rstrip("/"),
        SCHEMA_PROPERTY: schema.simpleString(),
        FORMAT_PROPERTY: "-".join(
            [str(ord(ch)) for ch in fmt.delimiter + fmt.escape + "".join(fmt.null_tokens)]
            + ["empty"] * ("" in fmt.null_tokens)
        ),
    }
    if spark.catalog.tableExists(f"{database}.{name}{RAW_SUFFIX}"):
        have = _properties(spark, raw)
        for key, want in props.items():
            # Tables registered earlier hold the value itself.
            if have.get(key) not in (_digest(want), want):
                raise ValueError(f"table {database}.{name} exists with another {key.split('.')[-1]} than {want!r}")
        if not _same_path(_location(spark, raw), snapshot):
            spark.sql(f"ALTER TABLE {raw} SET LOCATION '{snapshot}'")
        spark.sql(f"REFRESH TABLE {raw}")
    else:
        if spark.catalog.tableExists(f"{database}.{name}"):
            raise ValueError(f"table {database}.{name} exists and is not a landed table")
        prop_sql = ", ".join(f"'{k}'='{_digest(v)}'" for k, v in props.items())
        spark.sql(
            f"CREATE TABLE {raw} (value STRING) USING text "
            f"LOCATION '{snapshot}' TBLPROPERTIES ({prop_sql})"
        )
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {typed_view_sql(raw, schema, fmt, line_column)}")
    return spark.table(view)


def appended_table(
    spark: SparkSession,
    database: str,
    name: str,
    schema: T.StructType,
    root: str,
    batches: list[str],
    fmt: TextFormat = TextFormat(),
) -> DataFrame:
    """Register the folders ``batches`` under ``root`` together as table ``database.name``.

    Each batch is a partition of the raw table.  A later call adds the batches
    that are new and leaves the others as they are.  Returns the table.
    """
    ensure_database(spark, database, f"{root.rstrip('/')}_{database}_catalog")
    raw = f"{_quote(database)}.{_quote(name + RAW_SUFFIX)}"
    view = f"{_quote(database)}.{_quote(name)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {raw} (value STRING, batch STRING) USING text "
        f"PARTITIONED BY (batch) LOCATION '{root}'"
    )
    if batches:
        partitions = " ".join(f"PARTITION (batch='{path.rsplit('/', 1)[-1]}') LOCATION '{path}'" for path in batches)
        spark.sql(f"ALTER TABLE {raw} ADD IF NOT EXISTS {partitions}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {typed_view_sql(raw, schema, fmt)}")
    return spark.table(view)


LINES_PROPERTY = "lakeload.lines"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_of_files(
    spark: SparkSession,
    database: str,
    name: str,
    schema: T.StructType,
    files: Mapping[str, str],
    fmt: TextFormat = TextFormat(),
) -> DataFrame:
    """Register landed files, given as names with their folders, together as table ``database.name``.

    An existing table goes over to the new files at once: a new raw table is
    filled first and then put under the view, so that readers see either the
    old files or the new ones.  ``file_lines`` reads the lines with their file.
    """
    raw = f"{_quote(database)}.{_quote(f'{name}_files_{uuid.uuid4().hex[:12]}')}"
    spark.sql(f"CREATE TABLE {raw} (value STRING, file STRING) USING text PARTITIONED BY (file)")
    for start in range(0, len(files), 500):
        part = list(files.items())[start : start + 500]
        added = " ".join(f"PARTITION (file={_text(file)}) LOCATION {_text(folder)}" for file, folder in part)
        spark.sql(f"ALTER TABLE {raw} ADD {added}")
    view = f"{_quote(database)}.{_quote(name)}"
    properties = f"TBLPROPERTIES ('{LINES_PROPERTY}' = '{raw}')"
    spark.sql(f"CREATE OR REPLACE VIEW {view} {properties} AS {typed_view_sql(raw, schema, fmt)}")
    return spark.table(view)


def file_lines(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Raw lines of a table of files: ``line``, the ``file`` it is in, and that file's ``folder``."""
    raw = _properties(spark, f"{_quote(database)}.{_quote(name)}")[LINES_PROPERTY]
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    return spark.table(raw).select(F.col("value").alias("line"), "file", folder.alias("folder"))


def refresh(spark: SparkSession, database: str, name: str) -> None:
    """Drop cached file listings of a registered table after a swap."""
    spark.sql(f"REFRESH TABLE {_quote(database)}.{_quote(name + RAW_SUFFIX)}")


def landed_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the landed tables registered in a database."""
    names = (t.name for t in spark.catalog.listTables(database))
    return sorted(n.removesuffix(RAW_SUFFIX) for n in names if n.endswith(RAW_SUFFIX))


def registered_location(spark: SparkSession, database: str, name: str) -> str | None:
    """The folder a registered landed table reads, or None if not registered."""
    raw = f"{_quote(database)}.{_quote(name + RAW_SUFFIX)}"
    if not spark.catalog.tableExists(f"{database}.{name}{RAW_SUFFIX}"):
        return None
    return _location(spark, raw)
