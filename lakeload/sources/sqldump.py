"""Reading tables from a SQL dump script, without the database.

A script is a sequence of statements over one or more text files, read in the
order of their names.  The rows of ``INSERT ... VALUES`` statements become typed
tables; comments and other statements are passed over.  A row or statement may
be spread over lines, files and the splits in which Spark reads them:

1. one pass cuts the script at the commas and semicolons outside of parentheses,
   so that each piece holds one row, and notes the statement that each row belongs
   to.  It takes each split to start outside of comments and parentheses, as dump
   tools end no line within a row;
2. if a split turns out to end within them, another pass finds how each split
   leaves them, which tells in what state the next one starts, and the script is
   cut again;
3. what stands before the first cut of a split is joined to the open end of the
   splits before it, and rows whose statement started in an earlier split get
   its table and columns.

The driver handles a few values for each split, never rows.  Line ends inside of
quotes must be written as ``\\n``, as dump tools do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.keys import assign_surrogate_keys
from lakeload.session import work_root
from lakeload.sources import catalog, lake, storage
from lakeload.spec import TableSpec

_TOKEN = re.compile(
    r"""
      (?P<row> \( (?: [^'"`\#/\-()]++ | -(?!-) | /(?!\*) | '(?:[^'\\]|\\.)*+' )*+ \) )
    | (?P<text> (?: [^'"`\#/\-();,]++ | -(?!-(?:\s|$)) | /(?!\*) )++ )
    | (?P<quoted> '(?:[^'\\]|\\.)*+' | "(?:[^"\\]|\\.)*+" | `[^`]*+` )
    | (?P<comment> (?:--|\#).*+ | /\*.*?\*/ )
    | (?P<open> /\*.*+ )
    | (?P<mark> [();,] )
    """,
    re.VERBOSE | re.DOTALL,
)
_INSERT = re.compile(
    r"\s*(?:INSERT|REPLACE)\s+(?:IGNORE\s+)?INTO\s+(?:`?\w+`?\s*\.\s*)?`?(\w+)`?\s*(?:\(([^()]*)\))?\s*VALUES?\s*(?=\()",
    re.IGNORECASE,
)
_CHANGES_ROWS = re.compile(r"\s*(?:INSERT|REPLACE|UPDATE|DELETE|LOAD)\b", re.IGNORECASE)
_VALUE = re.compile(
    r"""\s*(?:'((?:[^'\\]|\\.|'')*+)'|"((?:[^"\\]|\\.|"")*+)"|(NULL|[-+]?[0-9.]+(?:[eE][-+]?[0-9]+)?))\s*([,)])""",
    re.DOTALL | re.IGNORECASE,
)
# What a letter after a backslash stands for; any other character stands for itself.
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "b": "\b", "0": "\0", "Z": "\x1a"}
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

# Rows joined over splits come after all others of the split in which they start.
_LAST = 1 << 62

_SPLITS = "file string, start long, from_text string, from_comment string"
_PIECES = (
    "split long, number long, table_name string, columns string, text string, ended string, "
    "open_text string, open_starts boolean, last_table string, last_columns string, outside boolean"
)


class UnreadableStatement(ValueError):
    """A statement that adds or changes rows in a way that can't be read."""


class _Cutter:
    """Follows comments and parentheses through the lines of a script."""

    def __init__(self, in_comment: bool, depth: int):
        self.in_comment, self.depth = in_comment, depth

    def tokens(self, line: str) -> Iterator[tuple[str | None, str]]:
        """Text and marks of a line, without comments; marks are cuts only outside of parentheses."""
        at = 0
        if self.in_comment:
            at = line.find("*/") + 2
            if at < 2:
                return
            self.in_comment = False
        while at < len(line):
            token = _TOKEN.match(line, at)
            if token is None:
                raise UnreadableStatement(f"quote without an end: {line[at : at + 200]}")
            at, kind, text = token.end(), token.lastgroup, token[0]
            if kind == "open":
                self.in_comment = True
            elif kind == "mark" and text in ",;" and not self.depth:
                yield text, text
            elif kind != "comment":
                self.depth += (text == "(") - (text == ")")
                yield None, text

    def state(self) -> str:
        return f"{int(self.in_comment)} {self.depth}"


def _split_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each split ends if it starts in text or in a comment; null if it can't start so."""

    text = pa.string()
    schema = pa.schema([("file", text), ("start", pa.int64()), ("from_text", text), ("from_comment", text)])

    def ends() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([value], kind) for value, kind in zip((*key, *(c and c.state() for c in cutters)), schema.types)],
            schema=schema,
        )

    key = None
    for batch in batches:
        for *here, line in zip(*(batch.column(n).to_pylist() for n in ("file", "start", "value"))):
            if here != key:
                if key:
                    yield ends()
                key, cutters = here, [_Cutter(False, 0), _Cutter(True, 0)]
            for n, cutter in enumerate(cutters):
                try:
                    for _ in cutter.tokens(line) if cutter else ():
                        pass
                except UnreadableStatement:
                    cutters[n] = None
    if key:
        yield ends()


def _insert_into(text: str) -> tuple[str, str, str]:
    """Table, listed columns and first row of a statement; no table if it adds no rows."""
    found = _INSERT.match(text)
    if found:
        columns = ",".join(c.strip(" \t\r\n`") for c in (found[2] or "").split(",") if c.strip())
        return found[1], columns, text[found.end() :]
    if _CHANGES_ROWS.match(text):
        raise UnreadableStatement(text.strip()[:200])
    return "", "", ""


@dataclass
class _Split:
    """The pieces of one split, cut as its lines arrive."""

    number: int
    cutter: _Cutter
    rows: list[dict] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    first: str | None = None
    ended: str | None = None
    starts: bool = False
    statement: tuple[str | None, str | None] = (None, None)
    cuts: int = 0
    readable: bool = True

    def add(self, line: str) -> None:
        for cut, text in self.cutter.tokens(line):
            if not cut:
                self.parts.append(text)
                continue
            piece, self.parts = "".join(self.parts), []
            if not self.cuts:
                self.first, self.ended = piece, cut
            else:
                if self.starts:
                    *self.statement, piece = _insert_into(piece)
                if self.statement[0] != "":
                    table, columns = self.statement
                    self.rows.append(
                        {"split": self.number, "number": self.cuts, "table_name": table, "columns": columns, "text": piece}
                    )
            self.cuts += 1
            self.starts = cut == ";"
        self.parts.append("\n")

    def edges(self) -> dict:
        """What the split shares with its neighbours: its first piece and its open end."""
        rest = "".join(self.parts)
        first, rest = (self.first, rest) if self.cuts else (rest, None)
        table, columns = self.statement
        return {"split": self.number, "text": first, "ended": self.ended, "open_text": rest,
                "open_starts": self.starts, "last_table": table, "last_columns": columns,
                "outside": self.readable and not (self.cutter.in_comment or self.cutter.depth)}


def _pieces(files: dict[str, int], starts: dict[tuple[str, int], tuple[bool, int]] | None, schema: pa.Schema):
    """Cut splits that start as ``starts`` says, or else outside of comments and parentheses.

    ``files`` has the place of each file in the script, from which splits are numbered.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, split = None, None
        for batch in batches:
            for *here, line in zip(*(batch.column(n).to_pylist() for n in ("file", "start", "value"))):
                if here != key:
                    if split:
                        yield pa.RecordBatch.from_pylist([*split.rows, split.edges()], schema)
                    # Fails if the files were split otherwise than in the first pass.
                    in_comment, depth = starts[tuple(here)] if starts else (False, 0)
                    key, split = here, _Split(files[here[0]] + here[1], _Cutter(in_comment, depth))
                try:
                    if split.readable:
                        split.add(line)
                except UnreadableStatement:
                    if starts:
                        raise
                    split.readable = False
            if split and split.rows:
                yield pa.RecordBatch.from_pylist(split.rows, schema)
                split.rows = []
        if split:
            yield pa.RecordBatch.from_pylist([*split.rows, split.edges()], schema)

    return cut


def _start_states(states: DataFrame) -> dict[tuple[str, int], tuple[bool, int]]:
    """Comment and depth with which each split starts; one small row for each."""
    starts, in_comment, depth = {}, False, 0
    for row in sorted(states.collect()):
        starts[row["file"], row["start"]] = in_comment, depth
        end = row["from_comment"] if in_comment else row["from_text"]
        if end is None:
            raise UnreadableStatement(f"quote without an end in {row['file']} after byte {row['start']}")
        now_open, change = map(int, end.split())
        in_comment, depth = bool(now_open), depth + change
    if in_comment or depth:
        raise UnreadableStatement("the script ends within a comment or statement")
    return starts


def _values(columns: list[str], listed: str, text: str) -> list[str | None]:
    """The values of one row as text, in the order of ``columns``; those not listed are null."""
    names = listed.split(",") if listed else columns
    values, at, end = [], text.find("(") + 1, ","
    while end == ",":
        found = _VALUE.match(text, at)
        if found is None or text[: text.find("(")].strip():
            raise UnreadableStatement(f"not a row of values: {text[:200]}")
        single, double, bare, end = found.groups()
        at = found.end()
        if bare is not None:
            values.append(None if bare.upper() == "NULL" else bare)
        else:
            quoted = single.replace("''", "'") if double is None else double.replace('""', '"')
            values.append(_ESCAPED.sub(lambda e: _ESCAPES.get(e[1], e[1]), quoted) if "\\" in quoted else quoted)
    if text[at:].strip() or len(values) != len(names) or not set(names) <= set(columns):
        raise UnreadableStatement(f"row doesn't fit columns {', '.join(names)}: {text[:200]}")
    given = dict(zip(names, values))
    return [given.get(name) for name in columns]


def _parsed_rows(pieces: DataFrame, spec: TableSpec) -> DataFrame:
    columns = spec.column_names
    schema = pa.schema([("split", pa.int64()), ("number", pa.int64()), *((f"v{i}", pa.string()) for i in range(len(columns)))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed, texts = batch.column("columns").to_pylist(), batch.column("text").to_pylist()
            rows = [_values(columns, names, text) for names, text in zip(listed, texts)]
            fields = [pa.array(column, pa.string()) for column in zip(*rows)] or [pa.array([], pa.string())] * len(columns)
            yield pa.RecordBatch.from_arrays([batch.column("split"), batch.column("number"), *fields], schema=schema)

    ddl = "split long, number long, " + ", ".join(f"v{i} string" for i in range(len(columns)))
    found = pieces.select("split", "number", "columns", "text").mapInArrow(parse, ddl)
    return found.select("split", "number", *(_strict(F.col(f"v{i}"), c) for i, c in enumerate(spec.columns)))


def _strict(value, column):
    """A value in its declared type; one that doesn't fit fails the run."""
    typed = value.try_cast(column.source_spark_type())
    wrong = F.raise_error(F.concat(F.lit(f"not a {column.source_type} for {column.name}: "), F.substring(value, 1, 200)))
    return F.when(value.isNotNull() & typed.isNull(), wrong).otherwise(typed).alias(column.name)


@contextmanager
def _same_splits(spark: SparkSession) -> Iterator[None]:
    """Have every pass split the files alike, also when executors join or leave in between.

    Unless told otherwise, Spark sizes the splits by the number of cores at hand.
    """
    setting = "spark.sql.files.minPartitionNum"
    if spark.conf.get(setting, None) is not None:
        yield
        return
    cores = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None) or spark.sparkContext.defaultParallelism
    spark.conf.set(setting, str(cores))
    try:
        yield
    finally:
        spark.conf.unset(setting)


def _places(spark: SparkSession, script: str) -> dict[str, int]:
    """How many bytes of the script stand before each file."""
    files = spark.read.format("binaryFile").load(script).select("_metadata.file_path", "_metadata.file_size")
    places, place = {}, 0
    for path, size in sorted(files.collect()):
        places[path] = place
        place += size
    return places


def read_rows(spark: SparkSession, script: str, work_folder: str) -> DataFrame:
    """Every row in the script's INSERT statements, as text with its table and listed columns.

    ``script`` is a file or folder of text files.  The pieces are kept in a new
    folder under ``work_folder``.  ``split`` and ``number`` give their order.
    """
    lines = spark.read.option("lineSep", "\n").text(script).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    schema = spark.createDataFrame([], _PIECES).schema
    files = _places(spark, script)
    work_root(spark)

    def cut(starts=None) -> tuple[DataFrame, DataFrame]:
        path = storage.new_version_path(work_folder)
        lines.mapInArrow(_pieces(files, starts, _arrow(schema)), schema).write.parquet(path)
        pieces = spark.read.schema(schema).parquet(path)
        return pieces, pieces.where("number is null").checkpoint()

    pieces, edges = cut()
    if not edges.where("not outside").isEmpty():
        with _same_splits(spark):
            pieces, edges = cut(_start_states(lines.mapInArrow(_split_states, _SPLITS)))

    # Follow the open end of each split to the next cut.
    facts = edges.select("split", "ended", "open_starts", "last_table", "last_columns").orderBy("split").collect()
    owner, joined, first_piece = -1, {-1: True}, {}
    for fact in facts:
        first_piece[fact["split"]] = owner
        if fact["ended"]:
            owner = fact["split"]
            joined[owner] = fact["open_starts"]
    owners = spark.createDataFrame(list(first_piece.items()), "split long, owner long")
    parts = edges.join(F.broadcast(owners), "split").select(
        F.explode(
            F.array(
                F.struct(F.col("owner").alias("owner"), "split", F.col("text").alias("part")),
                F.struct(F.col("split").alias("owner"), F.lit(-1).cast("long").alias("split"), F.col("open_text").alias("part")),
            )
        ).alias("p")
    ).select("p.*").where("part is not null")
    whole = parts.groupBy("owner").agg(F.sort_array(F.collect_list(F.struct("split", "part"))).alias("parts")).select(
        "owner", F.concat_ws("", F.col("parts.part")).alias("text")
    )

    @F.udf("table_name string, columns string, row string")
    def insert_into(text: str):
        return _insert_into(text)

    starting = [owner for owner, starts_here in joined.items() if starts_here]
    whole = whole.withColumn("starts", F.col("owner").isin(starting)).withColumn(
        "head", F.when(F.col("starts"), insert_into("text"))
    ).checkpoint()
    heads = {r["owner"]: (r["table_name"], r["columns"]) for r in whole.where("starts").select("owner", "head.*").drop("row").collect()}

    # The statement that each joined piece, and each split after its first cut, is part of.
    current, of_owner, of_split, owner = ("", ""), {}, {}, -1
    for fact in [*facts, None]:
        if fact is None or fact["ended"]:
            current = of_owner[owner] = heads[owner] if joined[owner] and owner in heads else current
        if fact is None:
            break
        if fact["ended"]:
            owner = fact["split"]
            of_split[owner] = current
            if fact["last_table"] is not None:
                current = fact["last_table"], fact["last_columns"]
    if whole.where((F.col("owner") == owner) & (F.trim(F.regexp_replace("text", r"\s", "")) != "")).count() or not joined[owner]:
        raise UnreadableStatement("the script ends within a statement")

    def statements(of: dict, key: str) -> DataFrame:
        rows = [(k, *v) for k, v in of.items()]
        return F.broadcast(spark.createDataFrame(rows, f"{key} long, of_table string, of_columns string"))

    # Kept apart from the rows below, so that a filter on the table reaches the files and skips other tables' rows.
    inner = pieces.where("number is not null and table_name is not null").select(
        "split", "number", "table_name", "columns", "text"
    )
    continued = pieces.where("number is not null and table_name is null").join(statements(of_split, "split"), "split").select(
        "split", "number", F.col("of_table").alias("table_name"), F.col("of_columns").alias("columns"), "text"
    )
    between = whole.where(F.col("owner") != owner).join(statements(of_owner, "owner"), "owner").select(
        F.col("owner").alias("split"), F.lit(_LAST).alias("number"), F.col("of_table").alias("table_name"),
        F.col("of_columns").alias("columns"), F.when(F.col("starts"), F.col("head.row")).otherwise(F.col("text")).alias("text"),
    )
    return inner.unionAll(continued).unionAll(between).where("table_name != ''")


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def import_dump(
    spark: SparkSession, script: str, specs: Mapping[str, TableSpec], lake_root: str, database: str
) -> dict[str, DataFrame]:
    """Land every table of ``specs`` typed from a dump script, and register it in ``database``.

    Rows without a value for the primary key are numbered in script order after
    the largest key given, as an auto-increment column would.  The run fails, and
    no table changes, if a statement that adds rows can't be read, a value doesn't
    fit its declared type, or rows are added to a table without a spec.
    """
    rows = read_rows(spark, script, f"{lake_root}/_pieces")
    listed: dict[str, list[str]] = {}
    for table, columns in rows.select("table_name", "columns").distinct().collect():
        listed.setdefault(table, []).append(columns)
    if unknown := listed.keys() - specs.keys():
        raise UnreadableStatement(f"rows for undeclared table {min(unknown)}")
    paths = {}
    for name, spec in specs.items():
        own, key = rows.where(F.col("table_name") == name), spec.primary_key
        typed = _parsed_rows(own, spec)
        if key and any(columns and key not in columns.split(",") for columns in listed.get(name, [])):
            largest = typed.agg(F.max(key)).first()[0] or 0
            unnumbered = typed.where(F.col(key).isNull()).drop(key)
            numbered = assign_surrogate_keys(unnumbered, key, ["split", "number"], start=largest + 1)
            typed = typed.where(F.col(key).isNotNull()).unionByName(numbered)
        paths[name] = lake.write_version(typed.select(*spec.column_names), f"{lake_root}/{name}")
    catalog.ensure_database(spark, database, f"{lake_root}/_database")
    return {name: lake.register_table(spark, database, name, path) for name, path in paths.items()}
