"""Command line: migrate tables, register and preview landed ones, or run a job over a folder.

    python -m lakeload migrate --url JDBC_URL --user NAME --password-env VAR \\
        --specs /path/column_specs.parquet --lake /lake/root --database retail \\
        [--split receipt_lines=line_id:64] [--query receipts="SELECT ..."] [--plain]

    python -m lakeload register --specs /path/column_specs.parquet --lake /lake/root --database retail \\
        [--table receipts] [--in-place] [--plain]
    python -m lakeload preview --database retail [--table receipts] [--rows 5]

    python -m lakeload run JOB /folder/of/parquet/tables [--show 20] [--out PATH]

Run it with ``spark-submit`` (or plain ``python`` for a local session); the
session's own settings, ``spark.checkpoint.dir`` included, apply.  The
password is read from the named environment variable, never from the
command line, and is not printed.  Tables registered by one command are there
for the next if the session's catalog outlives it
(``spark.sql.catalogImplementation=hive``).
"""

from __future__ import annotations

import argparse
import os
import sys
from dataclasses import replace

from pyspark.sql import SparkSession

from lakeload.operators import transforms
from lakeload.plans import jobs, migrate
from lakeload.sources import catalog
from lakeload.sources.jdbc import JdbcSource
from lakeload.spec import ESCAPED, PLAIN, specs_from_frame


def _pairs(values: list[str], what: str) -> dict[str, str]:
    out = {}
    for v in values or []:
        if "=" not in v:
            raise SystemExit(f"--{what} expects TABLE=VALUE, got {v!r}")
        k, rest = v.split("=", 1)
        out[k.strip()] = rest
    return out


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m lakeload", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    m = sub.add_parser("migrate", help="extract, land and register tables from a JDBC source")
    m.add_argument("--url", required=True, help="JDBC URL of the source database")
    m.add_argument("--user")
    m.add_argument("--password-env", help="environment variable holding the password")
    m.add_argument("--property", action="append", default=[], help="extra JDBC property KEY=VALUE")
    m.add_argument("--specs", required=True, help="Parquet table of declared columns")
    m.add_argument("--table", action="append", default=[], help="table to migrate (default: all declared)")
    m.add_argument(
        "--split",
        action="append",
        default=[],
        help="TABLE=COLUMN:N to read in N key ranges, or TABLE=COLUMN:rows=R for ranges of about R rows",
    )
    m.add_argument("--query", action="append", default=[], help="TABLE=SQL to extract with a source query")
    m.add_argument("--lake", required=True, help="root folder of the lake")
    m.add_argument("--database", required=True, help="catalog database for the lake tables")
    m.add_argument("--plain", action="store_true", help="write without escaping (legacy layout)")
    m.add_argument("--resume", action="store_true", help="keep complete snapshots of an earlier run")

    g = sub.add_parser("register", help="register landed folders as tables")
    g.add_argument("--specs", required=True, help="Parquet table of declared columns")
    g.add_argument("--table", action="append", default=[], help="table to register (default: all declared)")
    g.add_argument("--lake", required=True, help="folder that holds one folder per table")
    g.add_argument("--database", required=True, help="catalog database for the lake tables")
    g.add_argument("--in-place", action="store_true", help="table folders hold the text files themselves, no snapshots")
    g.add_argument("--plain", action="store_true", help="lines were written without escaping")

    v = sub.add_parser("preview", help="print the first rows of registered tables")
    v.add_argument("--database", required=True)
    v.add_argument("--table", action="append", default=[], help="table to print (default: all registered)")
    v.add_argument("--rows", type=int, default=5)

    r = sub.add_parser("run", help="run a job over a folder of Parquet tables")
    r.add_argument("job", help="job name, a function of lakeload.plans.jobs")
    r.add_argument("data_dir", help="folder holding <table>.parquet")
    r.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    r.add_argument("--out", help="write the result here as Parquet instead of printing")
    return p


def migrate_command(spark: SparkSession, args) -> None:
    password = os.environ.get(args.password_env) if args.password_env else None
    if args.password_env and password is None:
        raise SystemExit(f"environment variable {args.password_env} is not set")
    props = tuple(_pairs(args.property, "property").items())
    source = JdbcSource(url=args.url, user=args.user, password=password, properties=props)
    specs = specs_from_frame(spark.read.parquet(args.specs))
    chosen = args.table or sorted(specs)
    splits = _pairs(args.split, "split")
    queries = _pairs(args.query, "query")
    planned = []
    for name in chosen:
        spec = specs[name]
        if name in splits:
            column, _, n = splits[name].partition(":")
            if n.startswith("rows="):
                spec = replace(spec, split_by=column, rows_per_partition=int(n[5:]))
            else:
                spec = replace(spec, split_by=column, num_partitions=int(n or 1))
        if name in queries:
            spec = replace(spec, query=queries[name])
        planned.append(spec)
    fmt = PLAIN if args.plain else ESCAPED
    run = migrate.resume_migration if args.resume else migrate.migrate_tables
    report = run(spark, source, planned, args.lake, args.database, fmt)
    report.show(truncate=False)


def register_command(spark: SparkSession, args) -> None:
    specs = specs_from_frame(spark.read.parquet(args.specs))
    for name in args.table or sorted(specs):
        catalog.external_table(
            spark,
            args.database,
            name,
            specs[name].lake_schema(),
            f"{args.lake.rstrip('/')}/{name}",
            PLAIN if args.plain else ESCAPED,
            versioned=not args.in_place,
        )
        print(f"registered {args.database}.{name}")


def preview_command(spark: SparkSession, args) -> None:
    for name in args.table or catalog.landed_tables(spark, args.database):
        print(f"{args.database}.{name}")
        table = spark.table(f"{args.database}.{name}")
        transforms.preview(table, args.rows, table.columns[:1]).show(args.rows, truncate=False)


def run_command(spark: SparkSession, args) -> None:
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_") or not callable(job):
        raise SystemExit(f"unknown job {args.job!r}")
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    elif args.show:
        result.show(args.show, truncate=False)


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"lakeload-{args.command}").getOrCreate()
    commands = {
        "migrate": migrate_command,
        "register": register_command,
        "preview": preview_command,
        "run": run_command,
    }
    commands[args.command](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
