"""Runnable jobs over a folder of source tables.

Every job takes a Spark session and the folder holding the tables as
Parquet (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that
write keep their output under the session's shared work folder (see
``lakeload.session``), one stable folder per job and input folder, so a
rerun replaces its own snapshot.

The retail source has four tables (shoppers, products, receipts,
receipt_lines) declared in ``column_specs``; ``landed_files`` holds the
lines the legacy import tool landed, ``receipt_changes`` the change feed
and ``import_log`` the import runs' log.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions import text as tx
from lakeload.operators import (
    changes,
    constraints,
    identity,
    importlog,
    keys,
    landed,
    models,
    reconcile,
    recommend,
    retail,
    sketches,
    transforms,
    trusted,
)
from lakeload.plans import migrate
from lakeload.session import database_name, job_folder
from lakeload.sources import catalog, delimited, lake, storage
from lakeload.spec import ESCAPED, PLAIN, TableSpec, TextFormat, specs_from_frame

SOURCE_TABLES = ("shoppers", "products", "receipts", "receipt_lines")
LANDED_TABLES = ("shoppers", "products", "receipts")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


_SPECS: dict[tuple[str, str], dict[str, TableSpec]] = {}


def source_specs(spark: SparkSession, data_dir: str) -> dict[str, TableSpec]:
    """The four tables' specs, from their declared columns.

    The declaration is fixed, so it is read once per application and folder.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _SPECS:
        _SPECS[key] = specs_from_frame(load(spark, data_dir, "column_specs"))
    return dict(_SPECS[key])


def source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: load(spark, data_dir, t) for t in SOURCE_TABLES}


def landed_lines(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    df = load(spark, data_dir, "landed_files")
    return df if table is None else df.where(F.col("table_name") == table)


def _receipts_text(receipts: DataFrame) -> DataFrame:
    """Receipts as they are landed: sale time as text, other values kept."""
    return receipts.select(
        "receipt_id", "shopper_id", tx.datetime_text("sold_at").alias("sold_at"), "total_amount"
    )


# ------------------------------------------------------------ text format


def delimited_write_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land products as plain delimited lines and read the lines back."""
    return _write_products(spark, data_dir, "delimited_write_plain", PLAIN)


def delimited_write_escaped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land products as escaped delimited lines and read the lines back."""
    return _write_products(spark, data_dir, "delimited_write_escaped", ESCAPED)


def _write_products(spark, data_dir, job, fmt) -> DataFrame:
    root = job_folder(spark, job, data_dir)
    products = load(spark, data_dir, "products").select(
        "product_id", "name", "description", "price", "category"
    )
    result = delimited.snapshot_overwrite(products, root, fmt)
    return delimited.read_lines(spark, result.path)


def snapshot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all receipts, then only 2024's at the same place; read back.

    The registered table follows each swap, so it returns only the second
    snapshot.
    """
    root = job_folder(spark, "snapshot_overwrite", data_dir)
    db = database_name("snapshot_overwrite", data_dir)
    spec = source_specs(spark, data_dir)["receipts"]
    receipts = _receipts_text(load(spark, data_dir, "receipts"))
    delimited.snapshot_overwrite(receipts, root, ESCAPED)
    catalog.external_table(spark, db, "receipts", spec.lake_schema(), root, ESCAPED)
    year_2024 = receipts.where(F.col("sold_at").startswith("2024-"))
    delimited.snapshot_overwrite(year_2024, root, ESCAPED)
    return catalog.external_table(spark, db, "receipts", spec.lake_schema(), root, ESCAPED)


def delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed product lines typed by the products lake schema, by position."""
    spec = source_specs(spark, data_dir)["products"]
    return delimited.scan_lines(
        landed_lines(spark, data_dir, "products"), spec.lake_schema(), ESCAPED,
        keep=("file_path", "line_no"),
    )


def split_escaped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed line's fields, NULL tokens decoded and escapes removed."""
    return transforms.decode_fields(landed_lines(spark, data_dir)).select(
        "file_path", "line_no", "fields"
    )


def decode_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw field of each landed receipts line; NULL token -> NULL."""
    return transforms.decode_nulls(landed_lines(spark, data_dir, "receipts"), ["file_path", "line_no"])


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed receipts lines typed by the lake schema; bad values -> NULL."""
    spec = source_specs(spark, data_dir)["receipts"]
    return transforms.lenient_cast(
        landed_lines(spark, data_dir, "receipts"), spec.lake_schema(), ["file_path", "line_no"]
    )


def encode_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products rendered as text, every NULL written as ``\\N``."""
    products = load(spark, data_dir, "products")
    text = transforms.encode_nulls(
        products.select(
            "product_id",
            F.col("product_id").alias("id_text"),
            "name",
            "description",
            "price",
            "category",
        ),
        columns=["id_text", "name", "description", "price", "category"],
    )
    return text


def separate_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land shoppers with NULL as ``\\N`` in text and as an empty field elsewhere; read them back with their lines."""
    spec = source_specs(spark, data_dir)["shoppers"]
    fmt = TextFormat(null_string="\\N", null_non_string="")
    root, db = job_folder(spark, "separate_null_tokens", data_dir), database_name("separate_null_tokens", data_dir)
    delimited.snapshot_overwrite(load(spark, data_dir, "shoppers").select(spec.column_names), root, fmt)
    return catalog.external_table(spark, db, "shoppers", spec.lake_schema(), root, fmt, line_column="line")


def drop_record_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with line feeds, carriage returns and SOH deleted from text."""
    products = load(spark, data_dir, "products").select(
        "product_id", "name", "description", "price", "category"
    )
    return transforms.drop_record_delimiters(products)


def escaped_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land products escaped, read them back, compare each with its source."""
    root = job_folder(spark, "escaped_roundtrip_check", data_dir)
    spec = source_specs(spark, data_dir)["products"]
    products = load(spark, data_dir, "products").select(*spec.column_names)
    written = delimited.snapshot_overwrite(products, root, ESCAPED)
    back = delimited.delimited_scan(spark, written.path, spec.lake_schema(), ESCAPED)
    expected = transforms.drop_record_delimiters(products)
    names = spec.column_names
    b = back.select(F.col("product_id").alias("_id"), F.struct(*names).alias("b"))
    e = expected.select(
        "product_id",
        F.struct(*[F.col(c).cast(back.schema[c].dataType).alias(c) for c in names]).alias("e"),
    )
    # Keys are unique, so the join pairs each product with its read-back row.
    joined = e.join(b, F.col("product_id") == F.col("_id"), "left")
    same = F.coalesce(F.col("e").eqNullSafe(F.col("b")), F.lit(False))
    return joined.select("product_id", same.alias("same"))


def format_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit and arrival times of each change as zone-free text."""
    df = transforms.format_datetimes(
        load(spark, data_dir, "receipt_changes"),
        {"committed_text": "committed_at", "arrived_text": "arrived_at"},
    )
    return df.select("change_id", "committed_text", "arrived_text")


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopper sign-up dates as ``yyyy-MM-dd`` text."""
    df = transforms.format_dates(load(spark, data_dir, "shoppers"), {"signup_text": "signup_date"})
    return df.select("shopper_id", "signup_text")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts with the landed column order and sale time renamed."""
    return transforms.project_columns(
        load(spark, data_dir, "receipts"),
        ["receipt_id", "total_amount", ("sold_at", "sale_time")],
    )


def map_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines with the id as text, quantity widened, price re-scaled."""
    lines = load(spark, data_dir, "receipt_lines").select(
        "line_id", F.col("line_id").alias("line_text"), "quantity", "unit_price"
    )
    return transforms.map_column_types(
        lines,
        {"line_text": T.StringType(), "quantity": T.LongType(), "unit_price": T.DecimalType(12, 2)},
    )


# ------------------------------------------------------- lake registration


def preview_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five smallest receipts of the migrated and registered lake table."""
    lake_root = job_folder(spark, "preview_first_rows", data_dir)
    db = database_name("preview_first_rows", data_dir)
    spec = source_specs(spark, data_dir)["receipts"]
    source = migrate.FrameSource({"receipts": load(spark, data_dir, "receipts")})
    migrate.migrate_tables(spark, source, [spec], lake_root, db)
    table = migrate.registered_rows(spark, db, "receipts")
    return transforms.preview(table, 5, ["receipt_id"])


def preview_landed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five landed lines of each table, ordered by key, file, line."""
    return landed.preview_landed(landed_lines(spark, data_dir))


def lake_schema_from_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lake table's column list derived from the declared columns."""
    specs = load(spark, data_dir, "column_specs")
    entries = F.sort_array(
        F.collect_list(F.struct("position", F.concat_ws(" ", "column_name", "lake_type").alias("c")))
    )
    return specs.groupBy("table_name").agg(
        F.concat_ws(", ", F.transform(entries, lambda e: e["c"])).alias("column_list"),
        F.count(F.lit(1)).cast("int").alias("columns"),
    )


def land_receipts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land receipts in one folder per sale month; rows per partition.

    Reading one month back reads only its folder (partition pruning).
    """
    root = job_folder(spark, "land_receipts_by_month", data_dir)
    receipts = _receipts_text(load(spark, data_dir, "receipts")).withColumn(
        "sale_month", F.substring("sold_at", 1, 7)
    )
    path = delimited.partitioned_snapshot(receipts, root, "sale_month", "receipt_id", ESCAPED)
    back = spark.read.schema("value string, sale_month string").text(path)
    return back.groupBy("sale_month").agg(F.count(F.lit(1)).alias("rows"))


_IMPORTED_THROUGH = re.compile(r"_through_(-?\d+)$")


def last_imported(spark: SparkSession, folder: str) -> int | None:
    """Highest key in the committed batches of an incrementally imported folder."""
    committed = (p for p, ok in storage.versions(spark, f"{folder.rstrip('/')}/data") if ok)
    return max((int(found[1]) for p in committed if (found := _IMPORTED_THROUGH.search(p))), default=None)


def incremental_import(
    spark: SparkSession, rows: DataFrame, folder: str, key: str, last_value: int | None = None
) -> int | None:
    """Append rows with ``key`` above the last imported value as new files.

    The highest key is looked up first and the import stops at it.  It is part
    of the batch folder's name, so the commit that shows the rows records it
    too, and a run that was interrupted anywhere is simply repeated.  Earlier
    files are never touched, and without new rows nothing is written.
    Returns the new last value.
    """
    if last_value is None:
        last_value = last_imported(spark, folder)
    batch = rows if last_value is None else rows.where(F.col(key) > F.lit(last_value))
    highest = batch.agg(F.max(key)).first()[0]
    if highest is None:
        return last_value
    path = f"{storage.new_version_path(folder.rstrip('/') + '/data')}_through_{highest}"
    delimited.delimited_write(batch.where(F.col(key) <= F.lit(highest)), path, ESCAPED)
    return int(highest)


def imported_table(spark: SparkSession, folder: str, spec: TableSpec, database: str) -> DataFrame:
    """All committed batches of an incrementally imported folder, registered under the spec's name."""
    root = f"{folder.rstrip('/')}/data"
    batches = [p for p, ok in storage.versions(spark, root) if ok]
    return catalog.appended_table(spark, database, spec.name, spec.lake_schema(), root, batches, ESCAPED)


def incremental_receipt_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import receipts into a new landing folder, then again incrementally.

    The second run reads the recorded last key and appends nothing new;
    the registered table then holds each receipt exactly once.
    """
    run = uuid.uuid4().hex[:12]
    folder = f"{job_folder(spark, 'incremental_receipt_import', data_dir)}/{run}"
    spec = source_specs(spark, data_dir)["receipts"]
    receipts = _receipts_text(load(spark, data_dir, "receipts"))
    incremental_import(spark, receipts, folder, "receipt_id")
    incremental_import(spark, receipts, folder, "receipt_id")
    return imported_table(spark, folder, spec, f"{database_name('incremental_receipt_import', data_dir)}_{run}")


def quarantine_bad_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed lines into typed good tables and a quarantine of bad ones.

    Good lines of each table are written as a typed columnar table and bad
    lines, with their reason, to a quarantine table; all are registered in
    the job's catalog database.  Good and bad counts per table, taken while
    writing, are written beside them as a report.  Returns the quarantine.
    """
    root = job_folder(spark, "quarantine_bad_landed_lines", data_dir)
    db = database_name("quarantine_bad_landed_lines", data_dir)
    catalog.ensure_database(spark, db, f"{root}/_database")
    specs = source_specs(spark, data_dir)
    good_counts = {}
    for name in LANDED_TABLES:
        # Each table's pass reads only its own lines: the filter reaches the scan.
        lines = landed.classify_lines(landed_lines(spark, data_dir, name), {name: specs[name]})
        good = landed.typed_lines(lines.where(F.col("reason").isNull()), specs[name], keep=("file_path", "line_no"))
        seen = Observation(f"good_{name}")
        path = lake.write_version(good.observe(seen, F.count(F.lit(1)).alias("n")), f"{root}/{name}")
        good_counts[name] = int(seen.get["n"])
        lake.register_table(spark, db, name, path)
    classified = landed.classify_lines(landed_lines(spark, data_dir), specs)
    bad = classified.where(F.col("reason").isNotNull()).select(
        "table_name", "file_path", "line_no", "line", "reason"
    )
    seen_bad = Observation("bad")
    bad = bad.observe(seen_bad, *[F.count_if(F.col("table_name") == t).alias(t) for t in LANDED_TABLES])
    path = lake.write_version(bad, f"{root}/_quarantine")
    bad_counts = seen_bad.get
    report = spark.createDataFrame(
        [(t, good_counts[t], int(bad_counts[t])) for t in LANDED_TABLES],
        "table_name string, good_lines bigint, bad_lines bigint",
    )
    lake.write_version(report.coalesce(1), f"{root}/_report", fmt="json")
    return lake.register_table(spark, db, "quarantine", path)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and bad landed lines per table."""
    specs = source_specs(spark, data_dir)
    return (
        landed.classify_lines(landed_lines(spark, data_dir), specs)
        .groupBy("table_name")
        .agg(F.count_if(F.col("reason").isNull()).alias("good_lines"), F.count_if(F.col("reason").isNotNull()).alias("bad_lines"))
    )


def convert_landed_to_columnar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed landed receipts lines, once each, as a registered Parquet table."""
    root = job_folder(spark, "convert_landed_to_columnar", data_dir)
    db = database_name("convert_landed_to_columnar", data_dir)
    spec = source_specs(spark, data_dir)["receipts"]
    rows = landed.well_formed_distinct(landed_lines(spark, data_dir, "receipts"), spec)
    path = lake.write_version(rows, root)
    catalog.ensure_database(spark, db, f"{root}/_database")
    return lake.register_table(spark, db, "receipts", path)


# ------------------------------------------------------ keys and checks


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive keys for sale lines by receipt, product and line id."""
    lines = load(spark, data_dir, "receipt_lines").select("line_id", "receipt_id", "product_id")
    return keys.assign_surrogate_keys(
        lines, "surrogate_key", ["receipt_id", "product_id", "line_id"]
    ).select("line_id", "surrogate_key")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or NULL receipt ids among the landed receipts lines."""
    spec = source_specs(spark, data_dir)["receipts"]
    typed = transforms.lenient_cast(landed_lines(spark, data_dir, "receipts"), spec.lake_schema())
    return constraints.check_primary_key(typed, ["receipt_id"])


def check_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopper emails repeated under a case- and accent-blind comparison."""
    return constraints.check_unique(load(spark, data_dir, "shoppers"), "email", "shopper_id").select(
        "email", "accounts", "shopper_ids"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every column the source declares NOT NULL, zeros included."""
    return constraints.check_not_null(source_tables(spark, data_dir), source_specs(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent, for every declared foreign key."""
    return constraints.check_foreign_keys(source_tables(spark, data_dir), source_specs(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared column, non-NULL values that break the declared source type."""
    return constraints.check_domains(source_tables(spark, data_dir), source_specs(spark, data_dir))


def constraint_report_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts for every declared primary, unique, foreign and NOT NULL constraint."""
    return constraints.constraint_report(source_tables(spark, data_dir), source_specs(spark, data_dir))


def build_trusted_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that hold every declared constraint as tables; return the others with their reasons."""
    return trusted.build_trusted_tables(
        spark, source_tables(spark, data_dir), source_specs(spark, data_dir),
        job_folder(spark, "build_trusted_tables", data_dir), database_name("build_trusted_tables", data_dir),
    )


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, exact distinct values and text lengths of every declared column."""
    return constraints.profile_columns(source_tables(spark, data_dir), source_specs(spark, data_dir))


def shopper_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopper accounts of one person: components linked by email or name and sign-up date."""
    return identity.duplicate_clusters(load(spark, data_dir, "shoppers"))


# ------------------------------------------------------ reconciliation


def _plain_sources(spark, data_dir) -> dict[str, DataFrame]:
    specs = source_specs(spark, data_dir)
    return {t: load(spark, data_dir, t).select(*specs[t].column_names) for t in LANDED_TABLES}


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows against landed lines per table, blank and repeated lines included."""
    return reconcile.reconcile_counts(_plain_sources(spark, data_dir), landed_lines(spark, data_dir))


def reconcile_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and order-free sums of line hashes, source against landed copy."""
    return reconcile.reconcile_checksums(_plain_sources(spark, data_dir), landed_lines(spark, data_dir))


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines whose number of copies differs between source and landed copy."""
    expected = delimited.render_lines(_plain_sources(spark, data_dir)["receipts"], PLAIN)
    return reconcile.reconcile_rows(expected, landed_lines(spark, data_dir, "receipts"))


def reconcile_column_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of each landed table differ from the source."""
    return reconcile.reconcile_column_checksums(_plain_sources(spark, data_dir), landed_lines(spark, data_dir))


def approx_landed_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled estimate of the share of receipts missing or altered in the landed copy."""
    expected = delimited.render_lines(_plain_sources(spark, data_dir)["receipts"], PLAIN)
    return reconcile.estimate_mismatch_rate(expected, landed_lines(spark, data_dir, "receipts"))


def audit_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines per table and field count, and those with an unparsable value."""
    specs = source_specs(spark, data_dir)
    return reconcile.audit_structure(
        landed_lines(spark, data_dir), {t: specs[t] for t in LANDED_TABLES}
    )


# -------------------------------------------------------- change feed


def apply_receipt_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the lake's receipts and make it current.

    The first run copies the source snapshot into the lake; each run then
    writes the merged table as the new current version.  Re-running with
    the same changes reproduces the same table.
    """
    root = job_folder(spark, "apply_receipt_changes", data_dir)
    if not lake.has_snapshot(spark, root):
        lake.write_version(load(spark, data_dir, "receipts"), root)
    current = lake.read_current(spark, root)
    merged = changes.apply_changes(current, load(spark, data_dir, "receipt_changes"))
    lake.write_version(merged, root)
    return lake.read_current(spark, root)


def snapshot_diff_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts inserted, deleted or updated by the change feed, old against new snapshot."""
    old = load(spark, data_dir, "receipts")
    new = changes.apply_changes(old, load(spark, data_dir, "receipt_changes"))
    return changes.snapshot_diff(old, new)


def receipt_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each receipt from the change feed with their validity intervals."""
    return changes.change_history(load(spark, data_dir, "receipt_changes"))


def register_history(spark: SparkSession, database: str, path: str) -> None:
    """Make stored daily versions of receipts readable in SQL.

    ``receipts`` is the table as it stands now, imported and changed rows
    together.  With ``database`` current, ``SELECT * FROM receipts_as_of(DATE '2025-01-10')``
    reads the same table as it stood at the end of that day.
    """
    lake.register_table(spark, database, "receipt_versions", path)
    columns = "receipt_id, shopper_id, sold_at, total_amount"
    versions = f"`{database}`.`receipt_versions`"
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`receipts` AS SELECT {columns} FROM {versions} WHERE to_day IS NULL")
    spark.sql(
        f"CREATE OR REPLACE FUNCTION `{database}`.`receipts_as_of`(day DATE) "
        "RETURNS TABLE (receipt_id BIGINT, shopper_id BIGINT, sold_at TIMESTAMP_NTZ, total_amount DECIMAL(10,2)) "
        f"RETURN SELECT {columns} FROM {versions} "
        "WHERE (from_day IS NULL OR from_day <= receipts_as_of.day) AND (to_day IS NULL OR to_day > receipts_as_of.day)"
    )


def receipts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep receipts readable as of any day, and report how each day's changes restated the months."""
    root, db = job_folder(spark, "receipts_as_of", data_dir), database_name("receipts_as_of", data_dir)
    feed = load(spark, data_dir, "receipt_changes")
    path = lake.write_version(changes.daily_versions(load(spark, data_dir, "receipts"), feed), root)
    catalog.ensure_database(spark, db, f"{root}/_database")
    register_history(spark, db, path)
    days = feed.select(F.to_date("committed_at").alias("as_of_date")).distinct()
    return changes.monthly_totals_by_day(spark.table(f"`{db}`.`receipt_versions`"), days)


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commit day: changes, changes over an hour late, and the largest delay."""
    return changes.late_change_report(load(spark, data_dir, "receipt_changes"))


# ------------------------------------------------------------ import log


def import_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per import run: table, first and last log time, final status and first error."""
    return importlog.run_status(load(spark, data_dir, "import_log"))


def failed_imports_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables whose most recent finished import failed, to re-import only those."""
    return importlog.tables_to_retry(load(spark, data_dir, "import_log"))


def import_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and day: import runs, records, seconds and throughput."""
    return importlog.import_throughput(load(spark, data_dir, "import_log"))


def parse_import_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, seconds and megabytes that each import run reports."""
    return importlog.import_volumes(load(spark, data_dir, "import_log"))


# ------------------------------------------------------------- analytics


def build_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sale lines with their receipt, shopper and product as one registered lake table."""
    root, db = job_folder(spark, "build_sales_mart", data_dir), database_name("build_sales_mart", data_dir)
    mart = retail.sales_mart(*(load(spark, data_dir, t) for t in ("receipt_lines", "receipts", "shoppers", "products")))
    path = lake.write_version(mart, root)
    catalog.ensure_database(spark, db, f"{root}/_database")
    return lake.register_table(spark, db, "sales", path)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale date: receipts, recorded revenue and distinct shoppers."""
    return retail.daily_revenue(load(spark, data_dir, "receipts"))


def monthly_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue, units and lines per sale month and product category."""
    return retail.monthly_revenue_by_category(
        load(spark, data_dir, "receipt_lines"), load(spark, data_dir, "receipts"), load(spark, data_dir, "products")
    )


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest line revenue."""
    return retail.top_products_by_revenue(load(spark, data_dir, "receipt_lines"), load(spark, data_dir, "products"))


def shopper_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper account: receipts, recorded spend, first and last purchase."""
    return retail.shopper_lifetime_value(load(spark, data_dir, "shoppers"), load(spark, data_dir, "receipts"))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many receipts have each number of lines."""
    return retail.basket_size_distribution(load(spark, data_dir, "receipts"), load(spark, data_dir, "receipt_lines"))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: buying shoppers and the share who bought in an earlier month."""
    return retail.repeat_purchase_rate(load(spark, data_dir, "receipts"))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active shoppers of each sign-up-month cohort per month after sign-up."""
    return retail.signup_cohort_retention(load(spark, data_dir, "shoppers"), load(spark, data_dir, "receipts"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per shopper with 1-5 scores."""
    return retail.rfm_scores(load(spark, data_dir, "receipts"))


def receipt_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts whose recorded total differs from the sum of their lines."""
    return retail.receipt_total_mismatch(load(spark, data_dir, "receipts"), load(spark, data_dir, "receipt_lines"))


def product_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought together in at least ten receipts."""
    return retail.product_pair_cooccurrence(load(spark, data_dir, "receipt_lines"), min_receipts=10)


def approx_distinct_shoppers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying shoppers per month, small fixed memory per month."""
    return sketches.approx_distinct_shoppers_by_month(load(spark, data_dir, "receipts"))


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of line unit prices in one pass."""
    return sketches.approx_quantiles(load(spark, data_dir, "receipt_lines"), "unit_price")


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least 1% of all sale lines, with their share."""
    return sketches.heavy_hitters(load(spark, data_dir, "receipt_lines"), "product_id", 0.01)


# ------------------------------------------------------------- learned


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category predicted from name and description for every product."""
    return models.predict_product_category(load(spark, data_dir, "products"))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products each shopper is most likely to buy for the first time."""
    return recommend.recommend_products(load(spark, data_dir, "receipts"), load(spark, data_dir, "receipt_lines"))


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded revenue forecast for the four weeks after the last sale day."""
    return models.forecast_daily_revenue(load(spark, data_dir, "receipts"))


def receipt_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts whose total is abnormal for the shopper or the basket."""
    return models.receipt_amount_anomalies(
        load(spark, data_dir, "receipts"), load(spark, data_dir, "receipt_lines")
    )
