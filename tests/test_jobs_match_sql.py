"""Each job agrees with an independent DuckDB statement of its result."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

from lakeload.plans import expected_sql, jobs

JOBS = [
    "delimited_write_plain", "delimited_write_escaped", "snapshot_overwrite", "delimited_scan",
    "split_escaped_fields", "decode_nulls", "lenient_cast", "encode_nulls", "drop_record_delimiters",
    "escaped_roundtrip_check", "format_datetimes", "format_dates", "project_columns",
    "map_column_types", "preview_first_rows", "preview_landed_tables", "lake_schema_from_specs",
    "land_receipts_by_month", "incremental_receipt_import", "quarantine_bad_landed_lines",
    "convert_landed_to_columnar", "assign_surrogate_keys", "check_primary_key", "check_not_null",
    "check_foreign_keys", "check_domains", "profile_source_columns", "reconcile_counts",
    "reconcile_checksums", "reconcile_rows", "audit_structure", "apply_receipt_changes",
    "snapshot_diff_receipts", "receipt_change_history", "late_change_report", "import_run_status",
    "failed_imports_to_retry", "parse_import_log_counts", "daily_revenue",
    "monthly_revenue_by_category", "top_products_by_revenue", "shopper_lifetime_value",
    "basket_size_distribution", "repeat_purchase_rate", "signup_cohort_retention", "rfm_scores",
    "receipt_total_mismatch", "product_pair_cooccurrence", "reconcile_column_checksums",
    "quarantine_report", "import_throughput", "receipts_as_of", "build_sales_mart", "separate_null_tokens",
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)


def spark_rows(df):
    return df.columns, sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_statement(spark, data_dir, name):
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want = duck_rows(data_dir, getattr(expected_sql, name.upper() + "_SQL"))
    assert got[0] == want[0], "columns differ"
    assert len(got[1]) == len(want[1])
    assert got[1] == want[1]
