"""The command line: argument parsing and a job run end to end."""

from __future__ import annotations

import os
import uuid

from lakeload.__main__ import build_parser, preview_command, register_command, run_command


def test_parses_migrate_options():
    args = build_parser().parse_args(
        ["migrate", "--url", "jdbc:x", "--specs", "s", "--lake", "l", "--database", "d",
         "--split", "receipt_lines=line_id:64", "--query", "receipts=SELECT 1"]
    )
    assert args.split == ["receipt_lines=line_id:64"] and args.query == ["receipts=SELECT 1"]


def test_run_writes_result(spark, sf_small, scratch_dir):
    out = f"{scratch_dir}/out"
    run_command(spark, build_parser().parse_args(["run", "daily_revenue", sf_small, "--out", out]))
    assert spark.read.parquet(out).count() > 0


def test_register_and_preview_landed_folders(spark, sf_small, scratch_dir, capsys):
    lines = [f"{n},7,2024-01-0{n} 10:00:00,{n}.50" for n in range(1, 8)]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch_dir}/receipts")
    db = "lake_" + uuid.uuid4().hex[:8]
    specs = os.path.join(sf_small, "column_specs.parquet")
    register_command(spark, build_parser().parse_args(
        ["register", "--specs", specs, "--lake", scratch_dir, "--database", db, "--table", "receipts", "--in-place"]
    ))
    preview_command(spark, build_parser().parse_args(["preview", "--database", db, "--rows", "3"]))
    printed = capsys.readouterr().out
    assert "2024-01-03 10:00:00" in printed and "2024-01-04 10:00:00" not in printed
