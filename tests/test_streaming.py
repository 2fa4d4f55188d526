"""Streaming jobs survive restarts and late, repeated deliveries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lakeload.operators.changes import apply_changes
from lakeload.streaming import changes as stream_changes

SNAPSHOT = "receipt_id long, shopper_id long, sold_at timestamp_ntz, total_amount decimal(10,2)"


def _t(h):
    return dt.datetime(2025, 1, 1) + dt.timedelta(hours=h)


def _changes():
    # Made-up change feed: (change_id, receipt_id, op, shopper, sold_at, total, committed, arrived)
    return [
        (1, 10, "U", 5, _t(0), Decimal("1.00"), _t(1), _t(1)),
        (2, 11, "D", None, None, None, _t(2), _t(2)),
        (3, 99, "I", None, _t(3), Decimal("3.00"), _t(3), _t(3)),
        (4, 10, "U", 6, _t(0), Decimal("2.00"), _t(5), _t(6)),
        (5, 10, "U", 7, _t(0), Decimal("9.00"), _t(4), _t(40)),  # late and older: must lose
        (4, 10, "U", 6, _t(0), Decimal("2.00"), _t(5), _t(41)),  # redelivered copy
        (6, 12, "D", None, None, None, _t(7), _t(7)),  # delete of an absent id
        (7, 99, "U", 8, _t(3), None, _t(7), _t(8)),
        (8, 99, "U", 9, _t(3), Decimal("4.00"), _t(7), _t(9)),  # same commit time, higher id wins
    ]


CHANGE_COLS = (
    "change_id long, receipt_id long, op string, shopper_id long, sold_at timestamp_ntz, "
    "total_amount decimal(10,2), committed_at timestamp_ntz, arrived_at timestamp_ntz"
)


def _write_file(spark, folder, rows, n):
    spark.createDataFrame(rows, CHANGE_COLS).coalesce(1).write.parquet(f"{folder}/part{n:03d}")


def test_upsert_restart_equals_batch_merge(spark, scratch_dir):
    snapshot = spark.createDataFrame(
        [(10, 1, _t(0), Decimal("5.00")), (11, 2, _t(0), Decimal("6.00")), (13, None, None, None)], SNAPSHOT
    )
    feed = _changes()
    incoming = f"{scratch_dir}/incoming"
    table, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    _write_file(spark, incoming, feed[:3], 0)
    stream_changes.upsert_changes(spark, snapshot, f"{incoming}/*", table, checkpoint, compact_after=1)
    _write_file(spark, incoming, feed[3:6], 1)
    stream_changes.upsert_changes(spark, snapshot, f"{incoming}/*", table, checkpoint, compact_after=100)
    _write_file(spark, incoming, feed[6:], 2)
    got = stream_changes.upsert_changes(spark, snapshot, f"{incoming}/*", table, checkpoint)
    again = stream_changes.upsert_changes(spark, snapshot, f"{incoming}/*", table, checkpoint)
    want = apply_changes(snapshot, spark.createDataFrame(feed, CHANGE_COLS))
    rows = sorted(map(tuple, got.collect()), key=repr)
    assert rows == sorted(map(tuple, want.collect()), key=repr)
    assert rows == sorted(map(tuple, again.collect()), key=repr)
    assert {r[0] for r in rows} == {10, 13, 99}
    assert [r for r in rows if r[0] == 10][0][1] == 6
    assert [r for r in rows if r[0] == 99][0][3] == Decimal("4.00")


def test_dedupe_across_restarts(spark, scratch_dir):
    feed = _changes()
    incoming = f"{scratch_dir}/incoming"
    sink, checkpoint = f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint"
    _write_file(spark, incoming, feed[:5], 0)
    stream_changes.dedupe_changes(spark, f"{incoming}/*", sink, checkpoint)
    _write_file(spark, incoming, feed[5:], 1)
    out = stream_changes.dedupe_changes(spark, f"{incoming}/*", sink, checkpoint)
    ids = [r["change_id"] for r in out.collect()]
    assert sorted(ids) == sorted({r[0] for r in feed})


def test_window_counts_include_late_rows(spark, scratch_dir):
    feed = _changes()
    incoming = f"{scratch_dir}/incoming"
    sink, checkpoint = f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint"
    _write_file(spark, incoming, feed[:4], 0)
    stream_changes.change_window_counts(spark, f"{incoming}/*", sink, checkpoint)
    _write_file(spark, incoming, feed[4:], 1)
    out = stream_changes.change_window_counts(spark, f"{incoming}/*", sink, checkpoint)
    got = {(r["window_start"], r["op"]): r["changes"] for r in out.collect()}
    assert got[(_t(4), "U")] == 1  # committed at hour 4, arrived 36 hours later
    assert got[(_t(5), "U")] == 1  # redelivered copy counted once
    assert got[(_t(7), "U")] == 2 and got[(_t(7), "D")] == 1
    assert sum(got.values()) == len({r[0] for r in feed})


def test_landed_ingest_processes_each_file_once(spark, scratch_dir):
    from lakeload.spec import specs_from_rows
    from lakeload.streaming.landed import LINE_SCHEMA, ingest_landed_files

    spec = specs_from_rows(
        [
            dict(table_name="receipts", position=i + 1, column_name=c, source_type=st, lake_type=lt,
                 nullable=True, max_length=None, constraint_kind=ck, ref_table=None, ref_column=None)
            for i, (c, st, lt, ck) in enumerate(
                [("receipt_id", "INT", "INT", "primary"), ("shopper_id", "INT", "INT", "foreign"),
                 ("sold_at", "DATETIME", "STRING", None), ("total_amount", "DECIMAL(10,2)", "DECIMAL(10,2)", None)]
            )
        ]
    )["receipts"]
    incoming, sink, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/sink", f"{scratch_dir}/cp"
    # Made-up landed lines, including a blank, a short and a damaged one.
    first = [("receipts", "f1", 1, "1,7,2024-01-01 10:00:00,5.00"), ("receipts", "f1", 2, ""), ("receipts", "f1", 3, "x2,\\N,t,1")]
    second = [("receipts", "f2", 1, "3,8,2024-01-02 11:00:00"), ("receipts", "f2", 2, "4,9,t,1.005,extra")]
    spark.createDataFrame(first, LINE_SCHEMA).coalesce(1).write.parquet(f"{incoming}/a")
    ingest_landed_files(spark, f"{incoming}/*", spec, sink, checkpoint)
    spark.createDataFrame(second, LINE_SCHEMA).coalesce(1).write.parquet(f"{incoming}/b")
    out = ingest_landed_files(spark, f"{incoming}/*", spec, sink, checkpoint)
    again = ingest_landed_files(spark, f"{incoming}/*", spec, sink, checkpoint)
    rows = sorted(map(tuple, out.collect()), key=repr)
    assert rows == sorted(map(tuple, again.collect()), key=repr)
    assert len(rows) == 5
    got = {(r[0], r[1]): r[2:] for r in rows}
    assert got[("f1", 1)] == (1, 7, "2024-01-01 10:00:00", Decimal("5.00"))
    assert got[("f1", 2)] == (None, None, None, None)
    assert got[("f1", 3)] == (None, None, "t", Decimal("1.00"))
    assert got[("f2", 1)] == (3, 8, "2024-01-02 11:00:00", None)
    assert got[("f2", 2)] == (4, 9, "t", Decimal("1.01"))


def test_import_failures_count_late_and_repeated_lines_once(spark, scratch_dir):
    from lakeload.streaming.importlog import LOG_SCHEMA, failures_by_hour

    failed = "import job finished with status FAILED"
    # Made-up log lines of two runs of one table.
    early = [
        (1, "t", _t(0.1), "INFO", "starting"),
        (1, "t", _t(0.2), "ERROR", "boom\ntrace line"),
        (1, "t", _t(0.3), "ERROR", failed),
    ]
    late = [
        (1, "t", _t(0.2), "ERROR", "boom\ntrace line"),  # redelivered
        (2, "t", _t(5.5), "INFO", failed),
        (3, "t", _t(0.9), "WARN", "late warning"),  # late, nothing to count
    ]
    incoming, sink, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/sink", f"{scratch_dir}/cp"
    spark.createDataFrame(early, LOG_SCHEMA).coalesce(1).write.parquet(f"{incoming}/a")
    failures_by_hour(spark, f"{incoming}/*", sink, checkpoint)
    spark.createDataFrame(late, LOG_SCHEMA).coalesce(1).write.parquet(f"{incoming}/b")
    out = failures_by_hour(spark, f"{incoming}/*", sink, checkpoint)
    got = {(r["window_start"], r["table_name"]): (r["error_lines"], r["failed_runs"]) for r in out.collect()}
    assert got == {(_t(0), "t"): (2, 1), (_t(5), "t"): (0, 1)}


def test_dedupe_with_bounded_state(spark, scratch_dir):
    feed = _changes()
    incoming = f"{scratch_dir}/incoming"
    sink, checkpoint = f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint"
    _write_file(spark, incoming, feed[:5], 0)
    stream_changes.dedupe_changes(spark, f"{incoming}/*", sink, checkpoint, max_redelivery_delay="7 days")
    _write_file(spark, incoming, feed[5:], 1)
    out = stream_changes.dedupe_changes(spark, f"{incoming}/*", sink, checkpoint, max_redelivery_delay="7 days")
    ids = [r["change_id"] for r in out.collect()]
    assert sorted(ids) == sorted({r[0] for r in feed})


def test_window_counts_with_bounded_dedupe_state(spark, scratch_dir):
    feed = _changes()
    incoming = f"{scratch_dir}/incoming"
    sink, checkpoint = f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint"
    _write_file(spark, incoming, feed[:4], 0)
    stream_changes.change_window_counts(spark, f"{incoming}/*", sink, checkpoint, max_redelivery_delay="7 days")
    _write_file(spark, incoming, feed[4:], 1)
    out = stream_changes.change_window_counts(spark, f"{incoming}/*", sink, checkpoint, max_redelivery_delay="7 days")
    assert sum(r["changes"] for r in out.collect()) == len({r[0] for r in feed})
