"""Receipts as of any day, against replaying the change feed.  All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

from lakeload.operators import changes
from lakeload.plans import jobs
from lakeload.sources import catalog, lake

RECEIPTS = "receipt_id long, shopper_id long, sold_at timestamp_ntz, total_amount decimal(10,2)"
FEED = f"change_id long, op string, committed_at timestamp_ntz, arrived_at timestamp_ntz, {RECEIPTS}"


def test_each_day_equals_a_replay(spark, scratch_dir):
    rng = random.Random(3)
    start = dt.datetime(2025, 1, 30, 12)

    def image():
        sold = rng.choice([None, dt.datetime(2024, rng.randint(1, 3), 2)])
        return rng.choice([None, 5]), sold, rng.choice([None, rng.randint(-5, 50)])

    snapshot = [(i, *image()) for i in range(40)]
    feed = []
    for n in range(200):
        at = start + dt.timedelta(hours=rng.randint(0, 9) * 13)
        op = rng.choice("IUUD")
        feed.append((n, op, at, start, rng.choice([1, *range(50)]), *(image() if op != "D" else (None,) * 3)))
    rows = feed + feed[:30]
    rng.shuffle(rows)
    decimals = "cast(total_amount as int) as total_amount"
    plain = "receipt_id long, shopper_id long, sold_at timestamp_ntz, total_amount int"
    held = spark.createDataFrame(snapshot, plain).selectExpr("receipt_id", "shopper_id", "sold_at", "cast(total_amount as decimal(10,2)) as total_amount")
    moves = spark.createDataFrame(rows, FEED.replace("decimal(10,2)", "int"))
    path = lake.write_version(changes.daily_versions(held, moves.withColumn("total_amount", moves.total_amount.cast("decimal(10,2)"))), scratch_dir)
    catalog.ensure_database(spark, "history_test", f"{scratch_dir}/_database")
    jobs.register_history(spark, "history_test", path)

    state = {r[0]: r for r in snapshot}
    days = [start.date() + dt.timedelta(days=n) for n in range(-1, 8)]
    for day in days:
        for change in sorted((c for c in feed if c[2].date() == day), key=lambda c: (c[2], c[0])):
            state.pop(change[4], None)
            if change[1] != "D":
                state[change[4]] = change[4:]
        got = spark.sql(f"SELECT * FROM receipts_as_of(DATE '{day}')").selectExpr("receipt_id", "shopper_id", "sold_at", decimals)
        assert sorted(map(tuple, got.collect())) == sorted(state.values()), day
    now = spark.table("history_test.receipts").selectExpr("receipt_id", "shopper_id", "sold_at", decimals)
    assert sorted(map(tuple, now.collect())) == sorted(state.values())


def test_a_feed_without_changes_has_no_days(spark):
    held, feed = spark.createDataFrame([], RECEIPTS), spark.createDataFrame([], FEED)
    days = spark.createDataFrame([], "as_of_date date")
    assert changes.monthly_totals_by_day(changes.daily_versions(held, feed), days).count() == 0
