"""The landed text format: exact lines written and values read back."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions import text as tx
from lakeload.spec import PLAIN, ESCAPED

SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("amount", T.DecimalType(10, 2)),
    ]
)

# (line, id, label, amount); backslashes are literal characters.
READ_CASES = [
    ("1,,1.005", 1, "", Decimal("1.01")),
    ("2,\\N,\\N", 2, None, None),
    ("3,a,b,9.99", 3, "a", None),
    ("4,short", 4, "short", None),
    ("x,bad,1", None, "bad", Decimal("1.00")),
    ("6,a\\,b,2", 6, "a,b", Decimal("2.00")),
    ('7,"q",123456789.00', 7, '"q"', None),
    ("", None, None, None),
    ("9,z,1,extra", 9, "z", Decimal("1.00")),
    ("10,tail\\", 10, "tail\\", None),
    ("11,\\\\N,3", 11, "\\N", Decimal("3.00")),
    ("12,C:\\tmp,4", 12, "C:tmp", Decimal("4.00")),
]

# (label, plain line, escaped line) for a row with id 1 and amount 2.
WRITE_CASES = [
    (None, "1,\\N,2.00", "1,\\N,2.00"),
    ("", "1,,2.00", "1,,2.00"),
    ("a,b", "1,a,b,2.00", "1,a\\,b,2.00"),
    ("\\N", "1,\\N,2.00", "1,\\\\N,2.00"),
    ('q"x', '1,q"x,2.00', '1,q"x,2.00'),
    ("é日本", "1,é日本,2.00", "1,é日本,2.00"),
    ("a\nb\r\x01c", "1,abc,2.00", "1,abc,2.00"),
]


def test_read_cases(spark):
    lines = spark.createDataFrame([(i, c[0]) for i, c in enumerate(READ_CASES)], "k int, line string")
    fields = tx.split_fields("line")
    got = (
        lines.select("k", *tx.typed_fields(fields, SCHEMA))
        .orderBy("k")
        .collect()
    )
    for row, case in zip(got, READ_CASES):
        assert (row["id"], row["label"], row["amount"]) == case[1:], case[0]


def test_write_cases(spark):
    rows = spark.createDataFrame(
        [(1, c[0], Decimal("2")) for c in WRITE_CASES], SCHEMA
    ).withColumn("k", F.monotonically_increasing_id())
    got = rows.select(
        "k", tx.render_line(SCHEMA, PLAIN).alias("plain"), tx.render_line(SCHEMA, ESCAPED).alias("escaped")
    ).orderBy("k").collect()
    for row, case in zip(got, WRITE_CASES):
        assert row["plain"] == case[1], case
        assert row["escaped"] == case[2], case


def test_escaped_round_trip(spark):
    values = ["a,b", "\\N", "", None, "x\\", "\\\\,,\\", "tail\\", "é,日本", "a\nb"]
    df = spark.createDataFrame([(1, v, Decimal("2")) for v in values], SCHEMA)
    back = df.select(tx.render_line(SCHEMA, ESCAPED).alias("line")).select(
        *tx.typed_fields(tx.split_fields("line"), SCHEMA)
    )
    got = sorted((r["label"] is None, r["label"] or "") for r in back.collect())
    want = sorted((v is None, (v or "").replace("\n", "")) for v in values)
    assert got == want


def test_long_field_splits(spark):
    long = "x" * 200_000
    df = spark.createDataFrame([(f"1,{long},2",)], "line string")
    n = df.select(F.size(tx.split_fields("line")).alias("n")).first()["n"]
    assert n == 3


def test_datetime_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2023-03-26 02:30:00.987' AS t")
        assert df.select(tx.datetime_text("t")).first()[0] == "2023-03-26 02:30:00"
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

# Text drawn from the characters the format treats specially, plus ordinary
# and non-ASCII letters.
_TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list(",\\N\n\r\x01 aé日\"")), max_size=12),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(_TEXT, _TEXT), min_size=1, max_size=8))
def test_escaped_round_trip_property(spark, pairs):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame(pairs, schema)
    back = df.select(tx.render_line(schema, ESCAPED).alias("line")).select(
        *tx.typed_fields(tx.split_fields("line"), schema)
    )

    def clean(v):
        return None if v is None else v.replace("\n", "").replace("\r", "").replace("\x01", "")

    got = sorted((tuple(r) for r in back.collect()), key=repr)
    want = sorted(((clean(a), clean(b)) for a, b in pairs), key=repr)
    assert got == want
