"""Column helpers on edge values (made-up inputs)."""

import datetime as dt

from duewatch.functions import clean_long, normalised_text, parse_long, yyyymmdd_to_date


def test_parse_and_clean_ids(spark):
    df = spark.createDataFrame(
        [(" 123 ",), ("12á3",), ("N/D",), ("99999999999999999999",), ("12.0",), ("\t7\t",), (None,)], "s string"
    )
    got = [(r.a, r.b) for r in df.select(parse_long("s").alias("a"), clean_long("s").alias("b")).collect()]
    assert got == [(123, 123), (None, 123), (None, None), (None, None), (None, None), (7, 7), (None, None)]


def test_compact_dates(spark):
    df = spark.createDataFrame([(20240230,), (20240229,), (2024023,), (20231301,), (None,), (-20240101,)], "v int")
    got = [r.d for r in df.select(yyyymmdd_to_date("v").alias("d")).collect()]
    assert got == [None, dt.date(2024, 2, 29), None, None, None, None]


def test_normalised_text_keeps_tabs(spark):
    df = spark.createDataFrame([(" Mortgage  ",), ("\tmortgage",), (None,)], "s string")
    got = [r.n for r in df.select(normalised_text("s").alias("n")).collect()]
    assert got == ["MORTGAGE", "\tMORTGAGE", None]


def test_broadcast_only_under_the_row_bound(spark):
    from duewatch.operators.lookups import bounded_broadcast

    small = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    assert bounded_broadcast(small, 2) is small
    hinted = bounded_broadcast(small, 3)
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
