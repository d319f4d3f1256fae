"""Tasks take a bounded number of history rows, however long the history is."""

import datetime as dt
import os

import pytest

from duewatch.config import RunConfig
from duewatch.operators import arrears, lookups, quality
from duewatch.sources import INPUT_SCHEMAS
from duewatch.streaming import incremental, queries


@pytest.fixture
def folder(spark, tmp_path):
    """A made-up history: 40 loans, each seen on ten of eleven days and written twice."""
    days = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(11) if d != 5]
    rows = [(day, loan, str(loan), None, "card", day.day % 3, None, None, None, None, None) for loan in range(40) for day in days]
    table = spark.createDataFrame(rows * 2, INPUT_SCHEMAS["delinquency_history"])
    table.coalesce(1).write.parquet(f"{tmp_path}/delinquency_history.parquet")
    return str(tmp_path)


def test_days_are_dealt_by_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(lookups, "TASK_ROWS", 50)
    days = arrears.observed_days(spark.read.parquet(f"{folder}/delinquency_history.parquet"), RunConfig())
    assert days.rdd.getNumPartitions() == 16 and days.count() == 400


def test_gaps_are_dealt_by_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(lookups, "TASK_ROWS", 50)
    gaps = quality.history_gaps(spark.read.parquet(f"{folder}/delinquency_history.parquet"), RunConfig())
    assert gaps.rdd.getNumPartitions() == 16 and {row.missing_days for row in gaps.collect()} == {1}


def test_streams_keep_no_second_copy(spark, folder):
    spark.range(1).checkpoint()  # makes the folder
    kept = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(kept))
    view = queries.history_dedup_view(spark)
    assert incremental.run_to_end(incremental.history_stream(spark, folder), view).count() == 400
    assert not [name for name in set(os.listdir(kept)) - before if name.startswith("rdd-")]


def test_streams_take_small_parts(spark, folder):
    stream = incremental.history_stream(spark, folder)
    assert stream.sparkSession.conf.get("spark.sql.files.maxPartitionBytes") == incremental.SPLIT_BYTES


def test_streams_sort_no_rows_to_write_them(spark, folder):
    view = queries.latest_observation_view(spark, RunConfig())
    stream = incremental.history_stream(spark, folder)
    assert int(stream.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= view.buckets
