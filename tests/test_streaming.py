"""Streamed history gives the batch results, whatever the order and batching."""

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from duewatch import EarlyDefaultRun, RunConfig, read_inputs
from duewatch.sources import read_table
from duewatch.streaming import incremental, queries
from helpers import rows


@pytest.fixture(scope="module")
def shuffled_history_folder(spark, sf0001):
    """The sf0.001 inputs with the history split into several files whose
    order is unrelated to the day order (later days land first)."""
    folder = tempfile.mkdtemp(prefix="stream-in-", dir="/tmp")
    hist = read_table(spark, sf0001, "delinquency_history")
    (hist.withColumn("_part", (F.dayofmonth("observed_on") * 7 + F.col("loan_id")) % 5)
         .orderBy(F.col("observed_on").desc())
         .repartition(5, "_part").drop("_part")
         .write.parquet(f"{folder}/delinquency_history.parquet"))
    for t in ["process_calendar", "product_map", "finance_loans", "card_accounts", "instalment_loans"]:
        read_table(spark, sf0001, t).write.parquet(f"{folder}/{t}.parquet")
    return folder


def _stream(spark, folder, view):
    return incremental.run_to_end(incremental.history_stream(spark, folder, files_per_batch=1), view)


def test_latest_observation_stream(spark, shuffled_history_folder, sf0001):
    got = _stream(spark, shuffled_history_folder, queries.latest_observation_view(spark, RunConfig(), buckets=4))
    expected = EarlyDefaultRun(read_inputs(spark, sf0001)).stage("latest_observation")
    assert rows(got.toPandas()) == rows(expected.select(got.columns).toPandas())


@pytest.mark.parametrize("stage", ["first_payment_window", "early_default_report"])
def test_stage_stream(spark, shuffled_history_folder, sf0001, stage):
    view = queries.stage_view(spark, shuffled_history_folder, stage, RunConfig(), buckets=4)
    got = _stream(spark, shuffled_history_folder, view)
    expected = EarlyDefaultRun(read_inputs(spark, sf0001)).stage(stage)
    assert rows(got.toPandas()) == rows(expected.select(got.columns).toPandas())


def test_daily_late_loans_and_dedup(spark, shuffled_history_folder, sf0001):
    hist = read_table(spark, sf0001, "delinquency_history").toPandas()
    late = _stream(spark, shuffled_history_folder, queries.daily_late_loans_view(spark, buckets=4)).toPandas()
    key = hist["product"].str.strip(" ").str.upper()
    hist["product_key"] = key
    exp = hist.groupby(["observed_on", "product_key"], dropna=False).agg(
        row_count=("loan_id", "size"),
        late_loans=("loan_id", lambda s: s[hist.loc[s.index, "dpd"] > 0].nunique()),
    ).reset_index()
    assert rows(late[["observed_on", "product_key", "late_loans", "row_count"]]) == rows(
        exp[["observed_on", "product_key", "late_loans", "row_count"]]
    )
    dedup = _stream(spark, shuffled_history_folder, queries.history_dedup_view(spark, buckets=4)).toPandas()
    assert rows(dedup) == rows(hist.drop(columns=["product_key"]).drop_duplicates())


def test_loans_without_history_and_a_later_run(spark, sf0001):
    """History of one loan only, then of the others: results equal the batch's."""
    folder = tempfile.mkdtemp(prefix="stream-in-", dir="/tmp")
    for t in ["process_calendar", "product_map", "finance_loans", "card_accounts", "instalment_loans"]:
        read_table(spark, sf0001, t).write.parquet(f"{folder}/{t}.parquet")
    history = read_table(spark, sf0001, "delinquency_history")
    one = history.select(F.min("loan_id")).first()[0]
    for part in (history.filter(F.col("loan_id") == one), history.filter(F.col("loan_id") != one)):
        part.write.mode("append").parquet(f"{folder}/delinquency_history.parquet")
        view = queries.stage_view(spark, folder, "early_default_report", RunConfig(), folder)
        got = incremental.run_to_end(incremental.history_stream(spark, folder), view)
        expected = EarlyDefaultRun(read_inputs(spark, folder)).stage("early_default_report")
        assert rows(got.toPandas()) == rows(expected.select(got.columns).toPandas())


def test_changed_tables_settings_and_history_files_count(spark, sf0001):
    """A later run equals the batch's after a new snapshot, other settings and rewritten history."""
    folder = tempfile.mkdtemp(prefix="stream-in-", dir="/tmp")
    for t in ["process_calendar", "product_map", "card_accounts", "instalment_loans"]:
        read_table(spark, sf0001, t).write.parquet(f"{folder}/{t}.parquet")
    loans, history = (read_table(spark, sf0001, t) for t in ("finance_loans", "delinquency_history"))
    loans.filter("loan_id % 2 = 0").write.parquet(f"{folder}/finance_loans.parquet")
    file = f"{folder}/delinquency_history.parquet"

    def write_history(part):
        part.coalesce(1).write.parquet(new := tempfile.mkdtemp(prefix="history-", dir="/tmp") + "/new")
        shutil.copyfile(next(Path(new).glob("*.parquet")), file)

    write_history(history.filter("loan_id % 3 = 0"))

    def check(cfg):
        view = queries.stage_view(spark, folder, "early_default_report", cfg, folder)
        got = rows(incremental.run_to_end(incremental.history_stream(spark, folder), view).toPandas())
        expected = EarlyDefaultRun(read_inputs(spark, folder), cfg).stage("early_default_report")
        assert got == rows(expected.toPandas()[list(view.result().columns)])
        return got

    first = check(RunConfig())
    loans.filter("loan_id % 2 = 1").write.mode("append").parquet(f"{folder}/finance_loans.parquet")
    second = check(RunConfig())
    check(RunConfig(tolerance_days=400))
    write_history(history)
    assert first != second != check(RunConfig())


def test_the_deduplicated_table_holds_nothing_else(spark, odd):
    view = queries.history_dedup_view(spark, odd)
    incremental.run_to_end(incremental.history_stream(spark, odd), view)
    stored = spark.read.parquet(view.result_path)
    history = read_table(spark, odd, "delinquency_history")
    assert set(stored.columns) == {*history.columns, incremental.BUCKET}
    assert stored.count() == history.distinct().count()
