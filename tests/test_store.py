"""Stage tables: replacement, restart after a stop, partial refreshes."""

import dataclasses
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from duewatch import EarlyDefaultRun, RunConfig, STAGE_TABLES, jobs, read_inputs
from duewatch.operators import defaults, report
from duewatch.plans import batch
from duewatch.plans.store import StageStore
from helpers import rows


def _store(spark, name):
    return StageStore(spark, tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp"), database=f"t_{name}")


def test_a_new_run_replaces_every_table(spark, sf0001, monkeypatch):
    store = _store(spark, "rerun")
    first = EarlyDefaultRun(read_inputs(spark, sf0001), RunConfig(), store)
    count = first.run().count()
    # The same run again, with changed logic: nothing of the old tables is left.
    monkeypatch.setattr(report, "early_default_report", lambda *stages: stages[0].limit(3))
    second = EarlyDefaultRun(read_inputs(spark, sf0001), RunConfig(), StageStore(spark, store.root, "t_rerun"), resume=True)
    assert second.run().count() == 3 < count
    assert sorted(second.rebuilt) == sorted(STAGE_TABLES) and not second.reused
    assert spark.table("t_rerun.early_default_report").count() == 3
    assert spark.sql("DESCRIBE EXTENDED t_rerun.portfolio loan_id").filter("info_name = 'distinct_count' and info_value > 0").count() == 1


def test_restart_after_stop_matches_uninterrupted_run(spark, sf0001):
    clean = EarlyDefaultRun(read_inputs(spark, sf0001), RunConfig())
    expected = {s: rows(clean.stage(s).toPandas()) for s in STAGE_TABLES}

    store = _store(spark, "restart")
    run = EarlyDefaultRun(read_inputs(spark, sf0001), RunConfig(), store)
    run.run(through="first_payment_default")
    # Stopped while writing the next stage: a few rows on disk, never finished.
    partial = defaults.second_default_candidates(run.stage("portfolio")).limit(3)
    store.begin("second_default_candidates", run.fingerprint, partial.schema.json())
    partial.write.mode("overwrite").parquet(store.path("second_default_candidates"))

    fresh = StageStore(spark, store.root, database="t_restart")
    assert fresh.left_unfinished() == ["second_default_candidates"]
    resumed = EarlyDefaultRun(read_inputs(spark, sf0001), RunConfig(), fresh, resume=True)
    resumed.run()
    assert sorted(resumed.reused) == sorted(STAGE_TABLES[:5])
    assert "second_default_candidates" in resumed.rebuilt
    for s in STAGE_TABLES:
        assert rows(fresh.read(s).toPandas()) == expected[s], s


def test_a_table_that_never_reached_the_catalog_is_built_again(spark, sf0001, monkeypatch):
    store = _store(spark, "unregistered")

    def stop(*args):
        raise KeyboardInterrupt

    run = EarlyDefaultRun(read_inputs(spark, sf0001), RunConfig(), store)
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(store, "register", stop)
        run.stage("closing_dates")
    again = EarlyDefaultRun(read_inputs(spark, sf0001), RunConfig(), StageStore(spark, store.root, store.database), resume=True)
    again.stage("closing_dates")
    assert again.rebuilt == ["closing_dates"]
    assert spark.catalog.tableExists("t_unregistered.closing_dates")


def test_tables_of_a_stopped_run_for_another_date_are_not_taken_over(spark, sf0001):
    store = _store(spark, "dates")
    EarlyDefaultRun(read_inputs(spark, sf0001), RunConfig(), store).stage("closing_dates")
    other = RunConfig(as_of=dt.date(2023, 6, 1))
    EarlyDefaultRun(read_inputs(spark, sf0001), other, StageStore(spark, store.root)).stage("closing_dates")
    resumed = EarlyDefaultRun(read_inputs(spark, sf0001), RunConfig(), StageStore(spark, store.root), resume=True)
    assert resumed.stage("closing_dates").count() == jobs.closing_dates(spark, sf0001).count()


def test_refresh_one_report_month(spark, sf0001):
    store = _store(spark, "refresh")
    full = EarlyDefaultRun(read_inputs(spark, sf0001), RunConfig(), store).run().toPandas()
    month = (full.report_year == 2024) & (full.report_month == 6)

    def table():
        df = store.read("early_default_report").toPandas()
        inside = (df.report_year == 2024) & (df.report_month == 6)
        return rows(df[inside]), rows(df[~inside])

    # Other inputs: only loans with an even id are left.
    inputs = read_inputs(spark, sf0001)
    changed = dataclasses.replace(
        inputs, finance_loans=inputs.finance_loans.filter("loan_id % 2 = 0"),
        cards=inputs.cards.filter("try_cast(loan_id as bigint) % 2 = 0"),
        instalment_loans=inputs.instalment_loans.filter("try_cast(loan_id as bigint) % 2 = 0"),
    )
    got = batch.refresh_report_month(EarlyDefaultRun(changed, RunConfig(), store), 2024, 6).toPandas()
    assert rows(got) == rows(full[month & (full.loan_id % 2 == 0)]) == table()[0]
    assert table()[1] == rows(full[~month])
    # Nothing left at all: the month ends up empty, the others stay.
    none = dataclasses.replace(changed, **{k: getattr(changed, k).limit(0) for k in ("finance_loans", "cards", "instalment_loans")})
    assert batch.refresh_report_month(EarlyDefaultRun(none, RunConfig(), store), 2024, 6).count() == 0
    assert table() == ([], rows(full[~month]))


def test_merge_close_dates_equals_full_portfolio(spark, sf0001):
    first, last = dt.date(2024, 12, 1), dt.date(2024, 12, 31)
    inputs = read_inputs(spark, sf0001)
    store = _store(spark, "merge")
    without = dataclasses.replace(
        inputs, calendar=inputs.calendar.filter(~F.col("close_date").between(first, last))
    )
    base = EarlyDefaultRun(without, RunConfig()).stage("portfolio")
    store.write("portfolio", base, "base", ("close_date",))
    merged = batch.merge_close_dates(EarlyDefaultRun(inputs, RunConfig(), store), first, last)
    expected = EarlyDefaultRun(inputs, RunConfig()).stage("portfolio")
    assert rows(merged.toPandas()) == rows(expected.toPandas())
    assert merged.filter(F.col("close_date").between(first, last)).count() > 0
    # Without snapshots in December its dates end up empty.
    again = batch.merge_close_dates(EarlyDefaultRun(without, RunConfig(), store), first, last)
    assert rows(again.toPandas()) == rows(base.toPandas())


def test_rewritten_input_changes_the_fingerprint(spark, sf0001):
    from duewatch.sources import read_table

    folder = tempfile.mkdtemp(prefix="inputs-", dir="/tmp")
    for t in ["process_calendar", "product_map", "finance_loans", "card_accounts",
              "instalment_loans", "delinquency_history"]:
        read_table(spark, sf0001, t).write.parquet(f"{folder}/{t}.parquet")
    before = EarlyDefaultRun(read_inputs(spark, folder)).fingerprint
    assert EarlyDefaultRun(read_inputs(spark, folder)).fingerprint == before
    cal = spark.createDataFrame(read_table(spark, folder, "process_calendar").toPandas())
    cal.write.mode("overwrite").parquet(f"{folder}/process_calendar.parquet")
    assert EarlyDefaultRun(read_inputs(spark, folder)).fingerprint != before
