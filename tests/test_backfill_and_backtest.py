"""Late history, the backtest of signals and the comparison of snapshots with history."""

from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from duewatch import EarlyDefaultRun, RunConfig, jobs, read_inputs
from duewatch.operators.report import FLAGS
from duewatch.plans import batch
from duewatch.plans.pipeline import STAGE_TABLES
from duewatch.plans.store import store_for
from helpers import rows
from plain_never_pay import number


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def data(request, spark):
    """Folder, inputs, and history rows per loan and borrower."""
    folder = request.getfixturevalue(request.param)
    inputs = read_inputs(spark, folder)
    history = defaultdict(list)
    for r in inputs.history.select("loan_id", "borrower_id", "observed_on", "dpd", "opened_on").collect():
        borrower = number(r.borrower_id)
        if r.loan_id is not None and borrower is not None and r.observed_on is not None:
            history[r.loan_id, borrower].append(r)
    return folder, inputs, history


def largest(values):
    return max((v for v in values if v is not None), default=None)


def test_reconciliation(spark, data):
    folder, inputs, history = data
    run = EarlyDefaultRun(inputs)
    closes = {r.close_date for r in run.stage("closing_dates").collect()}
    snapshots, observed = defaultdict(list), defaultdict(list)
    for r in run.stage("portfolio").collect():
        if r.loan_id is not None and r.borrower_id is not None:
            snapshots[r.close_date, r.loan_id, r.borrower_id].append(r.dpd)
    for key, days in history.items():
        for r in days:
            if r.observed_on in closes:
                observed[r.observed_on, *key].append(r)
    expected = {}
    for key in snapshots.keys() | observed.keys():
        mine, theirs = largest(snapshots.get(key, [])), largest(r.dpd for r in observed.get(key, []))
        if key not in observed:
            expected[key] = ("no_history", mine, None)
        elif key not in snapshots:
            if any(r.opened_on and r.opened_on >= date(2023, 1, 1) for r in observed[key]):
                expected[key] = ("no_snapshot", None, theirs)
        elif mine != theirs:
            expected[key] = ("dpd_differs", mine, theirs)
    found = jobs.snapshot_history_reconciliation(spark, folder).collect()
    assert expected and {tuple(r[:3]): tuple(r[3:]) for r in found} == expected and len(found) == len(expected)


def test_backtest(spark, data):
    folder, inputs, history = data
    expected = {}
    for day in jobs.BACKTEST_DATES:
        signals = defaultdict(set)
        for r in EarlyDefaultRun(inputs, RunConfig().replay(day)).stage("early_default_report").collect():
            if r.borrower_id is not None:
                signals[r.loan_id, r.borrower_id] |= {"all"} | {name for name in ("fpd", "spd", "never_pay") if r[name]}
        loans, bad = defaultdict(int), defaultdict(int)
        for key, names in signals.items():
            days = [r for r in history.get(key, []) if r.dpd is not None]
            after = [r.dpd for r in days if day <= r.observed_on < day + timedelta(days=180)]
            if after and not any(r.dpd >= 90 for r in days if r.observed_on < day):
                for name in names:
                    loans[name] += 1
                    bad[name] += max(after) >= 90
        for name in ("all", "fpd", "spd", "never_pay"):
            hit = bad[name] / loans[name] if loans[name] else None
            expected[day, name] = (loans[name], bad[name], hit, bad[name] / bad["all"] if bad["all"] else None)
    found = jobs.early_signal_backtest(spark, folder).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == expected and len(found) == 12
    assert any(loans for loans, *_ in expected.values())


def test_late_history_leaves_the_tables_of_a_full_run(spark, sf0001):
    inputs = read_inputs(spark, sf0001)
    first, last = date(2024, 1, 1), date(2024, 9, 30)  # so long that flags of the few loans change
    late = F.col("observed_on").between(first, last)
    store = store_for(spark, sf0001, "late-history")
    run = EarlyDefaultRun(inputs.with_history(inputs.history.filter(~late)), RunConfig(), store, version="early")

    def flags(report):
        return {(r.loan_id, r.borrower_id): tuple(r[flag] for flag in FLAGS) for r in report.collect()}

    before = flags(run.run())
    run, changes = batch.backfill_history(run, inputs.history.filter(late), first, last)
    whole = EarlyDefaultRun(inputs)
    for name in STAGE_TABLES:
        # Equal ranks may fall on either of two tied rows.
        tables = [t.drop("row_rank").toPandas() for t in (store.read(name), whole.stage(name).select(store.read(name).columns))]
        assert rows(tables[0]) == rows(tables[1]), name
    after = flags(whole.stage("early_default_report"))
    differ = {key for key in before.keys() | after.keys() if before.get(key) != after.get(key)}
    assert differ and {(r.loan_id, r.borrower_id) for r in changes.collect()} == differ
    assert batch.backfill_history(run, inputs.history.filter(late), first, last)[1].count() == 0
