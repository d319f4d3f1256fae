"""Due dates and payment defaults against plain Python, also for an earlier run date."""

import datetime as dt
from collections import Counter

import pytest

from duewatch import EarlyDefaultRun, RunConfig, read_inputs
from plain_defaults import PlainDefaults


@pytest.fixture(scope="module", params=[("sf0001", None), ("odd", None), ("sf0001", dt.date(2024, 7, 1))])
def both(request, spark):
    name, as_of = request.param
    cfg = RunConfig().replay(as_of) if as_of else RunConfig()
    run = EarlyDefaultRun(read_inputs(spark, request.getfixturevalue(name)), cfg)
    look_back = dt.date(2022 if as_of else 2023, 1, 1)
    closes = run.stage("closing_dates").collect()
    return run, PlainDefaults(run.inputs.history.collect(), run.stage("unified_snapshots").collect(), closes, look_back)


def key(row):
    return row.loan_id, row.borrower_id


def test_first_due_dates(both):
    run, plain = both
    assert {key(r): r.first_due for r in run.stage("card_first_due_inference").collect()} == plain.first_due
    got = Counter((*key(r), r.close_date, r.dpd, r.first_due) for r in run.stage("portfolio").collect())
    assert got == Counter((*key(s), s.close_date, s.dpd, due) for s, due in plain.snapshots)


def test_snapshots_in_the_due_month(both):
    run, plain = both
    own = Counter((*key(s), s.close_date, due) for s, due in plain.in_due_month())
    assert Counter((*key(r), r.close_date, r.first_due) for r in run.stage("second_default_candidates").collect()) == own
    listed = Counter({row: n * plain.listed.count(row[2]) for row, n in own.items()})
    assert Counter((*key(r), r.close_date, r.first_due) for r in run.stage("first_due_snapshots").collect()) == listed


def test_windows(both):
    run, plain = both
    for stage, due, expected in (("first_payment_window", "first_due", plain.first_windows()), ("second_payment_window", "second_due", plain.second_windows())):
        assert {key(r): (r.first_late_on, r.min_dpd, r[due]) for r in run.stage(stage).collect()} == expected


def test_first_payment_defaults(both):
    run, plain = both
    rows, expected = run.stage("first_payment_default").collect(), plain.first_defaults()
    assert len(rows) == len(expected) and {key(r) for r in rows} == expected.keys()
    assert all((r.close_date, r.first_due, r.fpd, r.fpd_dpd) in expected[key(r)] for r in rows)


def test_second_payment_defaults(both):
    run, plain = both
    windows = {k: v for k, v in plain.second_windows().items() if k[1] is not None}
    expected = Counter((*key(s), s.close_date, key(s) in windows, windows.get(key(s), (None,))[0]) for s, _ in plain.in_due_month())
    assert Counter((*key(r), r.close_date, r.spd, r.first_late_on) for r in run.stage("second_payment_default").collect()) == expected
