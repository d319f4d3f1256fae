"""The never-pay stages and the report against plain Python, loan by loan."""

import pytest

from duewatch import EarlyDefaultRun, read_inputs
from duewatch.sources import read_table
from plain_never_pay import PlainRun, tidy


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def both(request, spark):
    folder = request.getfixturevalue(request.param)
    run = EarlyDefaultRun(read_inputs(spark, folder))
    plain = PlainRun(read_table(spark, folder, "delinquency_history").collect(), run.stage("portfolio").collect())
    return run, plain


def test_latest_observation(both):
    run, plain = both
    got = sorted(map(repr, (tuple(r) for r in run.stage("latest_observation").collect())))
    assert got == sorted(repr((*key, *row)) for key in plain.days for row in plain.latest(key))


def test_payment_evidence(both):
    run, plain = both
    got = {(r.loan_id, r.borrower_id): r.paid_in_window for r in run.stage("payment_evidence").collect()}
    assert got == {key: plain.paid(key) for key in plain.snapshots if None not in key and plain.latest(key)}


def test_verdicts_and_report(both):
    run, plain = both
    verdicts = plain.verdicts()
    rows = run.stage("never_pay_report").collect()
    assert {(r.loan_id, r.borrower_id) for r in rows} == verdicts.keys()
    chosen = {}
    for r in rows:
        chosen[r.loan_id, r.borrower_id] = (r.product, r.never_pay, r.risk_class, r.latest_dpd, r.credit_status)
        assert chosen[r.loan_id, r.borrower_id] in verdicts[r.loan_id, r.borrower_id]

    second = {(r.loan_id, r.borrower_id, tidy(r.product)): r.spd for r in run.stage("second_payment_default").collect()}
    expected, combined = [], []
    for f in run.stage("first_payment_default").collect():
        product = tidy(f.product)
        own = chosen.get((f.loan_id, f.borrower_id), (None,) * 5)
        own = own if product is not None and own[0] == product else (None,) * 5
        spd = None if None in (f.loan_id, f.borrower_id, product) else second.get((f.loan_id, f.borrower_id, product))
        combined.append((f.loan_id, f.borrower_id, f.fpd, spd))
        latest = f.fpd_dpd if own[3] is None else own[3]
        expected.append((f.loan_id, f.borrower_id, f.fpd, spd, own[1], own[2], latest, own[4] or ""))
    columns = ["loan_id", "borrower_id", "fpd", "spd", "never_pay", "risk_class", "latest_dpd", "credit_status"]
    report = {tuple(r) for r in run.stage("early_default_report").select(columns).collect()}
    assert report == set(expected)
    assert {tuple(r) for r in run.stage("combined_defaults").select(columns[:4]).collect()} == set(combined)
