"""Fraud review queries against loops over the stages they start from."""

from collections import defaultdict
from datetime import timedelta

import pytest

from duewatch import EarlyDefaultRun, jobs, read_inputs
from duewatch.operators.graph import connected_components
from duewatch.sources import read_table


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def stages(request, spark):
    folder = request.getfixturevalue(request.param)
    run = EarlyDefaultRun(read_inputs(spark, folder))
    names = ["closing_dates", "portfolio", "first_payment_default", "never_pay_report", "early_default_report",
             "finance_snapshots", "card_snapshots", "instalment_snapshots"]
    return folder, {name: run.stage(name).collect() for name in names}


def test_cure_rates(spark, stages):
    folder, s = stages
    dates = sorted({r.close_date for r in s["closing_dates"]})
    late = defaultdict(list)
    for r in s["portfolio"]:
        if r.dpd is not None and None not in (r.loan_id, r.borrower_id):
            late[r.loan_id, r.borrower_id, r.close_date].append(r.dpd > 0)
    expected = defaultdict(lambda: [0, 0, 0])
    for r in s["first_payment_default"]:
        for n in (1, 2, 3) if r.fpd else ():
            own = expected[r.report_year, r.report_month, r["product"], n]
            at = dates.index(r.close_date) + n
            seen = late.get((r.loan_id, r.borrower_id, dates[at]), []) if at < len(dates) else []
            own[0] += 1
            own[1] += bool(seen)
            own[2] += bool(seen) and not any(seen)
    got = {tuple(r[:4]): (list(r[4:7]), r.cure_rate) for r in jobs.cure_rate_by_month(spark, folder).collect()}
    assert got == {key: (n, n[2] / n[1] if n[1] else None) for key, n in expected.items()}


def test_default_spread(spark, stages):
    folder, s = stages
    held = [{(r.loan_id, r.borrower_id, r.close_date) for r in s[f"{source}_snapshots"]} for source in ("finance", "card", "instalment")]
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for r in s["first_payment_default"]:
        if r.fpd and None not in (r.loan_id, r.borrower_id):
            own = expected[r.borrower_id, r.report_year, r.report_month]
            for i, keys in enumerate(held):
                own[i] += (r.loan_id, r.borrower_id, r.close_date) in keys
            own[3] += r.balance or 0
    rows = {k: (sum(n > 0 for n in v[:3]), *v) for k, v in expected.items() if sum(n > 0 for n in v[:3]) > 1}
    assert {tuple(r[:3]): tuple(r[3:]) for r in jobs.borrower_default_spread(spark, folder).collect()} == rows


def test_loans_after_defaults(spark, stages):
    folder, s = stages
    expected = set()
    for r in s["first_payment_default"]:
        known = [o.first_due + timedelta(31) for o in s["first_payment_default"]
                 if o.fpd and o.first_due and o.borrower_id == r.borrower_id is not None and o is not r]
        known = [day for day in known if r.opened_on and day <= r.opened_on]
        if known:
            expected.add((r.loan_id, r.borrower_id, r.opened_on, r["product"], r.amount, r.fpd, len(known), min(known)))
    assert {tuple(r) for r in jobs.loans_granted_after_default(spark, folder).collect()} == expected


def test_opening_channels(spark, stages):
    folder, s = stages
    origin = {r.loan_id: (r.channel and r.channel.strip(" ").upper(), r.branch) for r in read_table(spark, folder, "loan_originations").collect()}
    expected, channels = defaultdict(lambda: [0, 0, 0]), defaultdict(lambda: [0, 0])
    for r in s["never_pay_report"]:
        key = origin.get(r.loan_id, (None, None))
        for own in (expected[key], channels[key[0]]):
            own[0] += 1
            own[1] += r.never_pay
        expected[key][2] += (r.balance or 0) if r.never_pay else 0
    got = {tuple(r[:2]): tuple(r[2:]) for r in jobs.never_pay_by_opening_channel(spark, folder).collect()}
    assert got == {k: (*v, v[1] / v[0], channels[k[0]][1] / channels[k[0]][0]) for k, v in expected.items()}


def test_possible_fraud_borrowers(spark, stages):
    folder, s = stages
    last = max(r.close_date for r in s["portfolio"])
    owed = defaultdict(dict)
    for r in s["portfolio"]:
        if r.close_date == last:
            owed[r.borrower_id][r.loan_id] = max(owed[r.borrower_id].get(r.loan_id, r.balance or 0), r.balance or 0)
    expected = {}
    for borrower in {r.borrower_id for r in s["early_default_report"]} - {None}:
        own = [r for r in s["early_default_report"] if r.borrower_id == borrower]
        flagged = [r for r in own if r.fpd or r.spd or r.never_pay]
        if flagged:
            counts = [sum(bool(r[flag]) for r in own) for flag in ("fpd", "spd", "never_pay")]
            expected[borrower] = (len(own), len(flagged), *counts, min(r.first_due for r in flagged), sum(owed[borrower].values()))
    assert {r[0]: tuple(r[1:]) for r in jobs.possible_fraud_borrowers(spark, folder).collect()} == expected


def test_a_long_chain_takes_few_rounds(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(2000, 2001), (5, 5), (None, 7)], "a long, b long")
    rounds = []
    found = {r.vertex: r.component for r in connected_components(links, lambda: rounds.append(1)).collect()}
    assert found == {i: 0 for i in range(1001)} | {2000: 2000, 2001: 2000}
    assert len(rounds) <= 14
