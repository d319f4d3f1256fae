"""Arrears, monthly close and outlook queries against loops over their inputs."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from duewatch import EarlyDefaultRun, jobs, read_inputs
from duewatch.operators import arrears, scoring
from duewatch.operators.outlook import BUCKETS
from duewatch.operators.report import FLAGS
from duewatch.plans import batch
from duewatch.sources import read_table


def whole(text):
    """Text read as a 64-bit integer, without the junk character."""
    text = (text or "").replace("á", "").strip()
    number = int(text) if text.lstrip("+-").isascii() and text.lstrip("+-").isdigit() else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def data(request, spark):
    """Folder, stage rows, branch and application of each loan, and largest DPD per loan and day."""
    folder = request.getfixturevalue(request.param)
    run = EarlyDefaultRun(read_inputs(spark, folder))
    stages = {name: run.stage(name).collect() for name in ("portfolio", "first_payment_default")}
    days = defaultdict(dict)
    for r in run.inputs.history.select("loan_id", "borrower_id", "observed_on", "dpd").collect():
        if r.dpd is not None and (borrower := whole(r.borrower_id)) is not None and r.loan_id is not None:
            own = days[r.loan_id, borrower]
            own[r.observed_on] = max(own.get(r.observed_on, r.dpd), r.dpd)
    origins = {r.loan_id: r for r in read_table(spark, folder, "loan_originations").collect()}
    return folder, stages, origins, {key: sorted(own.items()) for key, own in days.items()}


def test_episodes(spark, data):
    folder, _, _, days = data
    expected = set()
    for key, own in days.items():
        late = []
        for day, dpd in [*own, (None, 0)]:
            if dpd > 0:
                late.append((day, dpd))
            elif late:
                expected.add((*key, late[0][0], late[-1][0], len(late), max(d for _, d in late), day))
                late = []
    names = ["loan_id", "borrower_id", "started_on", "ended_on", "late_days", "peak_dpd", "cured_on"]
    rows = jobs.arrears_episodes(spark, folder).select(*names).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_arrears_on_application(spark, data):
    folder, stages, origins, days = data
    held, expected = defaultdict(set), {}
    for loan, borrower in days:
        held[borrower].add(loan)
    for loan, borrower in {(r.loan_id, r.borrower_id) for r in stages["portfolio"]}:
        applied = origins[loan].applied_on if loan in origins else None
        if borrower is not None and applied:
            last = [[dpd for day, dpd in days[other, borrower] if day < applied][-1:] for other in held[borrower] - {loan}]
            last = [dpd[0] for dpd in last if dpd]
            expected[loan, borrower] = (applied, len(last), sum(dpd > 0 for dpd in last), max(last, default=None))
    rows = jobs.arrears_on_application(spark, folder).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == expected and len(rows) == len(expected)


def test_own_history_before_the_application_does_not_count(spark):
    """Made-up loans of one borrower; the loan applied for was the latest one itself."""
    day = date(2024, 1, 1)
    days = spark.createDataFrame([(1, 9, day, 50), (2, 9, day, 7), (3, 9, day + timedelta(5), 99)], "loan_id long, borrower_id long, day date, dpd int")
    asked = spark.createDataFrame([(i, 9, day + timedelta(3)) for i in (1, 2, 4)], "loan_id long, borrower_id long, applied_on date")
    assert {(r[0], *r[3:]) for r in arrears.arrears_before(asked, days).collect()} == {(1, 1, 1, 7), (2, 1, 1, 50), (4, 2, 2, 50)}


def test_stacked_loans(spark, data):
    folder, stages, _, _ = data
    loans, missed = defaultdict(lambda: [date.max, 0]), {(r.loan_id, r.borrower_id) for r in stages["first_payment_default"] if r.fpd}
    for r in stages["portfolio"]:
        if None not in (r.loan_id, r.borrower_id):
            own = loans[r.loan_id, r.borrower_id]
            own[:] = min(own[0], r.opened_on), max(own[1], r.amount or 0)
    borrowers, expected = defaultdict(list), set()
    for (loan, borrower), (opened, amount) in loans.items():
        borrowers[borrower].append((opened, amount, (loan, borrower) in missed))
    for borrower, own in borrowers.items():
        spans = [[x for x in own if start <= x[0] < start + timedelta(30)] for start in sorted({x[0] for x in own})]
        best = max(spans, key=len)
        if len(best) > 1:
            expected.add((borrower, min(x[0] for x in best), max(x[0] for x in best), len(best), sum(x[1] for x in best), sum(x[2] for x in best)))
    assert {tuple(r) for r in jobs.stacked_loans(spark, folder).collect()} == expected


def test_time_to_first_default(spark, data):
    folder, stages, _, days = data
    ends = defaultdict(list)
    for r in stages["first_payment_default"]:
        own = [(day, dpd) for day, dpd in days.get((r.loan_id, r.borrower_id), []) if day >= r.first_due]
        if own:
            bad = [day for day, dpd in own if dpd >= 90]
            ends[r["product"]].append((((bad or [own[-1][0]])[0] - r.first_due).days, bool(bad)))
    expected = {}
    for product, own in ends.items():
        share = 1.0
        for day in sorted({day for day, bad in own if bad}):
            risk, bad = sum(d >= day for d, _ in own), sum(d == day and b for d, b in own)
            share *= 1 - bad / risk
            expected[product, day] = (risk, bad, pytest.approx(share))
    assert {tuple(r[:2]): tuple(r[2:]) for r in jobs.time_to_first_default(spark, folder).collect()} == expected


def test_branch_alerts(spark, data):
    folder, stages, origins, _ = data
    all_, branches = defaultdict(lambda: [0, 0]), defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in stages["first_payment_default"]:
        if r.loan_id in origins and (branch := origins[r.loan_id].branch) is not None:
            for own in (all_[r.report_year, r.report_month], branches[branch][r.report_year, r.report_month]):
                own[0] += 1
                own[1] += bool(r.fpd)
    expected = {}
    for branch, months in branches.items():
        excess, since = 0, None
        for month, (n, bad) in sorted(months.items()):
            mean = n * all_[month][1] / all_[month][0]
            excess = max(0, round(excess + bad - 1.5 * mean, 6))
            since = (since or date(*month, 1)) if excess else None
            expected[branch, *month] = (n, bad, pytest.approx(mean), pytest.approx(excess, abs=1e-5), excess >= 4, since)
    assert {tuple(r[:3]): tuple(r[3:]) for r in jobs.branch_default_alerts(spark, folder).collect()} == expected


def test_bucket_forecast(spark, data):
    folder, stages, _, _ = data
    moves = Counter()
    for r in jobs.dpd_bucket_roll_rates(spark, folder).collect():
        moves[r.from_bucket, r.to_bucket] += r.loans
    last = max(r.close_date for r in stages["portfolio"] if r.borrower_id is not None and r.dpd is not None)
    start = len({(r.loan_id, r.borrower_id) for r in stages["portfolio"] if r.close_date == last and None not in (r.borrower_id, r.dpd)})
    got = {tuple(r[:2]): r[2] for r in jobs.bucket_forecast(spark, folder).collect()}
    assert got.keys() == {(month, bucket) for month in range(1, 13) for bucket in BUCKETS}
    for month in range(1, 13):
        assert sum(got[month, bucket] for bucket in BUCKETS) == pytest.approx(start)
    for to in BUCKETS:  # one step of the chain
        stay = [(got[5, b], moves[b, to] / total if (total := sum(moves[b, c] for c in BUCKETS)) else b == to) for b in BUCKETS]
        assert got[6, to] == pytest.approx(sum(n * chance for n, chance in stay))


def test_borrower_retention(spark, data):
    folder, stages, _, _ = data
    present = defaultdict(set)
    for r in stages["portfolio"]:
        if r.borrower_id is not None:
            present[r.close_date].add(r.borrower_id)
    got = {tuple(r[:2]): r[2] for r in jobs.borrower_retention(spark, folder).collect()}
    assert got.keys() == {(a, b) for a in present for b in present if a < b}
    assert all(abs(n - len(present[a] & present[b])) <= 0.05 * len(present[a] | present[b]) for (a, b), n in got.items())


def test_monthly_close_lists_what_changed(spark, sf0001):
    def flags(report):
        return {(r.loan_id, r.borrower_id): tuple(r[flag] for flag in FLAGS) for r in report.collect()}

    result, changes = batch.monthly_close(spark, sf0001, date(2024, 12, 1))
    old, new = flags(batch.replay_batch(spark, sf0001, date(2024, 12, 1)).report), flags(result.report)
    expected = {}
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            change = "new" if key not in old else "gone" if key not in new else "changed"
            expected[key] = (change, *(v for pair in zip(old.get(key, (None,) * 4), new.get(key, (None,) * 4), strict=True) for v in pair))
    assert expected and {tuple(r[:2]): tuple(r[2:]) for r in changes.collect()} == expected
    assert {tuple(r[:2]): tuple(r[2:]) for r in jobs.monthly_close_run(spark, sf0001).collect()} == expected


def scores(spark, inputs, folder):
    run = EarlyDefaultRun(inputs)
    days = arrears.observed_days(inputs.history, run.cfg)
    facts = scoring.loan_facts(run.stage("first_payment_default"), run.stage("portfolio"), read_table(spark, folder, "loan_originations"), days, jobs.NEW_LOANS_FROM)
    rows = scoring.new_loan_default_scores(facts, jobs.LEARN_DUE_BEFORE, jobs.NEW_LOANS_FROM).collect()
    return {(r.loan_id, r.borrower_id): r.score for r in rows}


def test_scores_know_nothing_of_later_days(spark, data):
    folder, stages, _, _ = data
    inputs = read_inputs(spark, folder)
    got = scores(spark, inputs, folder)
    assert got.keys() == {(r.loan_id, r.borrower_id) for r in stages["first_payment_default"] if r.opened_on >= jobs.NEW_LOANS_FROM}
    assert all(0 <= score <= 1 for score in got.values())
    later = F.when(F.col("observed_on") >= F.lit(jobs.NEW_LOANS_FROM), 77).otherwise(F.col("dpd"))
    changed = scores(spark, inputs.with_history(inputs.history.withColumn("dpd", later)), folder)
    assert changed == pytest.approx(got)


def test_scores_rank_defaults_first(spark, sf0001):
    rows = jobs.new_loan_default_scores(spark, sf0001.replace("sf0.001", "sf0.1")).collect()
    bad, good = ([r.score for r in rows if r.fpd is flag] for flag in (True, False))
    assert len(rows) >= 300
    assert sum((b > g) + (b == g) / 2 for b in bad for g in good) >= 0.6 * len(bad) * len(good)
