"""Hand-derived loans covering every risk class and the window edges.

All rows are made up for the test. Unless a case says otherwise a loan is a
PERSONAL instalment loan opened 2024-01-10, first due 2024-02-10 (second due
2024-03-11), with daily history to 2024-06-30 and a snapshot at each month
end. "Late since X" means dpd = max(0, day - X).
"""

import datetime as dt
import tempfile

import pytest

from duewatch import EarlyDefaultRun, RunConfig, read_inputs
from duewatch.sources import INPUT_SCHEMAS

D = dt.date
OPENED, FIRST, END = D(2024, 1, 10), D(2024, 2, 10), D(2024, 6, 30)
MONTH_ENDS = [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31), D(2024, 4, 30), D(2024, 5, 31), D(2024, 6, 30)]


def since(x):
    return lambda day: max(0, (day - x).days)


def days(a, b):
    out, d = [], a
    while d <= b:
        out.append(d)
        d += dt.timedelta(days=1)
    return out


# case: (dpd rule, product, first due, history end, last snapshot, snapshot dpd override)
CASES = {
    "G1": dict(rule=lambda d: 0),
    "G2": dict(rule=since(FIRST)),
    "G3": dict(rule=lambda d: (d - FIRST).days if D(2024, 2, 11) <= d <= D(2024, 2, 15) else 0),
    "G4": dict(rule=since(D(2024, 3, 11))),
    "G5": dict(rule=since(D(2024, 2, 25))),
    "G6": dict(rule=since(D(2024, 2, 26))),
    "G7": dict(rule=lambda d: 1 if d == D(2024, 3, 11) else 0),
    "G8": dict(rule=since(FIRST), product="UNKNOWN LOAN"),
    "G9": dict(rule=lambda d: 0, first_due=D(2024, 6, 20), history_end=D(2024, 6, 15)),
    "G10": dict(rule=lambda d: since(FIRST)(d) if d <= D(2024, 4, 30) else 0, last_snapshot=D(2024, 4, 30)),
    "G11": dict(rule=lambda d: since(FIRST)(d) if d <= D(2024, 4, 30) else since(D(2024, 6, 20))(d),
                last_snapshot=D(2024, 4, 30)),
    "G12": dict(rule=since(D(2024, 6, 20)), last_snapshot=D(2024, 4, 30)),
    "G13": dict(rule=lambda d: 0, null_dpd_on=D(2024, 6, 30)),
}

# (fpd, fpd_dpd, spd, never_pay, latest_dpd, risk_class)
EXPECTED = {
    "G1": (False, 0, False, False, 0, "stable"),
    "G2": (True, 19, True, True, 141, "never_paid"),
    "G3": (True, 1, False, False, 0, "stable"),
    "G4": (False, 0, True, False, 111, "at_risk"),
    "G5": (True, 4, True, True, 126, "never_paid"),
    "G6": (True, 3, True, False, 125, "at_risk"),
    "G7": (True, 1, True, False, 0, "stable"),
    "G8": (True, 19, None, None, 19, None),
    "G9": (False, 0, False, True, 0, "never_paid_recovered"),
    "G10": (True, 19, True, False, 0, "recovered"),
    "G11": (True, 19, True, False, 10, "paid_after_default"),
    "G12": (False, 0, False, False, 10, "at_risk_unflagged"),
    "G13": (False, 0, False, False, 0, "review"),
}


@pytest.fixture(scope="module")
def golden_folder(spark):
    folder = tempfile.mkdtemp(prefix="golden-", dir="/tmp")
    loans, history = [], []
    for i, (name, case) in enumerate(sorted(CASES.items())):
        loan, borrower = 7000 + i, str(9000 + i)
        first = case.get("first_due", FIRST)
        product = case.get("product", "PERSONAL")
        for close in MONTH_ENDS:
            if close > case.get("last_snapshot", END):
                continue
            dpd = None if close == case.get("null_dpd_on") else case["rule"](close)
            loans.append((close, borrower, str(loan), 1000.0, dpd, OPENED, first, product, 1200.0))
        for day in days(OPENED, case.get("history_end", END)):
            dpd = case["rule"](day) if day >= first or name == "G9" else 0
            history.append((day, loan, borrower, borrower, product, dpd, first, OPENED,
                            "PAST DUE" if dpd else "CURRENT", 1000.0, 0.0))

    def write(name, rows):
        df = spark.createDataFrame(rows, INPUT_SCHEMAS[name].simpleString().replace("decimal(18,2)", "double"))
        for f in INPUT_SCHEMAS[name].fields:
            df = df.withColumn(f.name, df[f.name].cast(f.dataType))
        df.write.parquet(f"{folder}/{name}.parquet")

    write("process_calendar", [(d, "NPP") for d in MONTH_ENDS])
    write("product_map", [("PERSONAL", "PERSONAL"), ("PERSONAL APP", "PERSONAL")])
    write("finance_loans", [])
    write("card_accounts", [])
    write("instalment_loans", loans)
    write("delinquency_history", history)
    return folder


def test_golden_cases(spark, golden_folder):
    run = EarlyDefaultRun(read_inputs(spark, golden_folder), RunConfig(as_of=D(2024, 7, 1)))
    report = {r.loan_id: r for r in run.stage("early_default_report").collect()}
    for i, name in enumerate(sorted(CASES)):
        r = report[7000 + i]
        got = (r.fpd, r.fpd_dpd, r.spd, r.never_pay, r.latest_dpd, r.risk_class)
        assert got == EXPECTED[name], name
    assert len(report) == len(CASES)


def test_golden_tolerance_edges(spark, golden_folder):
    # G5 sits exactly on the 15-day tolerance, G6 one day past it.
    for tol, g5, g6 in ((14, False, False), (15, True, False), (16, True, True)):
        run = EarlyDefaultRun(read_inputs(spark, golden_folder), RunConfig(as_of=D(2024, 7, 1), tolerance_days=tol))
        flags = {r.loan_id: r.never_pay for r in run.stage("never_pay_report").collect()}
        names = sorted(CASES)
        assert flags[7000 + names.index("G5")] is g5
        assert flags[7000 + names.index("G6")] is g6
