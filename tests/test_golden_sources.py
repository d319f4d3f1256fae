"""Hand-derived cases of cards, finance loans, double dates and co-borrowers.

All rows are made up for the test. Loans were opened on 2024-01-10, are first
due on 2024-02-10 and always current, with daily history to 2024-06-30.
"""

import datetime as dt
import tempfile

import pytest

from duewatch import EarlyDefaultRun, RunConfig, read_inputs
from duewatch.sources import INPUT_SCHEMAS

D = dt.date
OPENED, FIRST = D(2024, 1, 10), D(2024, 2, 10)
MONTH_ENDS = [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31), D(2024, 4, 30)]


def run_of(spark, finance=(), cards=(), instalment=(), next_due=None, closes=()):
    """A run over loans given as (loan, borrower, first due, ...)."""
    folder = tempfile.mkdtemp(prefix="golden-", dir="/tmp")
    next_due = next_due or {}
    tables = {
        "process_calendar": [(d, "NPP") for d in MONTH_ENDS] + list(closes),
        "product_map": [("PERSONAL", "PERSONAL")],
        "finance_loans": [(c, b, n, 900.0, 0, OPENED, due, 1000.0) for n, b, due in finance for c in MONTH_ENDS],
        "card_accounts": [(c, b, str(n), 900.0, 0, OPENED, due, 1000.0) for n, b, due in cards for c in MONTH_ENDS],
        "instalment_loans": [(c, b, str(n), 900.0, 0, o, due, "PERSONAL", 1000.0) for n, b, due, o in instalment for c in MONTH_ENDS],
        "delinquency_history": [
            (OPENED + dt.timedelta(i), n, b, b, product, 0, next_due.get(n, FIRST), OPENED, "CURRENT", 900.0, 0.0)
            for loans, product in ((finance, "CONSUMER FINANCE"), (cards, "CREDIT CARD"), (instalment, "PERSONAL"))
            for n, b, *_ in loans for i in range(172)
        ],
    }
    for name, rows in tables.items():
        schema = INPUT_SCHEMAS[name]
        df = spark.createDataFrame(rows, schema.simpleString().replace("decimal(18,2)", "double"))
        df.select(*(df[f.name].cast(f.dataType) for f in schema.fields)).write.parquet(f"{folder}/{name}.parquet")
    return EarlyDefaultRun(read_inputs(spark, folder), RunConfig(as_of=D(2024, 7, 1)))


@pytest.fixture(scope="module")
def mixed(spark):
    return run_of(
        spark,
        finance=[(1, "11", 20240210), (2, "12", 20240230), (3, "1á3", 20240210)],
        cards=[(21, "21", FIRST), (22, "22", FIRST), (23, "2á3", FIRST)],
        instalment=[(31, "31", FIRST, OPENED), (32, "32", FIRST, D(2022, 12, 31)), (33, "33", FIRST, OPENED), (33, "34", FIRST, OPENED), (35, "3á5", FIRST, OPENED)],
        next_due={21: D(2024, 3, 5), 22: None},
    )


def test_sources_in_the_report(mixed):
    rows = {(r.loan_id, r.borrower_id): r for r in mixed.stage("early_default_report").collect()}
    # Loan 2 has no real first due date, card 22 none in its history, and loan 32
    # was opened before the cohort.
    assert {key for key in rows if key[1] is not None} == {(1, 11), (21, 21), (23, 23), (31, 31), (33, 33), (33, 34), (35, 35)}
    card = rows[21, 21]
    assert (card.first_due, card.second_due, card.close_date) == (D(2024, 3, 5), D(2024, 3, 11), D(2024, 3, 31))
    assert all(r.risk_class == "stable" for key, r in rows.items() if key in {(1, 11), (31, 31), (33, 33), (33, 34)})


def test_junk_in_borrower_ids(mixed):
    borrowers = {r.loan_id: r.borrower_id for r in mixed.stage("portfolio").collect()}
    assert (borrowers[3], borrowers[23], borrowers[35]) == (None, 23, 35)
    assert 32 not in borrowers


def test_a_shared_loan_is_reported_for_each_borrower(mixed):
    assert [tuple(r) for r in mixed.stage("report_duplicate_check").collect()] == [(33, 2)]


def test_a_date_under_both_flags_counts_twice(spark):
    run = run_of(spark, instalment=[(1, "1", FIRST, OPENED)], closes=[(D(2024, 2, 29), "BPP"), (D(2024, 2, 29), "DAY")])
    counts = [run.stage(name).count() for name in ("first_due_snapshots", "first_payment_default", "second_payment_default", "combined_defaults", "early_default_report")]
    assert counts == [4, 1, 2, 2, 1]
