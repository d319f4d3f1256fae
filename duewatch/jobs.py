"""Runnable jobs: one function per published query, each taking a Spark
session and the folder that holds the input tables.

Stage jobs write their stage table (and everything upstream of it) under the
session's shared checkpoint folder, replacing an earlier run's table, and
return the table read back. Report and check jobs build their plan from the
same stages without writing them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import RunConfig
from duewatch.operators import analytics, arrears, backtest, fraud_review, graph, lookups, outlook, quality, report, scoring
from duewatch.plans import batch
from duewatch.plans.pipeline import EarlyDefaultRun
from duewatch.plans.store import store_for, written
from duewatch.sources import read_inputs, read_table
from duewatch.streaming import incremental
from duewatch.streaming import queries as streaming

DEFAULT = RunConfig()
REPLAY_AS_OF = dt.date(2024, 7, 1)
REFRESH_MONTH = (2024, 6)
BACKTEST_DATES = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)]
LAST_CLOSE_AS_OF = dt.date(2024, 12, 1)
# New loans are those opened from the first day on; the first payment windows of
# loans due before the second had ended by then.
NEW_LOANS_FROM, LEARN_DUE_BEFORE = dt.date(2024, 7, 1), dt.date(2024, 6, 1)
MERGE_CLOSE_DATES = (dt.date(2024, 12, 1), dt.date(2024, 12, 31))


def _lazy(spark: SparkSession, folder: str, cfg: RunConfig = DEFAULT) -> EarlyDefaultRun:
    return EarlyDefaultRun(read_inputs(spark, folder), cfg)


def _staged(spark: SparkSession, folder: str, cfg: RunConfig = DEFAULT) -> EarlyDefaultRun:
    return EarlyDefaultRun(read_inputs(spark, folder), cfg, store_for(spark, folder, "run"))


def _published(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    """Writes ``stage`` and everything upstream of it; returns the table."""
    return _staged(spark, folder).stage(stage)


# -- lookups and snapshots ---------------------------------------------------
def closing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Closing process dates the run uses."""
    return _lazy(spark, folder).stage("closing_dates")


def calendar_double_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Closing dates listed more than once in the calendar."""
    return lookups.calendar_double_flags(_lazy(spark, folder).stage("closing_dates"))


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Product family of every raw instalment product name."""
    return _lazy(spark, folder).stage("product_families")


def unmapped_products(spark: SparkSession, folder: str) -> DataFrame:
    """Raw instalment product names without a family, with their volume."""
    run = _lazy(spark, folder)
    return lookups.unmapped_products(run.inputs.instalment_loans, run.stage("product_lookup"))


def finance_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Finance-loan snapshots on closing dates in the portfolio shape."""
    return _lazy(spark, folder).stage("finance_snapshots")


def card_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Credit-card snapshots on closing dates in the portfolio shape."""
    return _lazy(spark, folder).stage("card_snapshots")


def instalment_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Instalment-loan snapshots on closing dates, with product families."""
    return _lazy(spark, folder).stage("instalment_snapshots")


def unified_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """All three snapshot sources stacked."""
    return _lazy(spark, folder).stage("unified_snapshots")


def card_first_due_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest next due date per loan and borrower in the history."""
    return _lazy(spark, folder).stage("card_first_due_inference")


def portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """The portfolio stage table (written)."""
    return _published(spark, folder, "portfolio")


# -- first and second payment default ----------------------------------------
def first_due_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots in the first-due month with the provisional default flag."""
    return _lazy(spark, folder).stage("first_due_snapshots")


def first_payment_window(spark: SparkSession, folder: str) -> DataFrame:
    """Late days in the 31 days from the first due date."""
    return _lazy(spark, folder).stage("first_payment_window")


def first_payment_default(spark: SparkSession, folder: str) -> DataFrame:
    """The first payment default stage table (written)."""
    return _published(spark, folder, "first_payment_default")


def second_default_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots tested for second payment default."""
    return _lazy(spark, folder).stage("second_default_candidates")


def second_payment_window(spark: SparkSession, folder: str) -> DataFrame:
    """Late days in the 31 days from the second due date."""
    return _lazy(spark, folder).stage("second_payment_window")


def second_payment_default(spark: SparkSession, folder: str) -> DataFrame:
    """The second payment default stage table (written)."""
    return _published(spark, folder, "second_payment_default")


def combined_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """First-default rows with the second-default flag (written)."""
    return _published(spark, folder, "combined_defaults")


def spd_excluding_first_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Second payment default of loans that did not default on the first payment."""
    return _lazy(spark, folder, DEFAULT.with_(exclude_first_defaults=True)).stage("second_payment_default")


def instalment_first_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Instalment loans that defaulted on their first payment."""
    run = _lazy(spark, folder)
    inst = run.stage("instalment_snapshots").withColumn("first_due", F.col("scheduled_first_due"))
    scoped = EarlyDefaultRun(run.inputs, run.cfg).provide("portfolio", inst)
    return scoped.stage("first_payment_default").filter(F.col("fpd"))


# -- never pay -----------------------------------------------------------------
def latest_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Last history observation per loan, borrower and normalised product."""
    return _lazy(spark, folder).stage("latest_observation")


def latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """The latest status stage table (written)."""
    return _published(spark, folder, "latest_status")


def payment_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """The payment evidence stage table (written)."""
    return _published(spark, folder, "payment_evidence")


def never_pay_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Never-pay verdict of each distinct latest status row."""
    return _lazy(spark, folder).stage("never_pay_flags")


def risk_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Risk class of each never-pay verdict row."""
    return _lazy(spark, folder).stage("risk_classes")


def never_pay_report(spark: SparkSession, folder: str) -> DataFrame:
    """The never-pay stage table (written)."""
    return _published(spark, folder, "never_pay_report")


def payment_evidence_any_day(spark: SparkSession, folder: str) -> DataFrame:
    """Never-pay report when any current day after the first due date proves payment."""
    run = _lazy(spark, folder, DEFAULT.with_(evidence_mode="any_day"))
    return run.stage("never_pay_report").select("loan_id", "borrower_id", "paid_in_window", "never_pay", "risk_class")


def never_pay_require_due(spark: SparkSession, folder: str) -> DataFrame:
    """Never-pay report that refuses the flag before the first due date."""
    run = _lazy(spark, folder, DEFAULT.with_(require_due=True))
    return run.stage("never_pay_report").select("loan_id", "borrower_id", "days_since_first_due", "never_pay", "risk_class")


def never_pay_tolerance_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Never-pay loans for each tolerance from 0 to 30 days."""
    return analytics.never_pay_tolerance_sweep(_lazy(spark, folder).stage("never_pay_report"), spark, 30)


# -- report ----------------------------------------------------------------------
def early_default_report(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated report table (written)."""
    return _published(spark, folder, "early_default_report")


def early_default_run(spark: SparkSession, folder: str) -> DataFrame:
    """Whole batch run; returns the published report."""
    return batch.run_batch(spark, folder).report


def early_default_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Starts the batch run again, reusing finished stage tables."""
    return batch.resume_batch(spark, folder).report


def report_duplicate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Loan ids with more than one report row."""
    return report.duplicate_keys(_lazy(spark, folder).stage("early_default_report"), ("loan_id",))


def duplicate_check_by_loan_borrower(spark: SparkSession, folder: str) -> DataFrame:
    """Loan and borrower pairs with more than one report row."""
    return report.duplicate_keys(
        _lazy(spark, folder).stage("early_default_report"), ("loan_id", "borrower_id")
    )


def report_as_of_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The batch run replayed for 2024-07-01 with the history cut there."""
    return batch.replay_batch(spark, folder, REPLAY_AS_OF).report


def report_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshes report month 2024-06 of the published report."""
    return batch.refresh_report_month(_staged(spark, folder), *REFRESH_MONTH)


# -- analytics ---------------------------------------------------------------------
def fpd_rate_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """First payment default rate per first-due month and product."""
    return analytics.fpd_rate_by_vintage(_lazy(spark, folder).stage("first_payment_default"))


def spd_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Second payment default rate per second-due month and product."""
    return analytics.spd_rate_by_month(_lazy(spark, folder).stage("second_payment_default"))


def never_pay_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Never-pay rate and exposure per first-due month and product."""
    return analytics.never_pay_rate_by_product(_lazy(spark, folder).stage("never_pay_report"))


def risk_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Loans and exposure per report month, product and risk class."""
    return analytics.risk_class_summary(_lazy(spark, folder).stage("early_default_report"))


def default_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of first payment default, second payment default and never pay."""
    return analytics.default_overlap(_lazy(spark, folder).stage("early_default_report"))


def repeat_default_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers with two or more first payment defaults."""
    return analytics.repeat_default_borrowers(_lazy(spark, folder).stage("first_payment_default"))


def portfolio_delinquency_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Delinquent loans and balances per close date and product."""
    return analytics.portfolio_delinquency_by_month(_lazy(spark, folder).stage("portfolio"))


def top_never_pay_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred never-pay loans with the largest balance."""
    return analytics.top_never_pay_exposure(_lazy(spark, folder).stage("never_pay_report"), 100)


def first_late_day_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Days from the first due date to the first late day."""
    return analytics.first_late_day_distribution(_lazy(spark, folder).stage("first_payment_window"))


def status_class_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows by latest credit status and risk class."""
    return analytics.status_class_crosstab(_lazy(spark, folder).stage("early_default_report"))


def ever_late_by_months_on_book(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each vintage ever 30+ days late, by months on book."""
    run = _lazy(spark, folder)
    horizon = run.inputs.history.agg(F.max("observed_on")).first()[0]
    return analytics.ever_late_by_months_on_book(run.stage("portfolio"), run.inputs.history, run.cfg, horizon)


def dpd_bucket_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Loans moving between DPD buckets at consecutive closing dates."""
    run = _lazy(spark, folder)
    return analytics.dpd_bucket_roll_rates(run.stage("portfolio"), run.stage("closing_dates"))


def approx_borrowers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct borrowers per close date and product."""
    return analytics.approx_borrowers_by_month(_lazy(spark, folder).stage("portfolio"))


def dpd_percentiles_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate DPD percentiles of late history rows per product."""
    return analytics.dpd_percentiles_by_product(read_table(spark, folder, "delinquency_history"))


def linked_borrower_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of borrowers linked through shared loans."""
    return graph.linked_borrower_groups(_lazy(spark, folder).stage("portfolio"))


# -- data quality --------------------------------------------------------------------
def input_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Null and unusable values per checked input column (published as a table)."""
    run = _lazy(spark, folder)
    counts = quality.input_validation(
        run.inputs.finance_loans, run.inputs.cards, run.inputs.instalment_loans,
        run.inputs.history, run.stage("lookup_broadcast"),
        run.cfg,
    )
    store = store_for(spark, folder, "checks")
    return store.write("input_validation", counts, run.fingerprint)


def snapshot_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows the portfolio cannot use, with a reason (written as a table)."""
    run = _lazy(spark, folder)
    rows = quality.snapshot_quarantine(
        run.inputs.finance_loans, run.inputs.cards, run.inputs.instalment_loans,
        run.stage("closes_broadcast"),
        lookups.bounded_broadcast(run.stage("product_families"), run.cfg.broadcast_max_rows),
        run.stage("card_first_due_inference"), run.cfg,
    )
    store = store_for(spark, folder, "checks")
    return store.write("snapshot_quarantine", rows, run.fingerprint)


def clean_borrower_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Integer borrower id of each raw borrower id, per source rule."""
    run = _lazy(spark, folder)
    i = run.inputs
    return quality.clean_borrower_ids(i.finance_loans, i.cards, i.instalment_loans, i.history, run.cfg)


def invalid_first_due_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Finance loans whose first due date is not a real day."""
    return quality.invalid_first_due_dates(read_table(spark, folder, "finance_loans"))


def cards_without_inferred_due(spark: SparkSession, folder: str) -> DataFrame:
    """Card loans without a first due date inferred from history."""
    run = _lazy(spark, folder)
    return quality.cards_without_inferred_due(run.stage("portfolio"), run.cfg)


def card_due_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Card loans whose history first due date differs from the schedule."""
    run = _lazy(spark, folder)
    return quality.card_due_date_mismatch(run.stage("portfolio"), run.cfg)


def history_duplicate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """History days recorded more than once per loan and borrower."""
    return quality.history_duplicate_observations(read_table(spark, folder, "delinquency_history"))


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Loans whose daily history misses days inside its span."""
    return quality.history_gaps(read_table(spark, folder, "delinquency_history"), DEFAULT)


def latest_status_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Loans whose latest history status is not unique."""
    return quality.latest_status_ties(_lazy(spark, folder).stage("latest_observation"))


def snapshots_without_history(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio loans with no usable latest history."""
    run = _lazy(spark, folder)
    return quality.snapshots_without_history(run.stage("portfolio"), run.stage("latest_observation"))


def borrower_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """History rows whose borrower differs from the current borrower."""
    return quality.borrower_transfers(read_table(spark, folder, "delinquency_history"), DEFAULT)


def co_borrowed_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loans carried under more than one borrower."""
    return quality.co_borrowed_loans(_lazy(spark, folder).stage("portfolio"))


# -- streaming -------------------------------------------------------------------------
def stream_latest_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Latest observation maintained while the history streams in."""
    view = streaming.latest_observation_view(spark, DEFAULT, folder)
    return incremental.run_to_end(incremental.history_stream(spark, folder), view)


def stream_first_payment_window(spark: SparkSession, folder: str) -> DataFrame:
    """First payment window maintained while the history streams in."""
    view = streaming.stage_view(spark, folder, "first_payment_window", DEFAULT, folder)
    return incremental.run_to_end(incremental.history_stream(spark, folder), view)


def stream_daily_late_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Daily late loans per product maintained while the history streams in."""
    view = streaming.daily_late_loans_view(spark, folder)
    return incremental.run_to_end(incremental.history_stream(spark, folder), view)


def stream_history_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The history stream without exact repeated rows (written as a table)."""
    view = streaming.history_dedup_view(spark, folder)
    return incremental.run_to_end(incremental.history_stream(spark, folder), view)


def stream_early_default_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated report maintained while the history streams in."""
    view = streaming.stage_view(spark, folder, "early_default_report", DEFAULT, folder)
    return incremental.run_to_end(incremental.history_stream(spark, folder), view)


def ring_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Early default exposure of each group of borrowers linked by shared loans."""
    run = _lazy(spark, folder)
    groups = graph.linked_borrower_groups(run.stage("portfolio"))
    return graph.ring_exposure(groups, run.stage("early_default_report"))


# -- fraud review --------------------------------------------------------------------------
def cure_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of first payment defaults that are current again at later closing dates."""
    run = _lazy(spark, folder)
    return fraud_review.cure_rate_by_month(run.stage("first_payment_default"), run.stage("portfolio"), run.stage("closing_dates"))


def borrower_default_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers who default on first payments in several source systems in one month."""
    run = _lazy(spark, folder)
    snapshots = [run.stage(f"{source}_snapshots") for source in ("finance", "card", "instalment")]
    return fraud_review.borrower_default_spread(run.stage("first_payment_default"), *snapshots)


def loans_granted_after_default(spark: SparkSession, folder: str) -> DataFrame:
    """Loans granted to borrowers already known to have defaulted on a first payment."""
    run = _lazy(spark, folder)
    return fraud_review.loans_granted_after_default(run.stage("first_payment_default"), run.cfg.window_days + 1)


def never_pay_by_opening_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Never-pay rate and exposure per origination channel and branch."""
    originations = read_table(spark, folder, "loan_originations")
    return fraud_review.never_pay_by_opening_channel(_lazy(spark, folder).stage("never_pay_report"), originations)


def possible_fraud_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers with any early default signal, as the work list for fraud review."""
    run = _lazy(spark, folder)
    last_close = run.stage("unified_snapshots").agg(F.max("close_date")).first()[0]
    return fraud_review.possible_fraud_borrowers(run.stage("early_default_report"), run.stage("portfolio"), last_close)


# -- monthly close, arrears and outlook ------------------------------------------------------
def monthly_close_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes all tables and returns the loans whose flags changed since last month."""
    return batch.monthly_close(spark, folder, LAST_CLOSE_AS_OF)[1]


def new_loan_default_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each new loan misses its first payment."""
    run = _lazy(spark, folder)
    days = arrears.observed_days(run.inputs.history, run.cfg)
    originations = read_table(spark, folder, "loan_originations")
    facts = scoring.loan_facts(run.stage("first_payment_default"), run.stage("portfolio"), originations, days, NEW_LOANS_FROM)
    return scoring.new_loan_default_scores(written(facts), LEARN_DUE_BEFORE, NEW_LOANS_FROM)


def arrears_on_application(spark: SparkSession, folder: str) -> DataFrame:
    """How late each applicant's other loans were when they applied for a new one."""
    run = _lazy(spark, folder)
    applications = arrears.applications(run.stage("portfolio"), read_table(spark, folder, "loan_originations"))
    return arrears.arrears_before(applications, arrears.observed_days(run.inputs.history, run.cfg))


def stacked_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers who opened several loans within 30 days."""
    run = _lazy(spark, folder)
    return outlook.stacked_loans(run.stage("portfolio"), run.stage("first_payment_default"))


def arrears_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every spell of lateness of each loan."""
    return arrears.arrears_episodes(arrears.observed_days(read_table(spark, folder, "delinquency_history"), DEFAULT))


def time_to_first_default(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loans not yet 90 days late, by days since the first due date."""
    run = _lazy(spark, folder)
    return arrears.time_to_first_default(run.stage("first_payment_default"), arrears.observed_days(run.inputs.history, run.cfg))


def branch_default_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Branches whose first payment defaults run too high, and since when."""
    return outlook.branch_default_alerts(_lazy(spark, folder).stage("first_payment_default"), read_table(spark, folder, "loan_originations"))


def bucket_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected loans in each days-past-due bucket over the next twelve months."""
    return outlook.bucket_forecast(_lazy(spark, folder).stage("portfolio"), dpd_bucket_roll_rates(spark, folder))


def borrower_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers that any two closing dates share, from one stored summary per date."""
    run = _lazy(spark, folder)
    store = store_for(spark, folder, "summaries")
    return outlook.borrower_retention(store.write("borrowers_by_close", outlook.borrower_summaries(run.stage("portfolio")), run.fingerprint))


def early_signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well the signals reported on past run dates foretold that a loan fell 90 days late."""
    inputs = read_inputs(spark, folder)
    signals = None
    for day in BACKTEST_DATES:
        report = EarlyDefaultRun(inputs, DEFAULT.replay(day)).stage("early_default_report")
        # Each replay is a large plan; written, it runs on its own.
        found = written(backtest.reported_signals(report, day))
        signals = found if signals is None else signals.unionByName(found)
    return backtest.early_signal_backtest(signals, backtest.outcomes(inputs.history, BACKTEST_DATES, DEFAULT), BACKTEST_DATES)


def snapshot_history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Loans whose snapshots and history disagree on a closing date."""
    run = _lazy(spark, folder)
    return quality.snapshot_history_reconciliation(run.stage("portfolio"), run.inputs.history, run.stage("closes_broadcast"), run.cfg)
