"""How well the early default signals of past run dates foretold serious arrears."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.config import RunConfig
from duewatch.operators.defaults import history_borrower

SIGNALS = ("fpd", "spd", "never_pay")
# A loan goes bad when it is this many days past due within this many days of the run date.
BAD_DPD, OUTCOME_DAYS = 90, 180
KEY = ["run_date", "loan_id", "borrower_id"]


def reported_signals(report: DataFrame, run_date: dt.date) -> DataFrame:
    """The loans of one run date's report, each once, with the signals that any of its rows has."""
    loans = report.filter("loan_id is not null and borrower_id is not null").groupBy("loan_id", "borrower_id")
    flags = loans.agg(*(F.coalesce(F.bool_or(signal), F.lit(False)).alias(signal) for signal in SIGNALS))
    return flags.select(F.lit(run_date).alias("run_date"), "*")


def outcomes(history: DataFrame, run_dates: list[dt.date], cfg: RunConfig) -> DataFrame:
    """Which loans went bad after each run date, from one pass over the history.

    Loans that were bad before a run date, or that nobody observed after it, have no
    row for it."""
    day, late = F.col("observed_on"), F.col("dpd") >= BAD_DPD
    per_date = []
    for run_date in run_dates:
        after = day.between(F.lit(run_date), F.lit(run_date + dt.timedelta(days=OUTCOME_DAYS - 1)))
        facts = {"before": (day < F.lit(run_date)) & late, "observed": after, "went_bad": after & late}
        values = (F.coalesce(F.bool_or(fact), F.lit(False)).alias(name) for name, fact in facts.items())
        per_date.append(F.struct(F.lit(run_date).alias("run_date"), *values))
    rows = history_borrower(history.filter("dpd is not null"), cfg).filter("hb is not null")
    loans = rows.groupBy("loan_id", F.col("hb").alias("borrower_id")).agg(F.array(*per_date).alias("dates"))
    return loans.select("loan_id", "borrower_id", F.inline("dates")).filter("observed and not before").select(*KEY, "went_bad")


def early_signal_backtest(signals: DataFrame, outcomes: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Per run date and signal, how many of the loans with it went bad (hit_rate), and
    which share of all bad loans these are (found_rate). Signal ``all`` is every loan.
    A rate without loans to divide by is NULL."""
    names = F.array(F.lit("all"), *(F.when(F.col(signal), F.lit(signal)) for signal in SIGNALS))
    counts = signals.join(outcomes, KEY).select("run_date", "went_bad", F.explode(names).alias("signal")).groupBy("run_date", "signal").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if("went_bad").alias("bad_loans")
    )
    wanted = [(run_date, signal) for run_date in run_dates for signal in ("all", *SIGNALS)]
    grid = signals.sparkSession.createDataFrame(wanted, "run_date date, signal string")
    table = grid.join(counts, ["run_date", "signal"], "left").fillna(0, ["loans", "bad_loans"])
    all_bad = F.max(F.when(F.col("signal") == "all", F.col("bad_loans"))).over(Window.partitionBy("run_date"))
    return table.select(
        "*", F.try_divide("bad_loans", "loans").alias("hit_rate"), F.try_divide(F.col("bad_loans"), all_bad).alias("found_rate")
    )
