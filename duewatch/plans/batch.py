"""Batch runs over stage tables: full run, resume after a stop, replay of a
past run date, refresh of one report month, merge of new close dates and of late history."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import RunConfig
from duewatch.operators import lookups, quality, report
from duewatch.plans.pipeline import PARTITIONS, EarlyDefaultRun
from duewatch.plans.store import StageStore, store_for, written
from duewatch.sources import read_inputs


@dataclass
class BatchResult:
    """What a run returns: the consolidated report, its duplicate check and the
    counts of unusable input values."""

    report: DataFrame
    duplicate_check: DataFrame
    input_checks: DataFrame
    run: EarlyDefaultRun


def run_batch(
    spark: SparkSession,
    folder: str,
    cfg: RunConfig | None = None,
    store: StageStore | None = None,
    namespace: str = "run",
    resume: bool = False,
) -> BatchResult:
    """Checks the inputs, then builds the thirteen stage tables in dependency
    order, each replacing the table of an earlier run. Returns the report and
    the loan ids that appear in it more than once."""
    store = store or store_for(spark, folder, namespace)
    run = EarlyDefaultRun(read_inputs(spark, folder), cfg or RunConfig(), store, resume)
    checks = store.write("input_validation", validate_inputs(run), run.fingerprint)
    rep = run.run()
    return BatchResult(rep, report.duplicate_keys(rep, ("loan_id",)), checks, run)


def validate_inputs(run: EarlyDefaultRun) -> DataFrame:
    """Null and unusable values per checked column of a run's inputs."""
    i = run.inputs
    lazy = EarlyDefaultRun(i, run.cfg)
    return quality.input_validation(i.finance_loans, i.cards, i.instalment_loans, i.history, lazy.stage("lookup_broadcast"), run.cfg)


def resume_batch(spark: SparkSession, folder: str, cfg: RunConfig | None = None,
                 store: StageStore | None = None) -> BatchResult:
    """Starts a run again after a stop. Stages that the stopped run finished are
    taken over if inputs, parameters and code are the same; those left half
    written, and everything downstream of a rebuilt stage, are built anew."""
    return run_batch(spark, folder, cfg, store, resume=True)


def replay_batch(spark: SparkSession, folder: str, as_of: dt.date, cfg: RunConfig | None = None) -> BatchResult:
    """The run as it would have been on ``as_of``: closing dates and the card
    look-back move with the date and the history is cut at it. Its stage
    tables live apart from the current run's."""
    cfg = (cfg or RunConfig()).replay(as_of)
    return run_batch(spark, folder, cfg, namespace=f"replay-{as_of.isoformat()}")


def monthly_close(spark: SparkSession, folder: str, last_as_of: dt.date, cfg: RunConfig | None = None) -> tuple[BatchResult, DataFrame]:
    """The whole run, and the loans whose flags changed since the report of
    ``last_as_of``. That report is built anew from the inputs as of then, apart
    from the published tables, so a second run finds the same changes."""
    before = replay_batch(spark, folder, last_as_of, cfg)
    result = run_batch(spark, folder, cfg)
    # Written, so that it outlasts the tables that it compares.
    return result, written(report.report_changes(before.report, result.report))


def refresh_report_month(run: EarlyDefaultRun, year: int, month: int) -> DataFrame:
    """Recomputes one report month of the published report and replaces only
    that month's partition, also by an empty one; other months stay as they
    are, whatever has changed in the inputs since.

    Only loans with a first due date in the month can have a row there, so the
    stages are computed for these loans alone, from all their snapshots.
    """
    if run.store is None:
        raise ValueError("refreshing a published report needs a stage store")
    if not run.store.is_written("early_default_report"):
        run.run()
    lazy = EarlyDefaultRun(run.inputs, run.cfg)
    portfolio = lazy.stage("portfolio").checkpoint()
    due = (F.year("first_due") == year) & (F.month("first_due") == month)
    loans = portfolio.filter(due).select("loan_id").distinct().checkpoint()
    inputs = replace(run.inputs, history=run.inputs.history.join(loans, "loan_id", "left_semi"))
    scoped = EarlyDefaultRun(inputs, run.cfg).provide("portfolio", portfolio.join(loans, "loan_id", "left_semi"))
    in_month = (F.col("report_year") == year) & (F.col("report_month") == month)
    rows = scoped.stage("early_default_report").filter(in_month)
    table = run.store.replace_partitions("early_default_report", rows, PARTITIONS["early_default_report"], [(year, month)])
    return table.filter(in_month)


def merge_close_dates(run: EarlyDefaultRun, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Adds the snapshots of the closing dates in ``[first_day, last_day]`` to
    the published portfolio, replacing those close dates if present, also where
    no rows are left, and leaving every other close date unchanged. Returns the
    whole table."""
    if run.store is None:
        raise ValueError("merging into the portfolio table needs a stage store")
    window = F.col("close_date").between(F.lit(first_day), F.lit(last_day))
    lazy = EarlyDefaultRun(run.inputs, run.cfg)
    closing = lazy.stage("closing_dates").filter(window)
    scoped = (
        EarlyDefaultRun(run.inputs, run.cfg)
        .provide("closing_dates", closing)
        .provide("closes_broadcast", lookups.bounded_broadcast(closing, run.cfg.broadcast_max_rows))
    )
    # At most one date for each day of the window.
    present = run.store.read("portfolio").filter(window).select("close_date").distinct().collect()
    return run.store.replace_partitions("portfolio", scoped.stage("portfolio"), PARTITIONS["portfolio"], [tuple(row) for row in present])


def backfill_history(run: EarlyDefaultRun, late: DataFrame, first_day: dt.date, last_day: dt.date) -> tuple[EarlyDefaultRun, DataFrame]:
    """Takes in history of the days in ``[first_day, last_day]`` that arrived late,
    in place of what the run's history has for these days, and brings every
    published table up to date. Returns the new run and the loans whose flags changed.

    Nearly every open loan is observed each month, and its dates and flags may
    depend on any day, so all stages are built anew. The same rows may arrive
    again: they replace the days and change nothing.
    """
    if run.store is None:
        raise ValueError("updating published tables needs a stage store")
    # Written, since the new run replaces the table.
    before = written(run.stage("early_default_report").select("loan_id", "borrower_id", *report.FLAGS))
    day = F.col("observed_on")
    others = run.inputs.history.filter((day < F.lit(first_day)) | (day > F.lit(last_day)) | day.isNull())
    history = others.unionByName(late.filter(day.between(F.lit(first_day), F.lit(last_day))))
    # A stopped backfill can't be resumed from the input files alone, which lack the late rows.
    fresh = EarlyDefaultRun(run.inputs.with_history(history), run.cfg, run.store, version=uuid.uuid4().hex)
    return fresh, written(report.report_changes(before, fresh.run()))
