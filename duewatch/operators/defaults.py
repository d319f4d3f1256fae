"""First and second payment default.

Both defaults look for late days (``dpd > 0``) in the history within a
31-day window that starts on a due date. The window test is an equi-join on
the loan (and, for the second payment, the borrower) with a ``between``
residual, so Spark plans it as a sort-merge join partitioned by loan id; the
late-day filter is applied to the history before the join and is pushed to
the scan. The per-key minima that follow reuse the join's partitioning and
add no shuffle. Grouping on the loan keeps a borrower that holds a large share
of all loans from concentrating the work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.config import RunConfig
from duewatch.functions import attribution, clean_long, normalised_text, same_month
from duewatch.operators.columns import (
    COMBINED_DEFAULTS,
    FIRST_DUE_SNAPSHOT,
    FIRST_PAYMENT_DEFAULT,
    FIRST_PAYMENT_WINDOW,
    PORTFOLIO,
    SECOND_PAYMENT_DEFAULT,
    SECOND_PAYMENT_WINDOW,
)

KEY = ["loan_id", "borrower_id"]


def history_borrower(history: DataFrame, cfg: RunConfig) -> DataFrame:
    """History with ``hb``: the borrower id with junk removed, read as an integer."""
    return history.withColumn("hb", clean_long("borrower_id", cfg.junk_characters))


def first_due_snapshots(portfolio: DataFrame, closes: DataFrame) -> DataFrame:
    """Snapshots taken in the month of the first due date, each paired with
    every closing-calendar listing of its date, with the provisional flag
    ``dpd > 0`` (NULL DPD counts as not late)."""
    rows = portfolio.filter(F.col("first_due").isNotNull()).filter(
        same_month("close_date", "first_due")
    )
    paired = rows.join(closes, "close_date", "inner")
    return paired.withColumn(
        "provisional_fpd", F.coalesce(F.col("dpd") > 0, F.lit(False))
    ).select(FIRST_DUE_SNAPSHOT)


def late_window(
    due: DataFrame,
    history: DataFrame,
    due_column: str,
    cfg: RunConfig,
    match_borrower: bool,
) -> DataFrame:
    """Late days in ``[due, due + window_days]`` per loan and history borrower.

    ``due`` holds ``loan_id``, ``borrower_id`` and the due date; it is first
    reduced to its distinct keys and dates, which leaves every minimum below
    unchanged and keeps the join from fanning out over repeated snapshots.
    With ``match_borrower`` the history borrower must equal the snapshot
    borrower (NULL never matches); otherwise the loan alone is matched and
    the result is keyed by the history's own borrower.
    """
    keys = ["loan_id", "borrower_id"] if match_borrower else ["loan_id"]
    d = due.select(*keys, due_column).filter(F.col(due_column).isNotNull()).distinct()
    d = d.select(
        *[F.col(k).alias(f"_d_{k}") for k in keys], F.col(due_column).alias("_due")
    )
    late = history_borrower(history, cfg).filter(F.col("dpd") > 0).select(
        "loan_id", "hb", "observed_on", "dpd"
    )
    cond = (late["loan_id"] == d["_d_loan_id"]) & late["observed_on"].between(
        d["_due"], F.date_add(d["_due"], cfg.window_days)
    )
    if match_borrower:
        cond = cond & (late["hb"] == d["_d_borrower_id"])
    joined = late.join(d, cond, "inner")
    return joined.groupBy("loan_id", F.col("hb").alias("borrower_id")).agg(
        F.min("observed_on").alias("first_late_on"),
        F.min("dpd").alias("min_dpd"),
        F.min("_due").alias(due_column),
    )


def first_payment_window(fds: DataFrame, history: DataFrame, cfg: RunConfig) -> DataFrame:
    """Late days in the 31 days from the first due date, matched on the loan
    alone and keyed by the history borrower."""
    return late_window(fds, history, "first_due", cfg, match_borrower=False).select(
        FIRST_PAYMENT_WINDOW
    )


def first_payment_default(fds: DataFrame, window: DataFrame) -> DataFrame:
    """One row per loan and borrower: the earliest first-due-month snapshot,
    upgraded to a default when the window found a late day.

    When only the window flags the loan, ``fpd_dpd`` is the smallest late DPD
    of the window; otherwise it is the snapshot's DPD. Ties on the earliest
    close date are broken on the remaining columns so reruns pick the same row.
    """
    w = window.select(
        F.col("loan_id").alias("_w_loan"),
        F.col("borrower_id").alias("_w_borrower"),
        F.col("min_dpd").alias("_w_min_dpd"),
        F.lit(True).alias("_w_hit"),
    )
    j = fds.join(
        w, (fds["loan_id"] == w["_w_loan"]) & (fds["borrower_id"] == w["_w_borrower"]), "left"
    )
    window_default = F.coalesce(F.col("_w_hit"), F.lit(False))
    j = j.select(
        *[c for c in fds.columns],
        window_default.alias("window_default"),
        (F.col("provisional_fpd") | window_default).alias("fpd"),
        F.when(~F.col("provisional_fpd") & window_default, F.col("_w_min_dpd"))
        .otherwise(F.col("dpd"))
        .alias("fpd_dpd"),
    )
    order = Window.partitionBy(*KEY).orderBy(
        F.col("close_date").asc(),
        F.col("fpd").desc(),
        F.col("fpd_dpd").desc_nulls_last(),
        F.col("balance").desc_nulls_last(),
        F.col("amount").desc_nulls_last(),
        F.col("product").asc_nulls_last(),
        F.col("opened_on").asc_nulls_last(),
        F.col("second_due").asc_nulls_last(),
    )
    first = j.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == 1)
    return first.select(
        *[c for c in FIRST_PAYMENT_DEFAULT if c not in ("report_year", "report_month")],
        *attribution("first_due"),
    ).select(FIRST_PAYMENT_DEFAULT)


def second_default_candidates(portfolio: DataFrame) -> DataFrame:
    """Portfolio snapshots in the first-due month (first-default loans stay in)."""
    return portfolio.filter(F.col("first_due").isNotNull()).filter(
        same_month("close_date", "first_due")
    ).select(PORTFOLIO)


def without_first_defaults(candidates: DataFrame, fpd: DataFrame) -> DataFrame:
    """Candidates whose loan and borrower did not default on the first payment."""
    flagged = fpd.filter(F.col("fpd")).select(*KEY).distinct()
    return candidates.join(flagged, KEY, "left_anti")


def second_payment_window(candidates: DataFrame, history: DataFrame, cfg: RunConfig) -> DataFrame:
    """Late days in the 31 days from the second due date, matched on loan and
    borrower."""
    return late_window(candidates, history, "second_due", cfg, match_borrower=True).select(
        SECOND_PAYMENT_WINDOW
    )


def second_payment_default(candidates: DataFrame, window: DataFrame) -> DataFrame:
    """Every candidate row with the second-payment flag and the window's first
    late day and smallest DPD; attributed to the second-due month."""
    w = window.select(
        F.col("loan_id").alias("_w_loan"),
        F.col("borrower_id").alias("_w_borrower"),
        "first_late_on",
        "min_dpd",
        F.lit(True).alias("_w_hit"),
    )
    j = candidates.join(
        w,
        (candidates["loan_id"] == w["_w_loan"]) & (candidates["borrower_id"] == w["_w_borrower"]),
        "left",
    )
    hit = F.coalesce(F.col("_w_hit"), F.lit(False))
    return j.select(
        "close_date", "borrower_id", "loan_id", "product", "amount", "balance", "dpd",
        "opened_on", "first_due", "second_due",
        hit.alias("window_default"), hit.alias("spd"), "first_late_on", "min_dpd",
        *attribution("second_due"),
    ).select(SECOND_PAYMENT_DEFAULT)


def combined_defaults(fpd: DataFrame, spd: DataFrame) -> DataFrame:
    """First-default rows with the second-default flag of every second-default
    row of the same loan, borrower and normalised product."""
    s = spd.select(
        F.col("loan_id").alias("_s_loan"),
        F.col("borrower_id").alias("_s_borrower"),
        normalised_text("product").alias("_s_product"),
        F.col("spd").alias("_s_spd"),
    )
    j = fpd.join(
        s,
        (fpd["loan_id"] == s["_s_loan"])
        & (fpd["borrower_id"] == s["_s_borrower"])
        & (normalised_text(fpd["product"]) == s["_s_product"]),
        "left",
    )
    return j.withColumn("spd", F.col("_s_spd")).select(COMBINED_DEFAULTS)
