"""Never pay: loans whose latest days past due keep pace with the time since
their first due date, with no evidence of payment in between.

The history is touched twice here: once to find each loan's latest
observation and once to test every observed day in the payment window. Both
are keyed by loan and history borrower, never by borrower alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.config import RunConfig
from duewatch.functions import attribution, normalised_text
from duewatch.operators.columns import (
    LATEST_OBSERVATION,
    LATEST_STATUS,
    NEVER_PAY_FLAGS,
    NEVER_PAY_REPORT,
    RISK_CLASSES,
)
from duewatch.operators.defaults import KEY, history_borrower

# Risk classes, first match wins (see ``classify_risk``).
RISK_CLASS_LABELS = (
    "never_paid_recovered",
    "never_paid",
    "recovered",
    "paid_after_default",
    "at_risk",
    "at_risk_unflagged",
    "stable",
    "review",
)


def product_norm(c: Column, cfg: RunConfig) -> Column:
    """Normalised history product with aliases merged into one name."""
    n = normalised_text(c)
    out = n
    for alias, target in cfg.product_aliases:
        out = F.when(n == F.lit(alias), F.lit(target)).otherwise(out)
    return out


def latest_observation(history: DataFrame, cfg: RunConfig) -> DataFrame:
    """Last observation per loan, history borrower and normalised product.

    The latest day is found over loans opened from the cohort start (a
    map-side combined ``max``), then every history row of the same loan and
    borrower on that day is joined back, whatever its product or opening date.
    Repeated or restated rows on that day therefore give several rows.
    """
    h = history_borrower(history, cfg)
    last = (
        h.filter(F.col("opened_on") >= F.lit(cfg.opened_from))
        .groupBy("loan_id", "hb", product_norm(F.col("product"), cfg).alias("product_norm"))
        .agg(F.max("observed_on").alias("last_observed_on"))
        .filter(F.col("hb").isNotNull())
    )
    rows = h.filter(F.col("hb").isNotNull()).select(
        F.col("loan_id").alias("_r_loan"),
        F.col("hb").alias("_r_hb"),
        F.col("observed_on").alias("_r_day"),
        F.col("dpd").alias("latest_dpd"),
        normalised_text("credit_status").alias("credit_status"),
    )
    j = last.join(
        rows,
        (last["loan_id"] == rows["_r_loan"])
        & (last["hb"] == rows["_r_hb"])
        & (last["last_observed_on"] == rows["_r_day"]),
        "inner",
    )
    return j.withColumnRenamed("hb", "borrower_id").select(LATEST_OBSERVATION)


def latest_status(portfolio: DataFrame, latest: DataFrame) -> DataFrame:
    """Every portfolio snapshot with its loan's latest observations; snapshots
    without one drop out and several latest rows multiply the snapshot."""
    l = latest.select(
        F.col("loan_id").alias("_l_loan"),
        F.col("borrower_id").alias("_l_borrower"),
        "last_observed_on", "latest_dpd", "credit_status",
    )
    j = portfolio.join(
        l,
        (portfolio["loan_id"] == l["_l_loan"]) & (portfolio["borrower_id"] == l["_l_borrower"]),
        "inner",
    )
    return j.withColumn("product", normalised_text("product")).select(LATEST_STATUS)


def payment_evidence(status: DataFrame, history: DataFrame, cfg: RunConfig, mode: str | None = None) -> DataFrame:
    """Whether the loan shows payment between its first due date and its
    latest observation.

    ``all_days`` (default): true only when every observed day in each window
    of the key has DPD 0; a window with no observed day, a NULL first due
    date or a NULL DPD gives false. ``any_day``: true when at least one day
    after the first due date (the due date itself excluded) up to the latest
    observation has DPD 0.

    The windows are first reduced to distinct ``(key, first_due,
    last_observed_on)`` so repeated snapshots do not fan out the range join.
    """
    mode = mode or cfg.evidence_mode
    windows = status.select(
        F.col("loan_id").alias("_k_loan"),
        F.col("borrower_id").alias("_k_borrower"),
        F.col("first_due").alias("_from"),
        F.col("last_observed_on").alias("_to"),
    ).distinct()
    h = history_borrower(history, cfg).filter(F.col("hb").isNotNull()).select(
        F.col("loan_id").alias("_h_loan"),
        F.col("hb").alias("_h_borrower"),
        F.col("observed_on").alias("_h_day"),
        F.col("dpd").alias("_h_dpd"),
    )
    keys = (F.col("_k_loan") == F.col("_h_loan")) & (F.col("_k_borrower") == F.col("_h_borrower"))
    day, dpd_zero = F.col("_h_day"), F.coalesce(F.col("_h_dpd") == 0, F.lit(False))
    if mode == "all_days":
        cond = keys & day.between(F.col("_from"), F.col("_to"))
        paid = F.min(dpd_zero)
    elif mode == "any_day":
        cond = keys & (day > F.col("_from")) & (day <= F.col("_to"))
        paid = F.max(dpd_zero)
    else:
        raise ValueError(f"unknown evidence mode {mode!r}")
    j = windows.join(h, cond, "left")
    return j.groupBy(
        F.col("_k_loan").alias("loan_id"), F.col("_k_borrower").alias("borrower_id")
    ).agg(paid.alias("paid_in_window"))


def never_pay_flags(
    status: DataFrame,
    evidence: DataFrame,
    cfg: RunConfig,
    tolerance_days: int | None = None,
    require_due: bool | None = None,
) -> DataFrame:
    """Never-pay verdict for each distinct latest-status row.

    Not never-pay when payment was seen or the latest DPD is unknown;
    otherwise never-pay when the days since the first due date exceed the
    latest DPD by at most ``tolerance_days``. With ``require_due`` a loan last
    observed before its first due date is never flagged.
    """
    tol = cfg.tolerance_days if tolerance_days is None else tolerance_days
    req = cfg.require_due if require_due is None else require_due
    e = evidence.select(
        F.col("loan_id").alias("_e_loan"),
        F.col("borrower_id").alias("_e_borrower"),
        F.col("paid_in_window").alias("_e_paid"),
    )
    base = status.select(LATEST_STATUS).distinct()
    j = base.join(
        e, (base["loan_id"] == e["_e_loan"]) & (base["borrower_id"] == e["_e_borrower"]), "left"
    )
    paid = F.coalesce(F.col("_e_paid"), F.lit(False))
    days = F.datediff("last_observed_on", "first_due")
    verdict = (
        F.when(paid, F.lit(False))
        .when(F.col("latest_dpd").isNull(), F.lit(False))
        .when(days - F.col("latest_dpd") <= F.lit(tol), F.lit(True))
        .otherwise(F.lit(False))
    )
    if req:
        verdict = F.when(F.col("last_observed_on") < F.col("first_due"), F.lit(False)).otherwise(verdict)
    return j.select(
        *LATEST_STATUS,
        paid.alias("paid_in_window"),
        days.alias("days_since_first_due"),
        verdict.alias("never_pay"),
    ).select(NEVER_PAY_FLAGS)


def risk_class(never_pay: Column, dpd: Column, latest_dpd: Column) -> Column:
    """Eight ordered classes; ``dpd`` is the snapshot DPD and the latest DPD
    counts as 0 when unknown."""
    post = F.coalesce(latest_dpd, F.lit(0))
    labels = dict(zip(range(8), RISK_CLASS_LABELS))
    return (
        F.when(never_pay & (post < 1), labels[0])
        .when(never_pay, labels[1])
        .when((dpd > 0) & (post == 0), labels[2])
        .when((dpd > 0) & (post < dpd), labels[3])
        .when(dpd > 0, labels[4])
        .when((dpd == 0) & (post > 0), labels[5])
        .when((dpd == 0) & (post == 0), labels[6])
        .otherwise(labels[7])
    )


def classify_risk(flags: DataFrame) -> DataFrame:
    """Adds ``risk_class`` to never-pay verdict rows."""
    return flags.withColumn(
        "risk_class", risk_class(F.col("never_pay"), F.col("dpd"), F.col("latest_dpd"))
    ).select(RISK_CLASSES)


def never_pay_report(classes: DataFrame) -> DataFrame:
    """Latest verdict per loan and borrower: the latest close date, then the
    latest observation, the highest latest DPD and the first status; the
    remaining snapshot columns break any tie left so reruns pick the same
    row. The verdict itself is not a tie-breaker, so the row chosen does not
    depend on the tolerance."""
    order = Window.partitionBy(*KEY).orderBy(
        F.col("close_date").desc(),
        F.col("last_observed_on").desc_nulls_last(),
        F.col("latest_dpd").desc_nulls_last(),
        F.col("credit_status").asc_nulls_last(),
        F.col("dpd").desc_nulls_last(),
        F.col("balance").desc_nulls_last(),
        F.col("amount").desc_nulls_last(),
        F.col("product").asc_nulls_last(),
        F.col("first_due").asc_nulls_last(),
        F.col("scheduled_first_due").asc_nulls_last(),
        F.col("second_due").asc_nulls_last(),
        F.col("opened_on").asc_nulls_last(),
    )
    top = classes.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == 1)
    return top.select(*RISK_CLASSES, *attribution("first_due")).select(NEVER_PAY_REPORT)
