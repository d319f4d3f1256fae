"""The consolidated early default report and its duplicate checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions import normalised_text
from duewatch.operators.columns import EARLY_DEFAULT_REPORT


def early_default_report(fpd: DataFrame, spd: DataFrame, never_pay: DataFrame) -> DataFrame:
    """One line per first-default row with the second-default flag and the
    never-pay verdict of the same loan, borrower and normalised product.

    The second-default side contributes only its flag, so it is reduced to
    distinct ``(key, product, spd)`` before the join. With the first-default
    and never-pay inputs unique per loan and borrower, the joined rows are
    then already distinct, and the report needs no extra de-duplicating
    shuffle.
    """
    s = spd.select(
        F.col("loan_id").alias("_s_loan"),
        F.col("borrower_id").alias("_s_borrower"),
        normalised_text("product").alias("_s_product"),
        F.col("spd").alias("_s_spd"),
    ).distinct()
    n = never_pay.select(
        F.col("loan_id").alias("_n_loan"),
        F.col("borrower_id").alias("_n_borrower"),
        normalised_text("product").alias("_n_product"),
        F.col("never_pay").alias("_n_never_pay"),
        F.col("risk_class").alias("_n_risk_class"),
        F.col("latest_dpd").alias("_n_latest_dpd"),
        F.col("credit_status").alias("_n_status"),
    )
    f = fpd.withColumn("_f_product", normalised_text("product"))
    j = f.join(
        s,
        (f["loan_id"] == s["_s_loan"])
        & (f["borrower_id"] == s["_s_borrower"])
        & (f["_f_product"] == s["_s_product"]),
        "left",
    ).join(
        n,
        (f["loan_id"] == n["_n_loan"])
        & (f["borrower_id"] == n["_n_borrower"])
        & (f["_f_product"] == n["_n_product"]),
        "left",
    )
    return j.select(
        F.lit(1).alias("row_rank"),
        "close_date", "borrower_id", "loan_id", "product", "amount", "balance", "fpd_dpd",
        "opened_on", "first_due", "second_due", "fpd",
        F.col("_s_spd").alias("spd"),
        F.col("_n_never_pay").alias("never_pay"),
        F.col("_n_risk_class").alias("risk_class"),
        F.coalesce(F.col("_n_latest_dpd"), F.col("fpd_dpd")).alias("latest_dpd"),
        F.coalesce(F.col("_n_status"), F.lit("")).alias("credit_status"),
        "report_year", "report_month",
    ).select(EARLY_DEFAULT_REPORT)


def duplicate_keys(report: DataFrame, keys: list[str] | tuple[str, ...] = ("loan_id",)) -> DataFrame:
    """Keys with more than one report row, largest count first."""
    return (
        report.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .orderBy(F.col("row_count").desc(), *[F.col(k).asc_nulls_last() for k in keys])
    )


FLAGS = ("fpd", "spd", "never_pay", "risk_class")


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Loans and borrowers whose flags differ between two versions of the report.

    ``change`` is new, gone or changed; columns ending in _before hold the earlier
    values. Rows without a borrower are matched with each other."""
    def version(report: DataFrame, name: str) -> DataFrame:
        return report.select("loan_id", "borrower_id", F.struct(*FLAGS).alias("flags")).alias(name)

    old, new = version(before, "old"), version(after, "new")
    same = F.col("old.loan_id").eqNullSafe(F.col("new.loan_id")) & F.col("old.borrower_id").eqNullSafe(F.col("new.borrower_id"))
    both = old.join(new, same, "full").filter(~F.col("old.flags").eqNullSafe(F.col("new.flags")))
    change = F.when(F.col("old.flags").isNull(), "new").when(F.col("new.flags").isNull(), "gone").otherwise("changed")
    values = (F.col(f"{side}.flags.{flag}").alias(f"{flag}{end}") for flag in FLAGS for side, end in (("old", "_before"), ("new", "")))
    # A loan without a borrower has no value on either side, so both give its key.
    key = (F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in ("loan_id", "borrower_id"))
    return both.select(*key, change.alias("change"), *values)
