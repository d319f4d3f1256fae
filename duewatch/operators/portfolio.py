"""The portfolio stage: unified snapshots with each loan's effective first due
date.

Card systems often schedule a first due date that the loan never actually had;
the history's earliest ``next_due`` is used for cards instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.config import RunConfig
from duewatch.functions import parse_long, strip_junk
from duewatch.operators.columns import PORTFOLIO


def card_first_due_inference(history: DataFrame, cfg: RunConfig) -> DataFrame:
    """Earliest next due date per loan and current borrower in the history.

    Only rows observed from 1 January of ``lookback_years`` before the run
    year count; the bound is a date literal so it is pushed to the scan. The
    current borrower loses junk characters only on rows whose product is
    exactly the card product name. The aggregation is a plain ``min`` and is
    combined map-side before the shuffle, so the shuffle carries about one row
    per loan and input split rather than the daily rows.
    """
    rows = history.filter(
        F.col("next_due").isNotNull() & (F.col("observed_on") >= F.lit(cfg.lookback_start))
    )
    borrower = F.when(
        F.col("product") == F.lit(cfg.card_product),
        strip_junk("current_borrower_id", cfg.junk_characters),
    ).otherwise(F.col("current_borrower_id"))
    return rows.groupBy("loan_id", parse_long(borrower).alias("borrower_id")).agg(
        F.min("next_due").alias("first_due")
    )


def resolve_first_due(unified: DataFrame, inferred: DataFrame, cfg: RunConfig) -> DataFrame:
    """Cards take the inferred first due date of the same loan and borrower
    (NULL when there is none); every other product keeps its scheduled date.
    The second due date is not recomputed, also for cards."""
    inf = inferred.select(
        F.col("loan_id").alias("_inf_loan"),
        F.col("borrower_id").alias("_inf_borrower"),
        F.col("first_due").alias("_inf_first_due"),
    )
    is_card = F.col("product") == F.lit(cfg.card_product)
    joined = unified.join(
        inf,
        (F.col("loan_id") == F.col("_inf_loan"))
        & (F.col("borrower_id") == F.col("_inf_borrower"))
        & is_card,
        "left",
    )
    first_due = F.when(is_card, F.col("_inf_first_due")).otherwise(F.col("scheduled_first_due"))
    return joined.withColumn("first_due", first_due).select(PORTFOLIO)
