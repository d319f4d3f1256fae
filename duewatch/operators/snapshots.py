"""Monthly snapshots of the three source systems in one portfolio shape.

Each source is filtered to closing dates and to loans opened on or after the
cohort start. The closing-date join is an inner join against the (bounded,
broadcast) closing calendar, so a date listed twice in the calendar yields
its snapshots twice -- the behaviour downstream stages are defined against.
The ``opened_on`` filter is a plain column comparison and reaches the
Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.config import RunConfig
from duewatch.functions import clean_long, parse_long, yyyymmdd_to_date
from duewatch.operators.columns import SNAPSHOT
from duewatch.operators.lookups import map_products


def _on_closing_dates(df: DataFrame, closes: DataFrame, cfg: RunConfig) -> DataFrame:
    opened = df.filter(F.col("opened_on") >= F.lit(cfg.opened_from))
    return opened.join(closes, "close_date", "inner")


def payment_schedule(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Second instalment due ``instalment_days`` after the scheduled first one."""
    return df.withColumn("second_due", F.date_add("scheduled_first_due", cfg.instalment_days))


def finance_snapshots(finance_loans: DataFrame, closes: DataFrame, cfg: RunConfig) -> DataFrame:
    """Consumer-finance snapshots. The borrower id is read as is (no junk
    removal, so ids holding a junk character become NULL) and the first due
    date arrives as a yyyyMMdd integer."""
    df = _on_closing_dates(finance_loans, closes, cfg).select(
        "close_date",
        parse_long("borrower_id").alias("borrower_id"),
        F.col("loan_id").cast("bigint").alias("loan_id"),
        "balance", "dpd", "opened_on",
        yyyymmdd_to_date("scheduled_first_due").alias("scheduled_first_due"),
        F.lit(cfg.finance_product).alias("product"),
        "amount",
    )
    return payment_schedule(df, cfg).select(SNAPSHOT)


def card_snapshots(cards: DataFrame, closes: DataFrame, cfg: RunConfig) -> DataFrame:
    """Credit-card snapshots; the credit limit is reported as the amount."""
    df = _on_closing_dates(cards, closes, cfg).select(
        "close_date",
        clean_long("borrower_id", cfg.junk_characters).alias("borrower_id"),
        parse_long("loan_id").alias("loan_id"),
        "balance", "dpd", "opened_on", "scheduled_first_due",
        F.lit(cfg.card_product).alias("product"),
        F.col("credit_limit").alias("amount"),
    )
    return payment_schedule(df, cfg).select(SNAPSHOT)


def instalment_snapshots(
    loans: DataFrame, closes: DataFrame, lookup: DataFrame, cfg: RunConfig
) -> DataFrame:
    """Snapshots of every other instalment product, with the raw product name
    replaced by its family (NULL when the name is unmapped)."""
    df = _on_closing_dates(loans, closes, cfg).select(
        "close_date",
        clean_long("borrower_id", cfg.junk_characters).alias("borrower_id"),
        parse_long("loan_id").alias("loan_id"),
        "balance", "dpd", "opened_on", "scheduled_first_due", "product", "amount",
    )
    return payment_schedule(map_products(df, "product", lookup), cfg).select(SNAPSHOT)


def unify_portfolio(*snapshots: DataFrame) -> DataFrame:
    """Stacks snapshot frames by column name, keeping every row."""
    out = snapshots[0].select(SNAPSHOT)
    for df in snapshots[1:]:
        out = out.unionByName(df.select(SNAPSHOT))
    return out

