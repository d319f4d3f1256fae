"""Follow-ups on early defaults: cures, spread over sources, repeat lending,
channels, and the work list for fraud review."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions import normalised_text


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def _money(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")


def cure_rate_by_month(fpd: DataFrame, portfolio: DataFrame, closing_dates: DataFrame) -> DataFrame:
    """Share of first payment defaults that are current one, two and three
    closing dates later, per first-due month and product.

    A loan counts as observed where its portfolio rows of that date have a DPD,
    and as cured where none of them is late.
    """
    # The calendar has one row a closing date.
    order = Window.orderBy("close_date")
    dates = closing_dates.select("close_date").distinct()
    dates = dates.select("close_date", *(F.lead("close_date", n).over(order).alias(f"_{n}") for n in (1, 2, 3)))
    later = (F.struct(F.lit(n).alias("closings_later"), F.col(f"_{n}").alias("later_date")) for n in (1, 2, 3))
    dates = dates.select("close_date", F.explode(F.array(*later)).alias("_later")).select("close_date", "_later.*")
    observed = portfolio.filter("dpd is not null").withColumnRenamed("close_date", "later_date")
    status = observed.groupBy("loan_id", "borrower_id", "later_date").agg(F.max("dpd").alias("_dpd"))
    group = ["report_year", "report_month", "product", "closings_later"]
    rows = fpd.filter("fpd").join(dates, "close_date").select(*group, "loan_id", "borrower_id", "later_date")
    rows = rows.join(status, ["loan_id", "borrower_id", "later_date"], "left")
    counted = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("fpd_loans"), F.count("_dpd").alias("observed_loans"), _count(F.col("_dpd") <= 0).alias("cured_loans")
    )
    return counted.withColumn("cure_rate", F.when(F.col("observed_loans") > 0, F.col("cured_loans") / F.col("observed_loans")))


def borrower_default_spread(fpd: DataFrame, finance: DataFrame, cards: DataFrame, instalment: DataFrame) -> DataFrame:
    """Borrowers whose loans of two or three source systems default on the first
    payment within one month, which a single source can't show."""
    sources = {"finance_loans": finance, "card_loans": cards, "instalment_loans": instalment}
    key = ["loan_id", "borrower_id", "close_date"]
    held = None
    for name, snapshots in sources.items():
        own = snapshots.select(*key, *(F.lit(name == other).alias(other) for other in sources))
        held = own if held is None else held.union(own)
    held = held.groupBy(*key).agg(*(F.max(name).alias(name) for name in sources))
    rows = fpd.filter("fpd").select(*key, "report_year", "report_month", "balance").join(held, key)
    spread = rows.groupBy("borrower_id", "report_year", "report_month").agg(
        *(_count(F.col(name)).alias(name) for name in sources), _money(F.col("balance")).alias("fpd_balance")
    )
    systems = sum((F.when(F.col(name) > 0, 1).otherwise(0) for name in sources), F.lit(0))
    return spread.withColumn("sources", systems).filter("sources > 1").select("borrower_id", "report_year", "report_month", "sources", *sources, "fpd_balance")


def loans_granted_after_default(fpd: DataFrame, window_days: int = 31) -> DataFrame:
    """Loans opened when another loan of the borrower was already known to have
    defaulted on its first payment.

    Defaults are first counted by borrower and day, so the running count goes
    over days: a borrower with very many loans has no more of them than others.
    """
    columns = ["loan_id", "borrower_id", "opened_on", "product", "amount", "fpd"]
    rows = fpd.filter("borrower_id is not null").select(*columns, F.date_add("first_due", window_days).alias("_known"))
    known = rows.filter("fpd and _known is not null").select("borrower_id", F.col("_known").alias("_day"), F.lit(1).alias("_n"))
    opened = rows.filter("opened_on is not null").select("borrower_id", F.col("opened_on").alias("_day"), F.lit(0).alias("_n"))
    days = known.union(opened).groupBy("borrower_id", "_day").agg(F.sum("_n").alias("_n"))
    so_far = Window.partitionBy("borrower_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("_total", F.sum("_n").over(so_far)).select(
        "borrower_id", F.col("_day").alias("opened_on"), "_total",
        F.min(F.when(F.col("_total") >= 1, F.col("_day"))).over(so_far).alias("_first"),
        F.min(F.when(F.col("_total") >= 2, F.col("_day"))).over(so_far).alias("_second"),
    )
    # A loan is no earlier default to itself, whatever its dates say.
    own = F.coalesce(F.col("fpd") & (F.col("_known") <= F.col("opened_on")), F.lit(False))
    found = rows.join(days, ["borrower_id", "opened_on"]).withColumn("prior_defaults", F.col("_total") - own.cast("int"))
    first = F.when(own & (F.col("_known") == F.col("_first")), F.col("_second")).otherwise(F.col("_first"))
    return found.filter("prior_defaults > 0").select(*columns, "prior_defaults", first.alias("first_known_on"))


def never_pay_by_opening_channel(never_pay: DataFrame, originations: DataFrame) -> DataFrame:
    """Never-pay rate and exposure by the channel and branch that loans came in by."""
    origin = originations.select("loan_id", normalised_text("channel").alias("channel"), "branch")
    rows = never_pay.select("loan_id", "never_pay", "balance").join(origin, "loan_id", "left")
    by_branch = rows.groupBy("channel", "branch").agg(
        F.count(F.lit(1)).alias("loans"), _count(F.col("never_pay")).alias("never_pay_loans"),
        _money(F.when(F.col("never_pay"), F.col("balance"))).alias("never_pay_balance"),
    )
    channel = Window.partitionBy("channel")
    return by_branch.withColumn("never_pay_rate", F.col("never_pay_loans") / F.col("loans")).withColumn(
        "channel_rate", F.sum("never_pay_loans").over(channel) / F.sum("loans").over(channel)
    )


def possible_fraud_borrowers(report: DataFrame, portfolio: DataFrame, last_close: dt.date | None) -> DataFrame:
    """Borrowers with any early default signal, their flagged loans and all that
    they owed on the last closing date of the portfolio."""
    flags = [F.coalesce(F.col(name), F.lit(False)) for name in ("fpd", "spd", "never_pay")]
    flagged = flags[0] | flags[1] | flags[2]
    signals = report.filter("borrower_id is not null").groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("loans"), _count(flagged).alias("flagged_loans"), _count(flags[0]).alias("fpd_loans"),
        _count(flags[1]).alias("spd_loans"), _count(flags[2]).alias("never_pay_loans"),
        F.min(F.when(flagged, F.col("first_due"))).alias("first_flagged_due"),
    )
    owed = portfolio.filter(F.col("close_date") == F.lit(last_close)).groupBy("borrower_id", "loan_id").agg(F.max("balance").alias("_balance"))
    owed = owed.groupBy("borrower_id").agg(_money(F.col("_balance")).alias("_open"))
    return signals.filter("flagged_loans > 0").join(owed, "borrower_id", "left").select(
        *signals.columns, F.coalesce("_open", F.lit(0)).cast("decimal(28,2)").alias("open_balance")
    )
