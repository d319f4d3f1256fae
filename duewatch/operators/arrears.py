"""What the daily history says about each loan's lateness.

A loan is a loan id and history borrower here, and its DPD on a day is the largest
of that day's rows, so repeated and restated rows change nothing. The history is
shuffled once, by loan and borrower; all that follows keeps that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.config import RunConfig
from duewatch.operators.defaults import KEY, history_borrower
from duewatch.operators.lookups import task_count
from duewatch.plans.store import written


def observed_days(history: DataFrame, cfg: RunConfig) -> DataFrame:
    """loan_id, borrower_id, day and dpd of every day on which a loan was observed."""
    rows = history_borrower(history.filter("dpd is not null"), cfg).filter("hb is not null")
    rows = rows.select("loan_id", F.col("hb").alias("borrower_id"), F.col("observed_on").alias("day"), "dpd")
    # A join would shuffle the days again if they had fewer parts than the session's own shuffles.
    parts = max(task_count(history), int(history.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(parts, *KEY).groupBy(*KEY, "day").agg(F.max("dpd").alias("dpd"))


def arrears_episodes(days: DataFrame) -> DataFrame:
    """Every spell of lateness: its first and last late day, peak and cure.

    Each current day opens a new group, which the late days after it belong to; a
    spell is cured on the day that opens the next group."""
    in_order = Window.partitionBy(*KEY).orderBy("day")
    late = F.col("dpd") > 0
    groups = days.withColumn("_group", F.count(F.when(~late, 1)).over(in_order)).groupBy(*KEY, "_group").agg(
        F.min(F.when(late, F.col("day"))).alias("started_on"), F.max(F.when(late, F.col("day"))).alias("ended_on"),
        F.count(F.when(late, 1)).alias("late_days"), F.max("dpd").alias("peak_dpd"), F.min("day").alias("_opened"),
    )
    cured = F.lead("_opened").over(Window.partitionBy(*KEY).orderBy("_group"))
    return groups.withColumn("cured_on", cured).filter("late_days > 0").drop("_group", "_opened")


def arrears_before(applications: DataFrame, days: DataFrame) -> DataFrame:
    """How late each applicant's other loans were before a day.

    ``applications`` has loan_id, borrower_id and applied_on. Adds other_loans,
    late_loans and worst_dpd, by the last day before applied_on on which each loan
    was observed.

    A borrower's application days are sent to all their loans, and each loan is
    gone through once in the order of days. So a borrower with very many loans has
    at most one row per loan and application day, and those are combined before
    the shuffle by borrower."""
    days = written(days)  # read twice below, and counted
    asked = applications.select("borrower_id", "applied_on").distinct()
    # Days between the first and last application: the calendar bounds them.
    asked = asked.groupBy("borrower_id").agg(F.collect_set("applied_on").alias("_asked"))
    loans = days.select(*KEY).distinct().join(asked, "borrower_id")
    questions = loans.select(*KEY, F.explode("_asked").alias("day"), F.lit(None).cast("int").alias("dpd"), F.lit(True).alias("_asks"))
    both = days.withColumn("_asks", F.lit(False)).unionByName(written(questions))
    both = both.repartition(task_count(both), *KEY)
    # On the day itself the question comes first.
    so_far = Window.partitionBy(*KEY).orderBy("day", F.col("_asks").desc()).rowsBetween(Window.unboundedPreceding, 0)
    last = both.withColumn("dpd", F.last("dpd", ignorenulls=True).over(so_far)).filter("_asks and dpd is not null")
    last = last.select("borrower_id", F.col("day").alias("applied_on"), "loan_id", "dpd")

    by_day = ["borrower_id", "applied_on"]
    counts = last.groupBy(*by_day).agg(F.count(F.lit(1)).alias("_loans"), F.count(F.when(F.col("dpd") > 0, 1)).alias("_late"))
    # Of the two latest loans one is not the loan applied for.
    worst = F.row_number().over(Window.partitionBy(*by_day).orderBy(F.col("dpd").desc(), "loan_id"))
    two = last.withColumn("_place", worst).filter("_place <= 2").groupBy(*by_day).agg(
        F.max(F.when(F.col("_place") == 1, F.struct("loan_id", "dpd"))).alias("_first"), F.max(F.when(F.col("_place") == 2, F.col("dpd"))).alias("_second")
    )
    own = last.select(*by_day, "loan_id", F.col("dpd").alias("_own"))
    found = applications.join(counts, by_day, "left").join(two, by_day, "left").join(own, [*by_day, "loan_id"], "left")
    count = F.coalesce("_loans", F.lit(0)) - F.col("_own").isNotNull().cast("int")
    late = F.coalesce("_late", F.lit(0)) - F.coalesce(F.col("_own") > 0, F.lit(False)).cast("int")
    other = F.when(F.col("_first.loan_id") == F.col("loan_id"), F.col("_second")).otherwise(F.col("_first.dpd"))
    return found.select(*applications.columns, count.alias("other_loans"), late.alias("late_loans"), other.alias("worst_dpd"))


def applications(portfolio: DataFrame, originations: DataFrame) -> DataFrame:
    """loan_id, borrower_id and applied_on of the portfolio's loans with a known application."""
    known = originations.filter("applied_on is not null").select("loan_id", "applied_on")
    return portfolio.filter("borrower_id is not null").select(*KEY).distinct().join(known, "loan_id")


def time_to_first_default(fpd: DataFrame, days: DataFrame, default_dpd: int = 90) -> DataFrame:
    """Share of loans not yet ``default_dpd`` days late, by product and days since
    the first due date (Kaplan and Meier's estimate).

    A loan counts until it defaults or, if it doesn't, until its last observed day."""
    loans = fpd.filter("borrower_id is not null").select(*KEY, "product", "first_due")
    seen = days.join(loans, KEY).filter("day >= first_due").groupBy(*KEY, "product", "first_due").agg(
        F.min(F.when(F.col("dpd") >= default_dpd, F.col("day"))).alias("_default"), F.max("day").alias("_last")
    )
    ends = seen.groupBy("product", F.datediff(F.coalesce("_default", "_last"), "first_due").alias("days_since_first_due")).agg(
        F.count(F.lit(1)).alias("_ending"), F.count("_default").alias("defaults")
    )
    # From here on there is one row for each product and day.
    by_day = Window.partitionBy("product").orderBy("days_since_first_due")
    at_risk = ends.withColumn("at_risk", F.sum("_ending").over(by_day.rowsBetween(0, Window.unboundedFollowing))).filter("defaults > 0")
    share = F.product(1 - F.col("defaults") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("product", "days_since_first_due", "at_risk", "defaults", share.alias("surviving_share"))
