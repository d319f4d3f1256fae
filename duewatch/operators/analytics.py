"""Portfolio analytics over the stages: default rates, exposure, vintages and
roll rates.

All are aggregations whose partial results Spark combines map-side, so a
group that holds a large share of the rows (a fleet borrower, a popular
product) costs one partial row per task rather than one task's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duewatch.config import RunConfig
from duewatch.functions import normalised_text
from duewatch.operators.defaults import history_borrower
from duewatch.operators.lookups import bounded_broadcast

MONEY_SUM = "decimal(28,2)"


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _sum_if(cond: Column, value: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast(MONEY_SUM)


def fpd_rate_by_vintage(fpd: DataFrame) -> DataFrame:
    """First payment default rate and balance per first-due month and product."""
    flagged = F.coalesce(F.col("fpd"), F.lit(False))
    return fpd.groupBy("report_year", "report_month", "product").agg(
        F.count(F.lit(1)).alias("loans"),
        _count_if(flagged).alias("fpd_loans"),
        _sum_if(flagged, "balance").alias("fpd_balance"),
    ).withColumn("fpd_rate", F.col("fpd_loans") / F.col("loans"))


def spd_rate_by_month(spd: DataFrame) -> DataFrame:
    """Second payment default rate per second-due month and product, over
    distinct loan/borrower/product/month/flag combinations."""
    combos = spd.select(
        "loan_id", "borrower_id", "product", "report_year", "report_month", "spd"
    ).distinct()
    return combos.groupBy("report_year", "report_month", "product").agg(
        F.count(F.lit(1)).alias("loans"),
        _count_if(F.coalesce(F.col("spd"), F.lit(False))).alias("spd_loans"),
    ).withColumn("spd_rate", F.col("spd_loans") / F.col("loans"))


def never_pay_rate_by_product(never_pay: DataFrame) -> DataFrame:
    """Never-pay rate and exposure per first-due month and product."""
    flagged = F.coalesce(F.col("never_pay"), F.lit(False))
    return never_pay.groupBy("report_year", "report_month", "product").agg(
        F.count(F.lit(1)).alias("loans"),
        _count_if(flagged).alias("never_pay_loans"),
        _sum_if(flagged, "balance").alias("never_pay_balance"),
    ).withColumn("never_pay_rate", F.col("never_pay_loans") / F.col("loans"))


def risk_class_summary(report: DataFrame) -> DataFrame:
    """Report rows and exposure per report month, product and risk class."""
    return report.groupBy("report_year", "report_month", "product", "risk_class").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("balance").cast(MONEY_SUM).alias("balance"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
    )


def default_overlap(report: DataFrame) -> DataFrame:
    """How the three early default signals overlap."""
    return report.groupBy("fpd", "spd", "never_pay").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("balance").cast(MONEY_SUM).alias("balance"),
    )


def status_class_crosstab(report: DataFrame) -> DataFrame:
    """Report rows by latest credit status and risk class."""
    return report.groupBy("credit_status", "risk_class").agg(F.count(F.lit(1)).alias("row_count"))


def repeat_default_borrowers(fpd: DataFrame) -> DataFrame:
    """Borrowers with two or more first payment defaults."""
    flagged = F.coalesce(F.col("fpd"), F.lit(False))
    return (
        fpd.filter(F.col("borrower_id").isNotNull())
        .groupBy("borrower_id")
        .agg(
            _count_if(flagged).alias("fpd_loans"),
            F.count(F.lit(1)).alias("loans"),
            F.sum(F.when(flagged, F.col("balance"))).cast(MONEY_SUM).alias("fpd_balance"),
        )
        .filter(F.col("fpd_loans") >= 2)
        .select("borrower_id", "fpd_loans", "loans", "fpd_balance")
    )


def portfolio_delinquency_by_month(portfolio: DataFrame) -> DataFrame:
    """Delinquent loans and balances per close date and product.

    Distinct snapshot rows are first reduced per loan and borrower, then per
    close date and product, so a loan counts once however many rows it has.
    """
    rows = portfolio.distinct()
    late = F.col("dpd") > 0
    per_loan = rows.groupBy("close_date", "product", "loan_id", "borrower_id").agg(
        F.max(F.coalesce(late, F.lit(False))).alias("_late"),
        F.sum("balance").alias("_balance"),
        F.sum(F.when(late, F.col("balance"))).alias("_late_balance"),
    )
    return per_loan.groupBy("close_date", "product").agg(
        F.count(F.lit(1)).alias("loans"),
        _count_if(F.col("_late")).alias("late_loans"),
        F.sum("_balance").cast(MONEY_SUM).alias("balance"),
        F.sum("_late_balance").cast(MONEY_SUM).alias("late_balance"),
    )


def top_never_pay_exposure(never_pay: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` never-pay loans with the largest balance.

    ``orderBy().limit()`` is planned as a per-partition top-k followed by a
    merge of ``n`` rows per task; only the final ``n`` rows are numbered.
    """
    order = [
        F.col("balance").desc_nulls_last(),
        F.col("loan_id").asc_nulls_last(),
        F.col("borrower_id").asc_nulls_last(),
    ]
    top = (
        never_pay.filter(F.col("never_pay"))
        .select("loan_id", "borrower_id", "product", "balance", "latest_dpd", "risk_class")
        .orderBy(*order)
        .limit(n)
    )
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return numbered.select(
        "position", "loan_id", "borrower_id", "product", "balance", "latest_dpd", "risk_class"
    )


def first_late_day_distribution(window: DataFrame) -> DataFrame:
    """Days from the first due date to the first late day, with loan counts."""
    return window.groupBy(
        F.datediff("first_late_on", "first_due").alias("days_late_after_due")
    ).agg(F.count(F.lit(1)).alias("loans"))


def never_pay_tolerance_sweep(report: DataFrame, spark: SparkSession, max_days: int = 30) -> DataFrame:
    """Never-pay loans for every tolerance 0..``max_days``.

    A report row is never-pay under tolerance ``t`` when it shows no payment,
    has a latest DPD, and ``slack = days_since_first_due - latest_dpd <= t``.
    The row chosen per loan does not depend on the tolerance, so one pass
    computes every ``t``: rows are counted per ``max(slack, 0)`` (at most
    ``max_days + 1`` groups) and the counts are accumulated over ``t``.
    """
    slack = F.col("days_since_first_due") - F.col("latest_dpd")
    eligible = report.filter(
        ~F.coalesce(F.col("paid_in_window"), F.lit(False))
        & F.col("latest_dpd").isNotNull()
        & slack.isNotNull()
    )
    per_slack = (
        eligible.select(F.greatest(slack, F.lit(0)).alias("tolerance_days"))
        .filter(F.col("tolerance_days") <= max_days)
        .groupBy("tolerance_days")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ts = spark.range(0, max_days + 1).select(F.col("id").cast("int").alias("tolerance_days"))
    # Both sides have at most max_days + 1 rows.
    joined = ts.join(F.broadcast(per_slack), "tolerance_days", "left")
    running = Window.orderBy("tolerance_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "tolerance_days",
        F.sum(F.coalesce(F.col("n"), F.lit(0))).over(running).cast("bigint").alias("never_pay_loans"),
    )


def approx_borrowers_by_month(portfolio: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct borrowers per close date and product (HyperLogLog++,
    mergeable partial sketches, so no borrower list is ever shuffled)."""
    return (
        portfolio.filter(F.col("borrower_id").isNotNull())
        .groupBy("close_date", "product")
        .agg(F.approx_count_distinct("borrower_id", rsd).cast("bigint").alias("borrowers"))
    )


def dpd_percentiles_by_product(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of DPD among late history
    rows per product (mergeable quantile summaries; rank error about
    ``1 / accuracy`` of the group size)."""
    late = history.filter(F.col("dpd") > 0).select(
        normalised_text("product").alias("product_key"), "dpd"
    )
    agg = late.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.percentile_approx("dpd", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return agg.select(
        "product_key", "late_rows",
        F.col("_p")[0].cast("int").alias("dpd_p50"),
        F.col("_p")[1].cast("int").alias("dpd_p90"),
        F.col("_p")[2].cast("int").alias("dpd_p99"),
    )


def ever_late_by_months_on_book(
    portfolio: DataFrame, history: DataFrame, cfg: RunConfig, horizon, max_months: int = 24
) -> DataFrame:
    """Share of each opening-month vintage ever 30+ days late by month on book.

    A loan reaches month ``m`` on day ``opened_on + 30 (m + 1)`` if that day
    is on or before ``horizon`` (the last observed day of the history). It is
    ever late at ``m`` when its first day at DPD 30 or more is on or before
    that day, so one ``min`` per loan answers every ``m``; each loan then
    expands to at most ``max_months + 1`` rows.
    """
    loans = (
        portfolio.filter(F.col("borrower_id").isNotNull())
        .groupBy("loan_id", "borrower_id")
        .agg(F.min("opened_on").alias("opened_on"))
    )
    first30 = (
        history_borrower(history, cfg)
        .filter((F.col("dpd") >= 30) & F.col("hb").isNotNull())
        .groupBy(F.col("loan_id").alias("_f_loan"), F.col("hb").alias("_f_borrower"))
        .agg(F.min("observed_on").alias("_first30"))
    )
    j = loans.join(
        first30,
        (loans["loan_id"] == first30["_f_loan"]) & (loans["borrower_id"] == first30["_f_borrower"]),
        "left",
    )
    months = F.sequence(F.lit(0), F.lit(max_months))
    per_m = j.select(
        "opened_on", "_first30", F.explode(months).alias("months_on_book")
    ).withColumn("_day", F.date_add(F.col("opened_on"), (F.col("months_on_book") + 1) * 30))
    per_m = per_m.filter(F.col("_day") <= F.lit(horizon))
    return (
        per_m.groupBy(
            F.year("opened_on").alias("vintage_year"),
            F.month("opened_on").alias("vintage_month"),
            "months_on_book",
        )
        .agg(
            F.count(F.lit(1)).alias("loans"),
            _count_if(F.col("_first30") <= F.col("_day")).alias("ever_30_loans"),
        )
        .withColumn("ever_30_rate", F.col("ever_30_loans") / F.col("loans"))
    )


def dpd_bucket(dpd: Column) -> Column:
    """Days-past-due bucket."""
    return (
        F.when(dpd <= 0, "current")
        .when(dpd < 30, "1-29")
        .when(dpd < 60, "30-59")
        .when(dpd < 90, "60-89")
        .otherwise("90+")
    )


def dpd_bucket_roll_rates(portfolio: DataFrame, closes: DataFrame, max_pairs: int = 100_000) -> DataFrame:
    """Loans moving between DPD buckets from one closing date to the next.

    The pairs of consecutive closing dates come from the closing calendar,
    which is bounded; the loan states at both dates are joined on loan,
    borrower and date, so the join is partitioned by loan.
    """
    states = (
        portfolio.filter(F.col("borrower_id").isNotNull() & F.col("dpd").isNotNull())
        .groupBy("loan_id", "borrower_id", "close_date")
        .agg(F.max("dpd").alias("_dpd"))
        .withColumn("_bucket", dpd_bucket(F.col("_dpd")))
    )
    dates = closes.select("close_date").distinct()
    pairs = dates.select(
        F.col("close_date").alias("_c"),
        F.lag("close_date").over(Window.orderBy("close_date")).alias("_p"),
    ).filter(F.col("_p").isNotNull())
    # Consecutive pairs number fewer than the closing dates, a fixed calendar.
    pairs = bounded_broadcast(pairs, max_pairs)
    cur = states.join(pairs, states["close_date"] == pairs["_c"], "inner").select(
        "loan_id", "borrower_id", F.col("_c").alias("close_date"), F.col("_p"),
        F.col("_bucket").alias("to_bucket"),
    )
    prev = states.select(
        F.col("loan_id").alias("_pl"), F.col("borrower_id").alias("_pb"),
        F.col("close_date").alias("_pd"), F.col("_bucket").alias("from_bucket"),
    )
    moves = cur.join(
        prev,
        (cur["loan_id"] == prev["_pl"]) & (cur["borrower_id"] == prev["_pb"]) & (cur["_p"] == prev["_pd"]),
        "inner",
    )
    return moves.groupBy("close_date", "from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("loans")
    )
