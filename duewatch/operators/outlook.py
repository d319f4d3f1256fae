"""Who stacks loans, which branches run too high, and where the portfolio is going."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.operators.analytics import dpd_bucket
from duewatch.operators.defaults import KEY
from duewatch.operators.lookups import bounded_broadcast

BUCKETS = ("current", "1-29", "30-59", "60-89", "90+")


def stacked_loans(portfolio: DataFrame, fpd: DataFrame, span_days: int = 30) -> DataFrame:
    """Borrowers who opened two or more loans within ``span_days``, with the span in
    which they opened most (the earliest of equals).

    Loans are first added up by borrower and day, so the spans of a borrower go
    over days, however many loans there are."""
    loans = portfolio.filter("loan_id is not null and borrower_id is not null").groupBy(*KEY).agg(
        F.min("opened_on").alias("day"), F.max("amount").alias("amount")
    )
    missed = fpd.filter("fpd").select(*KEY, F.lit(1).alias("_missed")).distinct()
    days = loans.join(missed, KEY, "left").groupBy("borrower_id", "day").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("amount"), F.count("_missed").alias("fpd_loans")
    )
    in_span = Window.partitionBy("borrower_id").orderBy(F.unix_date("day")).rangeBetween(0, span_days - 1)
    spans = days.select(
        "borrower_id", F.col("day").alias("first_opened_on"), F.max("day").over(in_span).alias("last_opened_on"),
        F.sum("loans").over(in_span).alias("loans"), F.coalesce(F.sum("amount").over(in_span), F.lit(0)).cast("decimal(28,2)").alias("amount"),
        F.sum("fpd_loans").over(in_span).alias("fpd_loans"),
    ).filter("loans > 1")
    place = F.row_number().over(Window.partitionBy("borrower_id").orderBy(F.col("loans").desc(), "first_opened_on"))
    return spans.withColumn("_place", place).filter("_place = 1").drop("_place")


def branch_default_alerts(fpd: DataFrame, originations: DataFrame, tolerated: float = 1.5, alarm: float = 4.0) -> DataFrame:
    """Branches whose first payment defaults add up to too many for their size.

    What a branch has above ``tolerated`` times its expected number of a month is
    carried on to its next one (a cumulative sum that never falls below 0). From
    ``alarm`` on it is an alert; ``since`` is the month in which the sum last rose
    from 0."""
    branches = originations.filter("branch is not null").select("loan_id", "branch")
    month = ["report_year", "report_month"]
    counts = fpd.join(branches, "loan_id").groupBy("branch", *month).agg(F.count(F.lit(1)).alias("loans"), F.count(F.when(F.col("fpd"), 1)).alias("fpd_loans"))
    everywhere = Window.partitionBy(*month)
    share = F.sum("fpd_loans").over(everywhere) / F.sum("loans").over(everywhere)
    rows = counts.withColumn("expected_loans", F.col("loans") * share)
    # One entry for each month of a branch.
    months = rows.groupBy("branch").agg(F.sort_array(F.collect_list(F.struct(*month, "loans", "fpd_loans", "expected_loans"))).alias("_months"))
    entry_type = "struct<report_year:int,report_month:int,loans:bigint,fpd_loans:bigint,expected_loans:double>"
    start = F.struct(
        F.lit(0.0).alias("excess"), F.lit(None).cast("date").alias("since"),
        F.array().cast(f"array<struct<month:{entry_type},excess:double,since:date>>").alias("rows"),
    )

    def add(state, entry):
        excess = F.greatest(F.round(state["excess"] + entry["fpd_loans"] - tolerated * entry["expected_loans"], 6), F.lit(0.0))
        since = F.when(excess > 0, F.coalesce(state["since"], F.make_date(entry["report_year"], entry["report_month"], F.lit(1))))
        row = F.struct(entry.alias("month"), excess.alias("excess"), since.alias("since"))
        return F.struct(excess.alias("excess"), since.alias("since"), F.concat(state["rows"], F.array(row)).alias("rows"))

    added = months.select("branch", F.explode(F.aggregate("_months", start, add, lambda state: state["rows"])).alias("_row"))
    return added.select("branch", "_row.month.*", "_row.excess", (F.col("_row.excess") >= alarm).alias("alert"), "_row.since")


def bucket_forecast(portfolio: DataFrame, roll_rates: DataFrame, months: int = 12) -> DataFrame:
    """Expected loans in each DPD bucket over the next months, if loans go on moving
    between buckets as they did on average."""
    states = portfolio.filter("borrower_id is not null and dpd is not null").groupBy("close_date", *KEY).agg(dpd_bucket(F.max("dpd")).alias("bucket"))
    counts = states.groupBy("close_date", "bucket").agg(F.count(F.lit(1)).alias("n"))
    # A row for each bucket, and one for each pair of buckets: 30 at most.
    latest = counts.groupBy("bucket").agg(F.max_by("n", "close_date").alias("n"), F.max("close_date").alias("day")).collect()
    moves = roll_rates.groupBy("from_bucket", "to_bucket").agg(F.sum("loans").alias("n")).collect()
    last = max((row.day for row in latest), default=None)
    loans = {bucket: float(sum(row.n for row in latest if row.bucket == bucket and row.day == last)) for bucket in BUCKETS}
    leaving = {bucket: sum(row.n for row in moves if row.from_bucket == bucket) for bucket in BUCKETS}
    chance = {(row.from_bucket, row.to_bucket): row.n / leaving[row.from_bucket] for row in moves}
    chance |= {(bucket, bucket): 1.0 for bucket in BUCKETS if not leaving[bucket]}
    rows = []
    for month in range(1, months + 1):
        loans = {to: sum(n * chance.get((bucket, to), 0.0) for bucket, n in loans.items()) for to in BUCKETS}
        rows += [(month, bucket, n) for bucket, n in loans.items()]
    return portfolio.sparkSession.createDataFrame(rows, "months_ahead int, bucket string, expected_loans double")


def borrower_summaries(portfolio: DataFrame, size_log2: int = 14) -> DataFrame:
    """A Theta sketch of the borrowers of each closing date, of bounded size."""
    rows = portfolio.filter("borrower_id is not null")
    return rows.groupBy("close_date").agg(F.theta_sketch_agg("borrower_id", F.lit(size_log2)).alias("borrowers"))


def borrower_retention(summaries: DataFrame, max_dates: int = 10_000) -> DataFrame:
    """Borrowers that any two closing dates have in common, by their sketches alone.

    The result has a row for each pair of dates, of which a calendar has few."""
    later = bounded_broadcast(summaries.select(F.col("close_date").alias("later_close"), F.col("borrowers").alias("_later")), max_dates)
    pairs = summaries.withColumnRenamed("close_date", "earlier_close").join(later, F.col("earlier_close") < F.col("later_close"))
    shared = F.theta_sketch_estimate(F.theta_intersection("borrowers", "_later"))
    return pairs.select("earlier_close", "later_close", shared.cast("bigint").alias("shared_borrowers"))
