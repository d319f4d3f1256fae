"""Data quality checks on the inputs and on the stages they feed.

Each check is a single aggregation keyed so that no group can collect a
large share of the rows (every key holds the loan id, or the aggregation is a
plain count/min/max that Spark combines map-side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.config import RunConfig
from duewatch.functions import clean_long, parse_long, yyyymmdd_to_date
from duewatch.operators.defaults import history_borrower
from duewatch.operators.lookups import task_count


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _column_checks(df: DataFrame, table: str, checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """``checks``: (column name, is-null test, is-invalid test). One pass over
    ``df``, then one output row per checked column."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for i, (_, is_null, is_invalid) in enumerate(checks):
        aggs.append(_count_if(is_null).alias(f"n{i}"))
        aggs.append(_count_if(is_invalid).alias(f"i{i}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{name}', n{i}, i{i}" for i, (name, _, _) in enumerate(checks))
    long = wide.selectExpr(
        "total_rows", f"stack({len(checks)}, {stack}) as (column_name, null_rows, invalid_rows)"
    )
    return long.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.coalesce(F.col("null_rows"), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.col("invalid_rows"), F.lit(0)).cast("bigint").alias("invalid_rows"),
    )


def input_validation(
    finance: DataFrame,
    cards: DataFrame,
    instalments: DataFrame,
    history: DataFrame,
    lookup: DataFrame,
    cfg: RunConfig,
) -> DataFrame:
    """NULL and unusable values in the key, date and count columns the run
    depends on: unreadable borrower and loan ids, negative DPD, unreal
    yyyyMMdd first due dates and product names without a family."""
    junk = cfg.junk_characters
    never = F.lit(False)

    def null(c: str) -> Column:
        return F.col(c).isNull()

    def bad_id(c: str, strip: bool = True) -> Column:
        read = clean_long(c, junk) if strip else parse_long(c)
        return F.col(c).isNotNull() & read.isNull()

    def bad_dpd(c: str = "dpd") -> Column:
        return F.col(c) < 0

    fin = _column_checks(finance, "finance_loans", [
        ("borrower_id", null("borrower_id"), bad_id("borrower_id", strip=False)),
        ("dpd", null("dpd"), bad_dpd()),
        ("opened_on", null("opened_on"), never),
        ("scheduled_first_due", null("scheduled_first_due"),
         F.col("scheduled_first_due").isNotNull() & yyyymmdd_to_date("scheduled_first_due").isNull()),
    ])
    card = _column_checks(cards, "card_accounts", [
        ("borrower_id", null("borrower_id"), bad_id("borrower_id")),
        ("dpd", null("dpd"), bad_dpd()),
        ("opened_on", null("opened_on"), never),
        ("scheduled_first_due", null("scheduled_first_due"), never),
        ("loan_id", null("loan_id"), bad_id("loan_id", strip=False)),
    ])
    keyed = instalments.withColumn("_name_key", F.upper(F.trim("product")))
    with_family = keyed.join(lookup, keyed["_name_key"] == lookup["name_key"], "left")
    inst = _column_checks(with_family, "instalment_loans", [
        ("borrower_id", null("borrower_id"), bad_id("borrower_id")),
        ("dpd", null("dpd"), bad_dpd()),
        ("opened_on", null("opened_on"), never),
        ("scheduled_first_due", null("scheduled_first_due"), never),
        ("loan_id", null("loan_id"), bad_id("loan_id", strip=False)),
        ("product", null("product"), F.col("product").isNotNull() & F.col("family").isNull()),
    ])
    hist = _column_checks(history, "delinquency_history", [
        ("borrower_id", null("borrower_id"), bad_id("borrower_id")),
        ("current_borrower_id", null("current_borrower_id"), bad_id("current_borrower_id")),
        ("dpd", null("dpd"), bad_dpd()),
        ("next_due", null("next_due"), never),
        ("opened_on", null("opened_on"), never),
    ])
    return fin.unionByName(card).unionByName(inst).unionByName(hist)


def snapshot_quarantine(
    finance: DataFrame,
    cards: DataFrame,
    instalments: DataFrame,
    closes: DataFrame,
    families: DataFrame,
    inferred: DataFrame,
    cfg: RunConfig,
) -> DataFrame:
    """Snapshot rows on closing dates (each input row once) that the portfolio
    cannot use, with the first reason found: borrower, loan, product or
    first_due."""
    days = closes.select("close_date").distinct()

    def cohort(df: DataFrame) -> DataFrame:
        return df.filter(F.col("opened_on") >= F.lit(cfg.opened_from)).join(days, "close_date", "left_semi")

    def reasons(borrower: Column, loan: Column, product_ok: Column, first_due: Column) -> Column:
        return (
            F.when(borrower.isNull(), "borrower")
            .when(loan.isNull(), "loan")
            .when(~product_ok, "product")
            .when(first_due.isNull(), "first_due")
        )

    fin = cohort(finance).select(
        F.lit("finance_loans").alias("source"), "close_date",
        F.col("borrower_id").alias("raw_borrower_id"),
        F.col("loan_id").cast("string").alias("raw_loan_id"),
        reasons(parse_long("borrower_id"), F.col("loan_id"), F.lit(True),
                yyyymmdd_to_date("scheduled_first_due")).alias("reason"),
    )
    inf = inferred.select(
        F.col("loan_id").alias("_i_loan"), F.col("borrower_id").alias("_i_borrower"),
        F.col("first_due").alias("_i_first_due"),
    )
    c = cohort(cards).withColumn("_b", clean_long("borrower_id", cfg.junk_characters)) \
        .withColumn("_l", parse_long("loan_id"))
    c = c.join(inf, (c["_l"] == inf["_i_loan"]) & (c["_b"] == inf["_i_borrower"]), "left")
    card = c.select(
        F.lit("card_accounts").alias("source"), "close_date",
        F.col("borrower_id").alias("raw_borrower_id"),
        F.col("loan_id").alias("raw_loan_id"),
        reasons(F.col("_b"), F.col("_l"), F.lit(True), F.col("_i_first_due")).alias("reason"),
    )
    fam = families.filter(F.col("raw_product").isNotNull()).select(
        F.col("raw_product").alias("_f_raw"), F.col("product").alias("_f_family")
    )
    i = cohort(instalments)
    i = i.join(fam, i["product"] == fam["_f_raw"], "left")
    inst = i.select(
        F.lit("instalment_loans").alias("source"), "close_date",
        F.col("borrower_id").alias("raw_borrower_id"),
        F.col("loan_id").alias("raw_loan_id"),
        reasons(clean_long("borrower_id", cfg.junk_characters), parse_long("loan_id"),
                F.col("_f_family").isNotNull(), F.col("scheduled_first_due")).alias("reason"),
    )
    return fin.unionByName(card).unionByName(inst).filter(F.col("reason").isNotNull())


def clean_borrower_ids(
    finance: DataFrame, cards: DataFrame, instalments: DataFrame, history: DataFrame, cfg: RunConfig
) -> DataFrame:
    """Integer borrower id of each distinct raw borrower id, per source rule
    (finance ids are read without removing junk characters)."""
    def ids(df: DataFrame, table: str, strip: bool) -> DataFrame:
        raw = df.select(F.col("borrower_id").alias("raw_id")).filter(F.col("raw_id").isNotNull()).distinct()
        read = clean_long("raw_id", cfg.junk_characters) if strip else parse_long("raw_id")
        return raw.select(F.lit(table).alias("table_name"), "raw_id", read.alias("borrower_id"))

    return (
        ids(finance, "finance_loans", False)
        .unionByName(ids(cards, "card_accounts", True))
        .unionByName(ids(instalments, "instalment_loans", True))
        .unionByName(ids(history, "delinquency_history", True))
    )


def invalid_first_due_dates(finance: DataFrame) -> DataFrame:
    """Finance loans whose yyyyMMdd first due date is not a real day."""
    bad = finance.filter(
        F.col("scheduled_first_due").isNotNull() & yyyymmdd_to_date("scheduled_first_due").isNull()
    )
    return bad.groupBy("loan_id", "scheduled_first_due").agg(F.count(F.lit(1)).alias("row_count"))


def cards_without_inferred_due(portfolio: DataFrame, cfg: RunConfig) -> DataFrame:
    """Card loans with no first due date inferred from history."""
    rows = portfolio.filter((F.col("product") == cfg.card_product) & F.col("first_due").isNull())
    return rows.groupBy("loan_id", "borrower_id").agg(F.count(F.lit(1)).alias("row_count"))


def card_due_date_mismatch(portfolio: DataFrame, cfg: RunConfig) -> DataFrame:
    """Card loans whose first due date in history differs from the schedule."""
    rows = portfolio.filter(
        (F.col("product") == cfg.card_product)
        & F.col("first_due").isNotNull()
        & F.col("scheduled_first_due").isNotNull()
        & (F.col("first_due") != F.col("scheduled_first_due"))
    )
    return rows.select(
        "loan_id", "borrower_id", "scheduled_first_due", "first_due",
        F.datediff("first_due", "scheduled_first_due").alias("gap_days"),
    ).distinct()


def history_duplicate_observations(history: DataFrame) -> DataFrame:
    """History days recorded more than once for one loan and raw borrower."""
    return (
        history.groupBy("loan_id", "borrower_id", "observed_on")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            # A few values a day; counting them as a set needs no further shuffle.
            F.size(F.collect_set("dpd")).cast("bigint").alias("dpd_values"),
            F.min("dpd").alias("min_dpd"),
            F.max("dpd").alias("max_dpd"),
        )
        .filter(F.col("row_count") > 1)
    )


def history_gaps(history: DataFrame, cfg: RunConfig) -> DataFrame:
    """Loans whose daily history misses days inside its observed span."""
    h = history_borrower(history, cfg).filter(F.col("hb").isNotNull())
    # Dealt out by loan and borrower once, for both the distinct days and their count.
    days = h.select("loan_id", "hb", "observed_on").repartition(task_count(history), "loan_id", "hb").distinct()
    per = days.groupBy("loan_id", F.col("hb").alias("borrower_id")).agg(
        F.min("observed_on").alias("first_observed_on"),
        F.max("observed_on").alias("last_observed_on"),
        F.count(F.lit(1)).alias("observed_days"),
    )
    missing = (
        F.datediff("last_observed_on", "first_observed_on").cast("bigint") + 1 - F.col("observed_days")
    )
    return per.withColumn("missing_days", missing).filter(F.col("missing_days") > 0)


def latest_status_ties(latest: DataFrame) -> DataFrame:
    """Loans with more than one distinct latest (day, DPD, status)."""
    return (
        latest.select("loan_id", "borrower_id", "last_observed_on", "latest_dpd", "credit_status")
        .distinct()
        .groupBy("loan_id", "borrower_id")
        .agg(F.count(F.lit(1)).alias("status_count"))
        .filter(F.col("status_count") > 1)
    )


def snapshots_without_history(portfolio: DataFrame, latest: DataFrame) -> DataFrame:
    """Portfolio loans that no latest observation matches."""
    keys = portfolio.filter(F.col("borrower_id").isNotNull()).select(
        "loan_id", "borrower_id", "product"
    ).distinct()
    seen = latest.select("loan_id", "borrower_id").distinct()
    return keys.join(seen, ["loan_id", "borrower_id"], "left_anti")


def borrower_transfers(history: DataFrame, cfg: RunConfig) -> DataFrame:
    """History rows whose borrower differs from the current borrower."""
    h = history.select(
        "loan_id", "observed_on",
        clean_long("borrower_id", cfg.junk_characters).alias("borrower_id"),
        clean_long("current_borrower_id", cfg.junk_characters).alias("current_borrower_id"),
    ).filter(
        F.col("borrower_id").isNotNull()
        & F.col("current_borrower_id").isNotNull()
        & (F.col("borrower_id") != F.col("current_borrower_id"))
    )
    return h.groupBy("loan_id", "borrower_id", "current_borrower_id").agg(
        F.min("observed_on").alias("first_seen_on"),
        F.max("observed_on").alias("last_seen_on"),
        F.count(F.lit(1)).alias("row_count"),
    )


def co_borrowed_loans(portfolio: DataFrame) -> DataFrame:
    """Loans carried under more than one borrower."""
    pairs = portfolio.filter(F.col("borrower_id").isNotNull()).groupBy("loan_id", "borrower_id").agg(
        F.max("product").alias("product")
    )
    return (
        pairs.groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("borrower_count"), F.max("product").alias("product"))
        .filter(F.col("borrower_count") > 1)
    )


def snapshot_history_reconciliation(portfolio: DataFrame, history: DataFrame, closes: DataFrame, cfg: RunConfig) -> DataFrame:
    """Loans on which snapshots and history disagree on a closing date.

    Both sides are stacked and grouped once, so each is reduced before the only
    shuffle. Loans from before the cohort may lack snapshots, those rows are no issue."""
    key = ["close_date", "loan_id", "borrower_id"]
    snapshots = portfolio.select(*key, F.col("dpd").alias("snapshot_dpd"), F.lit(True).alias("in_snapshots"))
    closing_days = history.join(closes, F.col("observed_on") == F.col("close_date"), "left_semi")
    observed = history_borrower(closing_days, cfg).select(
        F.col("observed_on").alias("close_date"), "loan_id", F.col("hb").alias("borrower_id"), F.col("dpd").alias("history_dpd"),
        F.lit(True).alias("in_history"), (F.col("opened_on") >= F.lit(cfg.opened_from)).alias("in_cohort"),
    )
    both = snapshots.unionByName(observed, allowMissingColumns=True).filter("loan_id is not null and borrower_id is not null")
    loans = both.groupBy(*key).agg(
        F.max("snapshot_dpd").cast("int").alias("snapshot_dpd"), F.max("history_dpd").cast("int").alias("history_dpd"),
        *(F.coalesce(F.bool_or(name), F.lit(False)).alias(name) for name in ("in_snapshots", "in_history", "in_cohort")),
    )
    issue = (
        F.when(~F.col("in_history"), "no_history")
        .when(~F.col("in_snapshots"), F.when(F.col("in_cohort"), "no_snapshot"))
        .when(~F.col("snapshot_dpd").eqNullSafe(F.col("history_dpd")), "dpd_differs")
    )
    return loans.select(*key, issue.alias("issue"), "snapshot_dpd", "history_dpd").filter("issue is not null")
