"""Streaming versions of the history-driven results."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import RunConfig
from duewatch.functions import normalised_text, parse_long
from duewatch.operators import never_pay
from duewatch.operators.lookups import task_count
from duewatch.plans.pipeline import EarlyDefaultRun
from duewatch.sources import RUN_TABLES, Inputs, read_inputs
from duewatch.streaming.incremental import BUCKET, BucketedView, bucket_of, new_view

HISTORY_COLUMNS = [
    "observed_on", "loan_id", "borrower_id", "current_borrower_id", "product", "dpd",
    "next_due", "opened_on", "credit_status", "balance", "past_due_amount",
]


def _restricted(inputs: Inputs, history: DataFrame, buckets: list[int], n: int) -> Inputs:
    """The inputs of the given loan buckets: snapshots by their parsed loan id,
    the landed history as given, the calendar and product map whole."""
    def keep(df: DataFrame, loan: F.Column) -> DataFrame:
        return df.filter(bucket_of(loan, n).isin(buckets))

    return dataclasses.replace(
        inputs,
        finance_loans=keep(inputs.finance_loans, F.col("loan_id").cast("bigint")),
        cards=keep(inputs.cards, parse_long("loan_id")),
        instalment_loans=keep(inputs.instalment_loans, parse_long("loan_id")),
        history=history,
    )


def latest_observation_view(
    spark: SparkSession, cfg: RunConfig, source: str | None = None, buckets: int | None = None
) -> BucketedView:
    return new_view(
        spark, "latest-observation", lambda _: lambda history, touched: never_pay.latest_observation(history, cfg), source, buckets,
        settings=cfg.fingerprint(),
    )


def stage_view(
    spark: SparkSession, folder: str, stage: str, cfg: RunConfig, source: str | None = None, buckets: int | None = None
) -> BucketedView:
    """Any stage of the batch run, maintained per bucket against the
    snapshot tables of ``folder``."""
    inputs = read_inputs(spark, folder)

    def for_buckets(n: int):
        return lambda history, touched: EarlyDefaultRun(_restricted(inputs, history, touched, n), cfg).stage(stage)

    tables = tuple(name for name in RUN_TABLES if name != "delinquency_history")
    return new_view(spark, stage.replace("_", "-"), for_buckets, source, buckets, tables=tables, settings=cfg.fingerprint())


def daily_late_loans_view(spark: SparkSession, source: str | None = None, buckets: int | None = None) -> BucketedView:
    """Per bucket: late loans and rows per day and product. Loan ids of
    different buckets are disjoint, so the distinct counts add up."""
    def for_buckets(n: int):
        def compute(history: DataFrame, _: list[int]) -> DataFrame:
            h = history.withColumn(BUCKET, bucket_of(F.col("loan_id"), n))
            return h.groupBy(BUCKET, "observed_on", normalised_text("product").alias("product_key")).agg(
                F.countDistinct(F.when(F.col("dpd") > 0, F.col("loan_id"))).alias("late_loans"),
                F.count(F.lit(1)).alias("row_count"),
            )

        return compute

    def finish(rows: DataFrame) -> DataFrame:
        return rows.groupBy("observed_on", "product_key").agg(
            F.sum("late_loans").cast("bigint").alias("late_loans"),
            F.sum("row_count").cast("bigint").alias("row_count"),
        )

    return new_view(spark, "daily-late-loans", for_buckets, source, buckets, finish)


def history_dedup_view(spark: SparkSession, source: str | None = None, buckets: int | None = None) -> BucketedView:
    """Each distinct history row once (NULLs compare equal), partitioned by bucket.

    Rows are shuffled once, by bucket and part of it, so that a task writes few files."""
    def for_buckets(n: int):
        def compute(history: DataFrame, touched: list[int]) -> DataFrame:
            tasks = 2 * task_count(history)  # these rows have all columns
            part = F.pmod(F.hash("loan_id"), F.lit(-(-4 * tasks // len(touched))))
            rows = history.select(*HISTORY_COLUMNS, bucket_of(F.col("loan_id"), n).alias(BUCKET), part.alias("_part"))
            return rows.repartition(tasks, BUCKET, "_part").distinct().drop("_part")

        return compute

    return new_view(spark, "history-dedup", for_buckets, source, buckets, lambda rows: rows.select(HISTORY_COLUMNS))
