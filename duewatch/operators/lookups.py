"""Closing calendar and product lookup.

Both lookups are fixed-size reference tables (a process calendar and a
product map that do not grow with the portfolio). They are broadcast only
after their row count has been checked against ``RunConfig.broadcast_max_rows``;
above that bound the joins fall back to a regular shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.config import RunConfig
from duewatch.functions import normalised_text

# History rows that one task sorts and groups in memory.
TASK_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the table turns out to be.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def task_count(table: DataFrame) -> int:
    """Parts for a shuffle of the rows of ``table``, of about ``TASK_ROWS`` each.

    Spark sizes parts by their compressed bytes, of which short rows have so few that
    one task gets many millions. The count is cheap for a table read from files: it
    takes their footers only.
    """
    return max(1, -(-table.count() // TASK_ROWS))


def closing_dates(calendar: DataFrame, cfg: RunConfig) -> DataFrame:
    """Process dates flagged as closings, from the calendar start up to (not
    including) the run date. A date listed under both closing flags stays
    listed twice, exactly as in the calendar."""
    return calendar.filter(
        F.col("flag").isin(list(cfg.calendar_flags))
        & (F.col("close_date") >= F.lit(cfg.calendar_start))
        & (F.col("close_date") < F.lit(cfg.as_of))
    ).select("close_date")


def calendar_double_flags(closes: DataFrame) -> DataFrame:
    """Closing dates listed more than once; each extra listing multiplies the
    snapshots taken on that date."""
    return (
        closes.groupBy("close_date")
        .agg(F.count(F.lit(1)).alias("listings"))
        .filter(F.col("listings") > 1)
    )


def product_lookup(product_map: DataFrame) -> DataFrame:
    """Product map keyed by the normalised raw name: ``name_key -> product``.

    Two raw names that normalise to the same key with the same family collapse
    into one entry, so the lookup never multiplies the rows it is joined to.
    """
    return product_map.select(
        normalised_text("raw_product").alias("name_key"), F.col("product").alias("family")
    ).distinct()


def map_products(df: DataFrame, column: str, lookup: DataFrame, out: str = "product") -> DataFrame:
    """Replaces the raw name in ``column`` with its family, named ``out``; NULL
    when the raw name is NULL or has no family. Case and outer spaces are
    ignored; tabs, inner spaces and accents must match exactly."""
    keyed = df.withColumn("_name_key", normalised_text(column))
    joined = keyed.join(lookup, keyed["_name_key"] == lookup["name_key"], "left")
    return joined.drop(column, "_name_key", "name_key").withColumnRenamed("family", out)


def product_families(instalment_loans: DataFrame, lookup: DataFrame) -> DataFrame:
    """Family of every distinct raw instalment product name (NULL included)."""
    names = instalment_loans.select(F.col("product").alias("raw_product")).distinct()
    keyed = names.withColumn("_name_key", normalised_text("raw_product"))
    return keyed.join(lookup, keyed["_name_key"] == lookup["name_key"], "left").select(
        "raw_product", F.col("family").alias("product")
    )


def unmapped_products(instalment_loans: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw instalment product names without a family, with their volume.

    Aggregation runs first on the normalised name (a few hundred groups at
    most, partially aggregated map-side), and only the aggregate meets the
    lookup.
    """
    per_name = instalment_loans.groupBy(normalised_text("product").alias("name_key")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("loan_id").alias("loan_count"),
    )
    return per_name.join(lookup, "name_key", "left_anti").select("name_key", "row_count", "loan_count")
