"""Input contracts and the Parquet reader.

Inputs are read with declared schemas rather than inferred ones, so a source
system that changes a column type fails loudly at the scan instead of
producing silently different results downstream.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


INPUT_SCHEMAS: dict[str, StructType] = {
    "process_calendar": _schema(("close_date", DateType()), ("flag", StringType())),
    "product_map": _schema(("raw_product", StringType()), ("product", StringType())),
    "finance_loans": _schema(
        ("close_date", DateType()), ("borrower_id", StringType()), ("loan_id", LongType()),
        ("balance", MONEY), ("dpd", IntegerType()), ("opened_on", DateType()),
        ("scheduled_first_due", IntegerType()), ("amount", MONEY),
    ),
    "card_accounts": _schema(
        ("close_date", DateType()), ("borrower_id", StringType()), ("loan_id", StringType()),
        ("balance", MONEY), ("dpd", IntegerType()), ("opened_on", DateType()),
        ("scheduled_first_due", DateType()), ("credit_limit", MONEY),
    ),
    "instalment_loans": _schema(
        ("close_date", DateType()), ("borrower_id", StringType()), ("loan_id", StringType()),
        ("balance", MONEY), ("dpd", IntegerType()), ("opened_on", DateType()),
        ("scheduled_first_due", DateType()), ("product", StringType()), ("amount", MONEY),
    ),
    "delinquency_history": _schema(
        ("observed_on", DateType()), ("loan_id", LongType()), ("borrower_id", StringType()),
        ("current_borrower_id", StringType()), ("product", StringType()), ("dpd", IntegerType()),
        ("next_due", DateType()), ("opened_on", DateType()), ("credit_status", StringType()),
        ("balance", MONEY), ("past_due_amount", MONEY),
    ),
    "loan_originations": _schema(
        ("loan_id", LongType()), ("applied_on", DateType()), ("channel", StringType()), ("branch", StringType()),
    ),
}

# The tables that a batch run reads.
RUN_TABLES = (
    "process_calendar", "product_map", "finance_loans", "card_accounts", "instalment_loans", "delinquency_history",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, ``<folder>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The six inputs of a run, as lazy DataFrames."""

    calendar: DataFrame
    product_map: DataFrame
    finance_loans: DataFrame
    cards: DataFrame
    instalment_loans: DataFrame
    history: DataFrame
    source: str = ""

    def with_history(self, history: DataFrame) -> "Inputs":
        return replace(self, history=history)

    def history_before(self, day: dt.date | None) -> "Inputs":
        """History cut at a run date: only rows observed before ``day``."""
        if day is None:
            return self
        return replace(self, history=self.history.filter(F.col("observed_on") < F.lit(day)))


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Reads the six input tables of a data set folder."""
    return Inputs(
        calendar=read_table(spark, folder, "process_calendar"),
        product_map=read_table(spark, folder, "product_map"),
        finance_loans=read_table(spark, folder, "finance_loans"),
        cards=read_table(spark, folder, "card_accounts"),
        instalment_loans=read_table(spark, folder, "instalment_loans"),
        history=read_table(spark, folder, "delinquency_history"),
        source=folder.rstrip("/"),
    )
