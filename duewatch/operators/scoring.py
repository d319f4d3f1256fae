"""Probability that a new loan will miss its first payment.

A logistic regression learns from loans whose first payment window had ended by a
given day, and scores those opened later. It knows what was known then: the loan's
product and amount, how the application came in, and how late the applicant's
other loans were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions import normalised_text
from duewatch.operators.arrears import arrears_before
from duewatch.operators.defaults import KEY

# Products, channels and branches share so many places, however many there are.
FEATURES = 1024
KNOWN = ["product", "channel", "branch", "amount_log", "other_loans_log", "late_share", "worst_dpd_log"]


def loan_facts(fpd: DataFrame, portfolio: DataFrame, originations: DataFrame, days: DataFrame, known_until: dt.date) -> DataFrame:
    """What was known of each loan when it was opened, at the latest on ``known_until``."""
    # The snapshot that the flag was taken from depends on later days; these facts don't.
    terms = portfolio.groupBy(*KEY).agg(F.max("amount").cast("double").alias("_amount"), F.max("product").alias("product"))
    origin = originations.select("loan_id", normalised_text("channel").alias("channel"), "branch")
    asked = fpd.filter("borrower_id is not null").select(*KEY, F.least("opened_on", F.lit(known_until)).alias("applied_on"))
    arrears = arrears_before(asked, days.filter(F.col("day") < F.lit(known_until))).drop("applied_on")

    def same_loan(other: str):
        return F.col("loan.loan_id").eqNullSafe(F.col(f"{other}.loan_id")) & F.col("loan.borrower_id").eqNullSafe(F.col(f"{other}.borrower_id"))

    rows = fpd.select(*KEY, "opened_on", "first_due", "fpd").alias("loan")
    rows = rows.join(terms.alias("terms"), same_loan("terms"), "left").join(arrears.alias("arrears"), same_loan("arrears"), "left")
    rows = rows.join(origin.alias("origin"), F.col("loan.loan_id") == F.col("origin.loan_id"), "left")
    others = F.coalesce("other_loans", F.lit(0))
    return rows.select(
        "loan.*", "product", "channel", "branch", F.log1p(F.greatest(F.coalesce("_amount", F.lit(0.0)), F.lit(0.0))).alias("amount_log"),
        F.log1p(others).alias("other_loans_log"), (F.coalesce("late_loans", F.lit(0)) / F.greatest(others, F.lit(1))).alias("late_share"),
        F.log1p(F.greatest(F.coalesce("worst_dpd", F.lit(0)), F.lit(0))).alias("worst_dpd_log"),
    )


def new_loan_default_scores(facts: DataFrame, due_before: dt.date, opened_from: dt.date) -> DataFrame:
    """loan_id, borrower_id, score and fpd of loans opened from ``opened_from`` on,
    learned from those first due before ``due_before``.

    Missing and unseen values count as none of those known. With nothing to learn
    from, every score is 0.5."""
    facts = facts.withColumn("label", F.coalesce("fpd", F.lit(False)).cast("double"))
    past, new = facts.filter(F.col("first_due") < F.lit(due_before)), facts.filter(F.col("opened_on") >= F.lit(opened_from))
    if past.isEmpty():
        return new.select(*KEY, F.lit(0.5).alias("score"), "fpd")
    hasher = FeatureHasher(inputCols=KNOWN, outputCol="features", numFeatures=FEATURES)
    model = Pipeline(stages=[hasher, LogisticRegression(regParam=0.02, maxIter=50)]).fit(past.select("label", *KNOWN))
    scored = model.transform(new.select(*KEY, "fpd", *KNOWN))
    return scored.select(*KEY, vector_to_array("probability")[1].alias("score"), "fpd")
