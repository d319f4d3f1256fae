"""Connected components, and borrower rings: borrowers linked through shared loans.

Components are found by alternating large-star and small-star steps, which
shorten every chain by a constant factor a round: the rounds grow with the
logarithm of the longest chain, and there is no limit on them. A step is one
minimum per vertex and one join with it, so a vertex with very many neighbours
is combined before the shuffle and split by adaptive execution in the join.
Each round is written as a table to the shared checkpoint folder, which bounds the
work that a lost executor has to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.plans.store import shared_work_dir, written


def connected_components(links: DataFrame, on_round=None) -> DataFrame:
    """The component of every vertex that has a link to another one.

    ``links`` has two columns of one ordered type, a link in each row, in any
    direction and any number of times; rows with a null are left out. Returns
    ``vertex`` and ``component``, the smallest vertex reachable. ``on_round`` is
    called once a round.
    """
    one, other = (F.col(f"`{c}`") for c in links.columns)
    # Links point from the larger to the smaller vertex.
    links = links.select(F.greatest(one, other).alias("v"), F.least(one, other).alias("m"), (one != other).alias("_apart"))
    links = written(links.filter("_apart").select("v", "m").distinct())
    before = None
    while before != (now := _digest(links)):
        before = now
        links = written(_small_star(_large_star(links)))
        if on_round:
            on_round()
    roots = links.select(F.col("m").alias("vertex"), F.col("m").alias("component")).distinct()
    return links.select(F.col("v").alias("vertex"), F.col("m").alias("component")).union(roots)


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "m"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Links the larger neighbours of every vertex to its smallest neighbour or itself."""
    both = links.union(links.select("m", "v"))
    least = both.groupBy("v").agg(F.min("m").alias("_least"))
    joined = both.join(least, "v").filter("m > v")
    return joined.select(F.col("m").alias("v"), F.least("v", "_least").alias("m"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links every vertex and its smaller neighbours to the smallest of them."""
    links = links.distinct()
    least = links.groupBy("v").agg(F.min("m").alias("_least"))
    moved = links.join(least, "v").filter("m != _least").select(F.col("m").alias("v"), F.col("_least").alias("m"))
    return moved.union(least.select("v", "_least")).distinct()


def linked_borrower_groups(portfolio: DataFrame) -> DataFrame:
    """One row per borrower in a group of two or more borrowers: the group id
    (its smallest borrower id), its number of borrowers and of distinct loans."""
    shared_work_dir(portfolio.sparkSession)  # makes sure a checkpoint folder is set
    edges = (
        portfolio.filter(F.col("borrower_id").isNotNull() & F.col("loan_id").isNotNull())
        .select("loan_id", "borrower_id")
        .distinct()
        .checkpoint()
    )
    # All borrowers of a loan are linked to its smallest one.
    first = edges.groupBy("loan_id").agg(F.min("borrower_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    links = edges.join(first.filter("_n > 1"), "loan_id").select("_first", "borrower_id")
    labels = connected_components(links).select(F.col("vertex").alias("borrower_id"), F.col("component").alias("group_id"))
    # A loan belongs to the group of any of its borrowers.
    loans = first.join(labels.withColumnRenamed("borrower_id", "_first"), "_first").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("loan_count")
    )
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).join(loans, "group_id")
    return labels.join(sizes, "group_id").select("borrower_id", "group_id", "group_size", "loan_count")


def ring_exposure(groups: DataFrame, report: DataFrame) -> DataFrame:
    """Early default exposure of each linked borrower group.

    One row per group: its borrowers, the distinct report loans of its
    borrowers, how many of them defaulted on the first payment or are
    never-pay, and the balance of the flagged report rows. Report rows are
    joined to the group members on the borrower (adaptive execution splits a
    borrower holding many loans across tasks), then reduced per group and
    loan so a loan shared inside a group counts once.
    """
    members = groups.select("borrower_id", "group_id", "group_size")
    rows = report.filter(F.col("borrower_id").isNotNull()).select(
        "borrower_id", "loan_id", "fpd", "never_pay", "balance"
    )
    flagged = F.coalesce(F.col("fpd"), F.lit(False)) | F.coalesce(F.col("never_pay"), F.lit(False))
    per_loan = rows.join(members, "borrower_id").groupBy("group_id", "group_size", "loan_id").agg(
        F.max(F.coalesce(F.col("fpd"), F.lit(False))).alias("_fpd"),
        F.max(F.coalesce(F.col("never_pay"), F.lit(False))).alias("_np"),
        F.sum(F.when(flagged, F.col("balance"))).alias("_balance"),
    )

    def count_if(c: str):
        return F.sum(F.when(F.col(c), 1).otherwise(0)).cast("bigint")

    return per_loan.groupBy("group_id", "group_size").agg(
        F.count(F.lit(1)).alias("loans"),
        count_if("_fpd").alias("fpd_loans"),
        count_if("_np").alias("never_pay_loans"),
        F.sum(F.when(F.col("_fpd") | F.col("_np"), 1).otherwise(0)).cast("bigint").alias("flagged_loans"),
        F.sum("_balance").cast("decimal(28,2)").alias("flagged_balance"),
    )
