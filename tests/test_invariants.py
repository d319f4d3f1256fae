"""Properties every run must keep."""

from pyspark.sql import functions as F

from duewatch import EarlyDefaultRun, RunConfig, jobs, read_inputs
from helpers import rows


def test_unique_per_key(spark, sf0001, odd):
    for folder in (sf0001, odd):
        run = EarlyDefaultRun(read_inputs(spark, folder))
        for stage in ("first_payment_default", "never_pay_report", "first_payment_window", "payment_evidence"):
            df = run.stage(stage)
            dup = df.groupBy("loan_id", "borrower_id").count().filter(F.col("count") > 1).count()
            assert dup == 0, stage


def test_independent_of_partitioning(spark, odd):
    expected = None
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        got = rows(EarlyDefaultRun(read_inputs(spark, odd)).stage("early_default_report").toPandas())
        expected = expected or got
        assert got == expected
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_larger_tolerance_never_removes_a_flag(spark, sf0001):
    flagged = []
    for tol in (0, 15, 30):
        run = EarlyDefaultRun(read_inputs(spark, sf0001), RunConfig(tolerance_days=tol))
        flagged.append({(r.loan_id, r.borrower_id) for r in run.stage("never_pay_report").filter("never_pay").collect()})
    assert flagged[0] <= flagged[1] <= flagged[2]


def test_sweep_matches_recomputed_reports(spark, odd):
    sweep = {r.tolerance_days: r.never_pay_loans for r in jobs.never_pay_tolerance_sweep(spark, odd).collect()}
    assert sorted(sweep) == list(range(31))
    assert all(sweep[t] <= sweep[t + 1] for t in range(30))
    for tol in (0, 7, 15, 30):
        run = EarlyDefaultRun(read_inputs(spark, odd), RunConfig(tolerance_days=tol))
        assert run.stage("never_pay_report").filter("never_pay").count() == sweep[tol]


def test_plans_stay_in_the_jvm(spark, sf0001):
    run = EarlyDefaultRun(read_inputs(spark, sf0001))
    for stage in ("early_default_report", "never_pay_report", "second_payment_default"):
        plan = run.stage(stage)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (stage, bad)


def test_history_filters_reach_the_scan(spark, sf0001):
    run = EarlyDefaultRun(read_inputs(spark, sf0001))
    plan = run.stage("first_payment_window")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(dpd,0)" in plan
    plan = run.stage("card_first_due_inference")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(observed_on,2023-01-01)" in plan
