"""Queries without reference SQL, against brute-force versions."""

from collections import defaultdict

import numpy as np
import pandas as pd

from duewatch import EarlyDefaultRun, jobs, read_inputs
from duewatch.sources import read_table


def test_approx_borrowers_within_five_percent(spark, sf0001, odd):
    for folder in (sf0001, odd):
        got = jobs.approx_borrowers_by_month(spark, folder).toPandas()
        port = EarlyDefaultRun(read_inputs(spark, folder)).stage("portfolio").toPandas()
        exact = (port[port.borrower_id.notna()]
                 .groupby(["close_date", "product"], dropna=False).borrower_id.nunique()
                 .rename("exact").reset_index())
        m = got.merge(exact, on=["close_date", "product"], how="outer")
        assert len(m) == len(got) == len(exact)
        assert ((m.borrowers - m.exact).abs() <= 0.05 * m.exact).all()


def test_dpd_percentiles_rank_within_one_percent(spark, sf0001, odd):
    for folder in (sf0001, odd):
        got = jobs.dpd_percentiles_by_product(spark, folder).toPandas()
        h = read_table(spark, folder, "delinquency_history").toPandas()
        h = h[h.dpd > 0].copy()
        h["product_key"] = h["product"].str.strip(" ").str.upper()
        for _, r in got.iterrows():
            g = h[h.product_key.isna()] if r.product_key is None else h[h.product_key == r.product_key]
            values = np.sort(g.dpd.to_numpy())
            n = len(values)
            assert r.late_rows == n
            for q, col in ((0.5, "dpd_p50"), (0.9, "dpd_p90"), (0.99, "dpd_p99")):
                lo = np.searchsorted(values, r[col], side="left")
                hi = np.searchsorted(values, r[col], side="right")
                target = q * n
                # some rank occupied by the returned value is within 1% of n of the exact rank
                assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.product_key, col)


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_loan = defaultdict(list)
    for loan, b in pairs:
        by_loan[loan].append(b)
        find(b)
    for bs in by_loan.values():
        for b in bs[1:]:
            ra, rb = find(bs[0]), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {b: find(b) for b in parent}


def test_linked_borrower_groups_brute_force(spark, sf0001, odd):
    for folder in (sf0001, odd):
        port = EarlyDefaultRun(read_inputs(spark, folder)).stage("portfolio")
        pairs = {(r.loan_id, r.borrower_id) for r in port.select("loan_id", "borrower_id").collect()
                 if r.loan_id is not None and r.borrower_id is not None}
        comp = _components(pairs)
        members = defaultdict(set)
        for b, root in comp.items():
            members[root].add(b)
        loans = defaultdict(set)
        for loan, b in pairs:
            loans[comp[b]].add(loan)
        expected = sorted(
            (b, min(members[root]), len(members[root]), len(loans[root]))
            for b, root in comp.items() if len(members[root]) >= 2
        )
        got = sorted(tuple(r) for r in jobs.linked_borrower_groups(spark, folder).collect())
        assert got == expected


def test_linked_groups_follow_chains(spark):
    # Made-up loans: borrowers 1-2 share loan 10, 2-3 share 11, 3-4 share 12,
    # 7-8 share 20; borrower 9 has a loan alone.
    rows = [(10, 1), (10, 2), (11, 2), (11, 3), (12, 3), (12, 4), (13, 4), (20, 7), (20, 8), (30, 9)]
    port = spark.createDataFrame(rows, "loan_id bigint, borrower_id bigint")
    from duewatch.operators.graph import linked_borrower_groups

    got = sorted(tuple(r) for r in linked_borrower_groups(port).collect())
    assert got == [(1, 1, 4, 4), (2, 1, 4, 4), (3, 1, 4, 4), (4, 1, 4, 4), (7, 7, 2, 1), (8, 7, 2, 1)]


def test_input_validation_brute_force(spark, odd):
    got = jobs.input_validation(spark, odd).toPandas().set_index(["table_name", "column_name"])
    fin = read_table(spark, odd, "finance_loans").toPandas()

    def as_long(s):
        ok = s.str.strip().str.fullmatch(r"[+-]?\d+") & s.notna()
        vals = pd.to_numeric(s.where(ok).str.strip(), errors="coerce")
        return ok & (vals.abs() < 2**63)

    r = got.loc[("finance_loans", "borrower_id")]
    assert r.total_rows == len(fin)
    assert r.null_rows == fin.borrower_id.isna().sum()
    assert r.invalid_rows == (fin.borrower_id.notna() & ~as_long(fin.borrower_id.fillna(""))).sum()
    r = got.loc[("finance_loans", "dpd")]
    assert r.null_rows == fin.dpd.isna().sum() and r.invalid_rows == (fin.dpd < 0).sum()
    hist = read_table(spark, odd, "delinquency_history").toPandas()
    cleaned = hist.current_borrower_id.fillna("").str.replace("á", "", regex=False)
    r = got.loc[("delinquency_history", "current_borrower_id")]
    assert r.null_rows == hist.current_borrower_id.isna().sum()
    assert r.invalid_rows == (hist.current_borrower_id.notna() & ~as_long(cleaned)).sum()
    assert len(got) == 20


def test_ring_exposure_brute_force(spark, odd, sf0001):
    for folder in (sf0001, odd):
        groups = jobs.linked_borrower_groups(spark, folder).toPandas()
        report = EarlyDefaultRun(read_inputs(spark, folder)).stage("early_default_report").toPandas()
        j = report.merge(groups, on="borrower_id")
        expected = {}
        for (gid, size), g in j.groupby(["group_id", "group_size"]):
            per_loan = g.groupby("loan_id").agg(
                fpd=("fpd", lambda s: bool(s.astype("boolean").fillna(False).any())),
                np_=("never_pay", lambda s: bool(s.astype("boolean").fillna(False).any())),
            )
            flagged = g[g.fpd.astype("boolean").fillna(False) | g.never_pay.astype("boolean").fillna(False)]
            bal = sum(float(b) for b in flagged.balance if b is not None and b == b) if len(flagged) and flagged.balance.notna().any() else None
            expected[gid] = (size, len(per_loan), int(per_loan.fpd.sum()), int(per_loan.np_.sum()),
                             int((per_loan.fpd | per_loan.np_).sum()), bal)
        got = {r.group_id: (r.group_size, r.loans, r.fpd_loans, r.never_pay_loans, r.flagged_loans,
                            None if r.flagged_balance is None else float(r.flagged_balance))
               for r in jobs.ring_exposure(spark, folder).collect()}
        assert got.keys() == expected.keys()
        for k in got:
            assert got[k][:5] == expected[k][:5]
            assert (got[k][5] is None) == (expected[k][5] is None)
            if got[k][5] is not None:
                assert abs(got[k][5] - expected[k][5]) < 0.01
