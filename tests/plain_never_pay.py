"""The never-pay branch and the report, loan by loan in plain Python.

Written from the rules in words, for small inputs, so that the Spark stages have
results to agree with that no query produced.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

COHORT = dt.date(2023, 1, 1)


def number(text):
    text = (text or "").replace("á", "").strip()
    return int(text) if re.fullmatch(r"[+-]?\d+", text) and -(2**63) <= int(text) < 2**63 else None


def tidy(text):
    return None if text is None else text.strip(" ").upper()


class PlainRun:
    def __init__(self, history, portfolio, tolerance=15):
        self.days = defaultdict(list)  # history by loan and borrower
        for row in history:
            if (borrower := number(row.borrower_id)) is not None:
                self.days[row.loan_id, borrower].append(row)
        self.snapshots = defaultdict(list)
        for row in portfolio:
            self.snapshots[row.loan_id, row.borrower_id].append(row)
        self.tolerance = tolerance

    def latest(self, key):
        """(product, last day, dpd, status) of every row on a product's last day."""
        last = {}
        for row in self.days.get(key, []):
            if row.opened_on and row.opened_on >= COHORT:
                product = {"VEHICLE TWO-WHEEL": "VEHICLE"}.get(tidy(row.product), tidy(row.product))
                last[product] = max(last.get(product, row.observed_on), row.observed_on)
        return [(p, day, r.dpd, tidy(r.credit_status)) for p, day in last.items() for r in self.days[key] if r.observed_on == day]

    def paid(self, key):
        """Whether every window from a first due date to a last day is current throughout."""
        for _, last_day, _, _ in self.latest(key):
            for snapshot in self.snapshots[key]:
                window = [r.dpd for r in self.days[key] if snapshot.first_due and snapshot.first_due <= r.observed_on <= last_day]
                if not window or any(dpd != 0 for dpd in window):
                    return False
        return True

    def risk(self, never_pay, then, now):
        now_late = (now or 0) > 0
        if never_pay:
            return "never_paid" if now_late else "never_paid_recovered"
        if then is None or then < 0:
            return "review"
        if then == 0:
            return "at_risk_unflagged" if now_late else "stable"
        if not now:
            return "recovered"
        return "paid_after_default" if now < then else "at_risk"

    def verdicts(self):
        """For each loan and borrower: product, never pay, class, latest dpd and status."""
        out = {}
        for key, snapshots in self.snapshots.items():
            latest = self.latest(key) if None not in key else []
            paid = bool(latest) and self.paid(key)
            rows = []
            for s in snapshots:
                for _, day, dpd, status in latest:
                    elapsed = (day - s.first_due).days if s.first_due else None
                    never = not paid and dpd is not None and elapsed is not None and elapsed - dpd <= self.tolerance
                    order = (-s.close_date.toordinal(), -day.toordinal(), dpd is None, -(dpd or 0), status is None, status or "")
                    rows.append((order, tidy(s.product), never, self.risk(never, s.dpd, dpd), dpd, status))
            if rows:
                best = min(row[0] for row in rows)
                out[key] = {row[1:] for row in rows if row[0] == best}  # ties leave a choice
        return out
