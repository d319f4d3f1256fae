"""First due dates and first and second payment defaults, loan by loan in plain Python.

Written from the rules in words, for small inputs.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from plain_never_pay import number


class PlainDefaults:
    def __init__(self, history, snapshots, closes, look_back=dt.date(2023, 1, 1)):
        self.late, self.first_due = defaultdict(list), {}
        for r in history:
            if r.dpd is not None and r.dpd > 0:
                self.late[r.loan_id].append((r.observed_on, r.dpd, number(r.borrower_id)))
            if r.next_due and r.observed_on >= look_back:
                # Only rows of cards have the junk character removed.
                junk = "á" in (r.current_borrower_id or "") and r["product"] != "CREDIT CARD"
                key = (r.loan_id, None if junk else number(r.current_borrower_id))
                self.first_due[key] = min(self.first_due.get(key, r.next_due), r.next_due)
        self.snapshots = [(s, self.due(s)) for s in snapshots]
        self.listed = [day for (day,) in closes]

    def due(self, s):
        if s["product"] != "CREDIT CARD":
            return s.scheduled_first_due
        return self.first_due.get((s.loan_id, s.borrower_id)) if None not in (s.loan_id, s.borrower_id) else None

    def in_due_month(self):
        return [(s, due) for s, due in self.snapshots if due and (due.year, due.month) == (s.close_date.year, s.close_date.month)]

    def windows(self, dates, own_borrower):
        """(first late day, least dpd, due date) by loan and history borrower; ``dates``
        are (loan, borrower, due date)."""
        found = {}
        for loan, borrower, due in dates:
            for day, dpd, late_borrower in self.late.get(loan, []) if due else []:
                if due <= day <= due + dt.timedelta(30) and (not own_borrower or late_borrower == borrower is not None):
                    old = found.get((loan, late_borrower), (day, dpd, due))
                    found[loan, late_borrower] = tuple(map(min, old, (day, dpd, due)))
        return found

    def first_windows(self):
        return self.windows({(s.loan_id, None, due) for s, due in self.in_due_month()}, own_borrower=False)

    def second_windows(self):
        return self.windows({(s.loan_id, s.borrower_id, s.second_due) for s, _ in self.in_due_month()}, own_borrower=True)

    def first_defaults(self):
        """By loan and borrower: (close date, due date, fpd, its dpd), every choice that a tie leaves."""
        windows, out = self.first_windows(), defaultdict(set)
        for s, due in self.in_due_month():
            window = windows.get((s.loan_id, s.borrower_id)) if s.borrower_id is not None else None
            then = (s.dpd or 0) > 0
            out[s.loan_id, s.borrower_id].add((s.close_date, due, then or window is not None, window[1] if window and not then else s.dpd))
        return {key: {row for row in rows if row[0] == min(r[0] for r in rows)} for key, rows in out.items()}
