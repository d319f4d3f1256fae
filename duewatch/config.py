"""Run parameters of the early payment default job.

Everything the batch logic would otherwise hard-code lives here, so a run can
be replayed for another date or tuned without touching the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one run.

    as_of         -- run date; closing dates must fall strictly before it and the
                     card first-due look-back starts ``lookback_years`` before its year.
    history_until -- when set, history rows observed on or after this date are
                     ignored in every stage (used to replay a past run date).
    """

    as_of: dt.date = dt.date(2025, 1, 1)
    calendar_start: dt.date = dt.date(2023, 1, 31)
    calendar_flags: tuple[str, ...] = ("BPP", "NPP")
    opened_from: dt.date = dt.date(2023, 1, 1)
    instalment_days: int = 30
    window_days: int = 30
    tolerance_days: int = 15
    lookback_years: int = 2
    junk_characters: tuple[str, ...] = ("á",)
    finance_product: str = "CONSUMER FINANCE"
    card_product: str = "CREDIT CARD"
    # Normalised history product names that count as the same product when
    # looking for a loan's latest observation (two-wheel vehicles are vehicles).
    product_aliases: tuple[tuple[str, str], ...] = (("VEHICLE TWO-WHEEL", "VEHICLE"),)
    history_until: dt.date | None = None
    # Stage-selection options for the corrections the comments of the original
    # job ask for; the defaults keep the coded behaviour.
    exclude_first_defaults: bool = False
    evidence_mode: str = "all_days"  # or "any_day"
    require_due: bool = False
    # Upper bound on the rows of the fixed lookup tables (calendar, product map)
    # that may be broadcast to every task.
    broadcast_max_rows: int = 100_000
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def lookback_start(self) -> dt.date:
        """First day of the card first-due look-back (1 January, N years back)."""
        return dt.date(self.as_of.year - self.lookback_years, 1, 1)

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)

    def replay(self, as_of: dt.date) -> "RunConfig":
        """The same run as it would have looked on an earlier run date."""
        return replace(self, as_of=as_of, history_until=as_of)

    def fingerprint(self) -> str:
        """Stable text of every parameter that changes results."""
        parts = [
            self.as_of.isoformat(), self.calendar_start.isoformat(),
            ",".join(self.calendar_flags), self.opened_from.isoformat(),
            str(self.instalment_days), str(self.window_days), str(self.tolerance_days),
            str(self.lookback_years), ",".join(self.junk_characters),
            self.finance_product, self.card_product, repr(self.product_aliases),
            self.history_until.isoformat() if self.history_until else "-",
            str(self.exclude_first_defaults), self.evidence_mode, str(self.require_due),
        ]
        return "|".join(parts)
