"""The early default batch run as a graph of stages.

``EarlyDefaultRun`` builds each stage from the operators on demand. Without a
store every stage is a lazy DataFrame and the whole run is one Catalyst plan.
With a ``StageStore`` the thirteen stage tables are written in dependency
order, each replacing the table of an earlier run, and every later stage reads
the written table back. A run that resumes a stopped one takes over the stages
that one finished.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.config import RunConfig
from duewatch.operators import defaults, lookups, never_pay, portfolio, report, snapshots
from duewatch.plans.store import RUN, StageStore, stable_hash
from duewatch.sources import RUN_TABLES, Inputs

# Stage tables in dependency order.
STAGE_TABLES = (
    "closing_dates",
    "product_families",
    "portfolio",
    "first_due_snapshots",
    "first_payment_default",
    "second_default_candidates",
    "second_payment_window",
    "second_payment_default",
    "combined_defaults",
    "latest_status",
    "payment_evidence",
    "never_pay_report",
    "early_default_report",
)

# Stage tables partitioned on disk, so one close date or one report month can
# be replaced without rewriting the rest.
PARTITIONS: dict[str, tuple[str, ...]] = {
    "portfolio": ("close_date",),
    "early_default_report": ("report_year", "report_month"),
}


@lru_cache(maxsize=1)
def code_version() -> str:
    """Changes with any change of the library's code, except that for text corpora."""
    root = Path(__file__).parents[1]
    files = sorted(f for f in root.rglob("*.py") if f.relative_to(root).parts[0] != "llm")
    return stable_hash("".join(stable_hash(f.read_text()) for f in files))


class EarlyDefaultRun:
    """Every stage of one run over a set of inputs."""

    def __init__(self, inputs: Inputs, cfg: RunConfig | None = None, store: StageStore | None = None,
                 resume: bool = False, version: str = ""):
        """``version`` tells inputs apart that come from the same files."""
        self.version = version
        self.cfg = cfg or RunConfig()
        self.inputs = inputs.history_before(self.cfg.history_until)
        self.store = store
        self.resume = resume
        self._frames: dict[str, DataFrame] = {}
        self.rebuilt: list[str] = []
        self.reused: list[str] = []
        self._fingerprint: str | None = None
        self._locks: dict[str, threading.Lock] = {}
        self._locks_guard = threading.Lock()

    # -- bookkeeping -------------------------------------------------------
    @property
    def fingerprint(self) -> str:
        """Identifies the inputs, every result-changing parameter and the code.

        The inputs are identified by the path, size and modification time of
        the files of each table, read and hashed on the executors (contents are
        not read), so rewriting a table in place changes the fingerprint.
        """
        if self._fingerprint is None:
            listing = "no-files"
            if self.inputs.source:
                paths = [f"{self.inputs.source}/{name}.parquet" for name in RUN_TABLES]
                files = self.inputs.history.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
                row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
                listing = f"{row[0]}:{row[1]}"
            self._fingerprint = stable_hash("|".join([self.inputs.source, listing, code_version(), self.cfg.fingerprint(), self.version]), 24)
        return self._fingerprint

    def dependencies(self, name: str) -> tuple[str, ...]:
        deps = {
            "portfolio": ("closing_dates",),
            "first_due_snapshots": ("portfolio", "closing_dates"),
            "first_payment_default": ("first_due_snapshots",),
            "second_default_candidates": ("portfolio",)
            + (("first_payment_default",) if self.cfg.exclude_first_defaults else ()),
            "second_payment_window": ("second_default_candidates",),
            "second_payment_default": ("second_default_candidates", "second_payment_window"),
            "combined_defaults": ("first_payment_default", "second_payment_default"),
            "latest_status": ("portfolio",),
            "payment_evidence": ("latest_status",),
            "never_pay_report": ("latest_status", "payment_evidence"),
            "early_default_report": (
                "first_payment_default", "second_payment_default", "never_pay_report",
            ),
        }
        return deps.get(name, ())

    def _lock(self, name: str) -> threading.Lock:
        with self._locks_guard:
            return self._locks.setdefault(name, threading.Lock())

    def stage(self, name: str) -> DataFrame:
        """The named stage or intermediate frame (built once, also when
        several threads ask for it)."""
        if name in self._frames:
            return self._frames[name]
        with self._lock(name):
            if name not in self._frames:
                self._frames[name] = self._build(name)
        return self._frames[name]

    def _build(self, name: str) -> DataFrame:
        builder: Callable[[], DataFrame] = getattr(self, f"_build_{name}")
        if self.store is not None and name in STAGE_TABLES:
            deps = self.dependencies(name)
            for d in deps:
                self.stage(d)
            upstream_reused = all(d in self.reused for d in deps)
            if self.resume and upstream_reused and self.store.is_done(name, self.fingerprint):
                df = self.store.read(name)
                self.reused.append(name)
            else:
                df = self.store.write(name, builder(), self.fingerprint, PARTITIONS.get(name, ()))
                self.rebuilt.append(name)
            return df
        return builder()

    def provide(self, name: str, df: DataFrame) -> "EarlyDefaultRun":
        """Uses ``df`` as stage ``name`` instead of building it (for scoped
        recomputations such as merging a few close dates)."""
        self._frames[name] = df
        return self

    def run(self, through: str = "early_default_report", parallel: int = 3) -> DataFrame:
        """Builds every stage table up to ``through``.

        Stages whose inputs are ready run concurrently (up to ``parallel`` at
        a time): after the portfolio, the never-pay branch and the first and
        second payment default branch do not depend on each other, and Spark
        runs jobs submitted from several threads side by side.
        """
        if self.store is not None:
            # After a complete run there is nothing to resume.
            self.resume = self.resume and not self.store.is_written(RUN)
            self.store.begin(RUN, self.fingerprint, "{}")
        wanted = list(STAGE_TABLES[: STAGE_TABLES.index(through) + 1])
        with ThreadPoolExecutor(max_workers=max(1, parallel), thread_name_prefix="stage") as pool:
            futures = {}
            for name in wanted:  # dependency order: a stage's inputs are submitted first
                deps = [futures[d] for d in self.dependencies(name) if d in futures]
                futures[name] = pool.submit(self._after, deps, name)
            for name in wanted:
                futures[name].result()
        if self.store is not None and through == STAGE_TABLES[-1]:
            self.store.finish(RUN, self.fingerprint, "{}")
        return self.stage(through)

    def _after(self, deps: list, name: str) -> DataFrame:
        for d in deps:
            d.result()
        return self.stage(name)

    # -- lookups -----------------------------------------------------------
    def _build_closing_dates(self) -> DataFrame:
        return lookups.closing_dates(self.inputs.calendar, self.cfg)

    def _build_closes_broadcast(self) -> DataFrame:
        return lookups.bounded_broadcast(self.stage("closing_dates"), self.cfg.broadcast_max_rows)

    def _build_product_lookup(self) -> DataFrame:
        return lookups.product_lookup(self.inputs.product_map)

    def _build_product_families(self) -> DataFrame:
        return lookups.product_families(self.inputs.instalment_loans, self.stage("lookup_broadcast"))

    def _build_lookup_broadcast(self) -> DataFrame:
        return lookups.bounded_broadcast(self.stage("product_lookup"), self.cfg.broadcast_max_rows)

    # -- portfolio ---------------------------------------------------------
    def _build_finance_snapshots(self) -> DataFrame:
        return snapshots.finance_snapshots(
            self.inputs.finance_loans, self.stage("closes_broadcast"), self.cfg
        )

    def _build_card_snapshots(self) -> DataFrame:
        return snapshots.card_snapshots(self.inputs.cards, self.stage("closes_broadcast"), self.cfg)

    def _build_instalment_snapshots(self) -> DataFrame:
        return snapshots.instalment_snapshots(
            self.inputs.instalment_loans, self.stage("closes_broadcast"),
            self.stage("lookup_broadcast"), self.cfg,
        )

    def _build_unified_snapshots(self) -> DataFrame:
        return snapshots.unify_portfolio(
            self.stage("finance_snapshots"),
            self.stage("card_snapshots"),
            self.stage("instalment_snapshots"),
        )

    def _build_card_first_due_inference(self) -> DataFrame:
        return portfolio.card_first_due_inference(self.inputs.history, self.cfg)

    def _build_portfolio(self) -> DataFrame:
        return portfolio.resolve_first_due(
            self.stage("unified_snapshots"), self.stage("card_first_due_inference"), self.cfg
        )

    # -- first and second payment default ---------------------------------
    def _build_first_due_snapshots(self) -> DataFrame:
        return defaults.first_due_snapshots(self.stage("portfolio"), self.stage("closes_broadcast"))

    def _build_first_payment_window(self) -> DataFrame:
        return defaults.first_payment_window(
            self.stage("first_due_snapshots"), self.inputs.history, self.cfg
        )

    def _build_first_payment_default(self) -> DataFrame:
        return defaults.first_payment_default(
            self.stage("first_due_snapshots"), self.stage("first_payment_window")
        )

    def _build_second_default_candidates(self) -> DataFrame:
        cands = defaults.second_default_candidates(self.stage("portfolio"))
        if self.cfg.exclude_first_defaults:
            cands = defaults.without_first_defaults(cands, self.stage("first_payment_default"))
        return cands

    def _build_second_payment_window(self) -> DataFrame:
        return defaults.second_payment_window(
            self.stage("second_default_candidates"), self.inputs.history, self.cfg
        )

    def _build_second_payment_default(self) -> DataFrame:
        return defaults.second_payment_default(
            self.stage("second_default_candidates"), self.stage("second_payment_window")
        )

    def _build_combined_defaults(self) -> DataFrame:
        return defaults.combined_defaults(
            self.stage("first_payment_default"), self.stage("second_payment_default")
        )

    # -- never pay ---------------------------------------------------------
    def _build_latest_observation(self) -> DataFrame:
        return never_pay.latest_observation(self.inputs.history, self.cfg)

    def _build_latest_status(self) -> DataFrame:
        return never_pay.latest_status(self.stage("portfolio"), self.stage("latest_observation"))

    def _build_payment_evidence(self) -> DataFrame:
        return never_pay.payment_evidence(self.stage("latest_status"), self.inputs.history, self.cfg)

    def _build_never_pay_flags(self) -> DataFrame:
        return never_pay.never_pay_flags(
            self.stage("latest_status"), self.stage("payment_evidence"), self.cfg
        )

    def _build_risk_classes(self) -> DataFrame:
        return never_pay.classify_risk(self.stage("never_pay_flags"))

    def _build_never_pay_report(self) -> DataFrame:
        return never_pay.never_pay_report(self.stage("risk_classes"))

    # -- report ------------------------------------------------------------
    def _build_early_default_report(self) -> DataFrame:
        return report.early_default_report(
            self.stage("first_payment_default"),
            self.stage("second_payment_default"),
            self.stage("never_pay_report"),
        )

    def _build_report_duplicate_check(self) -> DataFrame:
        return report.duplicate_keys(self.stage("early_default_report"), ("loan_id",))
