"""Track a load run: its ID and load time, the audit trail of its steps, and the state needed to resume it."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import takewhile
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starkiln.session import run_concurrently
from starkiln.sources.compaction import compact
from starkiln.sources.extracts import create_local_dataframe
from starkiln.sources.ledger import Version
from starkiln.sources.publishing import publish_together
from starkiln.sources.warehouse import Table, Warehouse, commit_atomically

log = logging.getLogger(__name__)

AUDIT_COLUMNS = (
    "run_id string, attempt int, load_time timestamp_ntz, step int, layer string, table_name string, "
    "n_rows bigint, seconds double, status string, error string"
)

Step = tuple[Table, Callable[[], DataFrame]]


class LoadError(Exception):
    """Raised when a step fails. Its table and those of all later steps are unchanged; the cause is chained."""


@dataclass
class StepResult:
    """The result of a step's uncommitted write. A step completed by an earlier attempt has no draft."""

    step: int
    table: Table
    draft: Version | None = None
    n_rows: int | None = None
    seconds: float = 0.0
    error: Exception | None = None

    def rows(self) -> DataFrame:
        return self.table.read(version=self.draft)


class Run:
    """Overwrites tables step by step and records each step in ``audit.load_steps``.

    Independent steps are written concurrently but committed in order, up to the first failure. The run ID is
    committed atomically with each table's new rows, so a resumed run can tell exactly which steps completed.
    Since steps overlap, their durations sum to more than the attempt's elapsed time, stored in ``seconds`` on exit.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        run_id: str,
        load_time: datetime,
        attempt: int,
    ):
        self.warehouse = warehouse
        self.run_id = run_id
        self.load_time = load_time
        self.attempt = attempt
        self.seconds: float | None = None
        self._audit = audit_table(warehouse)
        self._steps_begun = 0
        self._started = time.perf_counter()
        state = {
            "job": job,
            "run_id": run_id,
            "load_time": load_time.isoformat(),
            "attempt": attempt,
        }
        self._audit.annotate(open_run=state)

    @classmethod
    def start(
        cls, warehouse: Warehouse, load_time: datetime | None = None, job: str = "load"
    ) -> "Run":
        """Start a new run. The load time defaults to now."""
        return cls(warehouse, job, uuid4().hex, load_time or datetime.now(), attempt=1)

    @classmethod
    def resume(cls, warehouse: Warehouse, job: str = "load") -> "Run":
        """Start another attempt, with the same load time, if the warehouse's last run is an unfinished ``job``."""
        state = audit_table(warehouse).version().notes.get("open_run")
        if not state or state["job"] != job:
            raise LoadError(f"there is no unfinished {job} in {warehouse.root}")
        return cls(
            warehouse,
            job,
            state["run_id"],
            datetime.fromisoformat(state["load_time"]),
            state["attempt"] + 1,
        )

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self.seconds = time.perf_counter() - self._started
        if error is None:
            self._audit.annotate(
                open_run=None, last_run={"run_id": self.run_id, "seconds": self.seconds}
            )
        elif isinstance(error, Exception) and not isinstance(error, LoadError):
            self._append(
                [(None, None, None, None, self.seconds, *_status_from_error(error))]
            )
        log.info(
            "run %s %s after %.1f s",
            self.run_id,
            "failed" if error else "finished",
            self.seconds,
        )

    def load(self, steps: Sequence[Step]) -> None:
        """Write and publish independent steps, overwriting their tables."""
        self.publish(self.write(steps))

    def write(self, steps: Sequence[Step]) -> list[StepResult]:
        """Write each step's rows without committing them. Errors are captured in the results."""
        first_step, self._steps_begun = self._steps_begun + 1, self._steps_begun + len(
            steps
        )
        tasks = [
            partial(self._write, step_number, *step)
            for step_number, step in enumerate(steps, start=first_step)
        ]
        return run_concurrently(self.warehouse.spark, *tasks)

    def publish(self, results: Sequence[StepResult]) -> None:
        """Commit written steps in order, then publish and audit them. The first failed step aborts the run."""
        committed = list(takewhile(self._commit, results))
        failed = next((result for result in results if result.error), None)
        to_audit = [result for result in committed if result.draft] + (
            [failed] if failed else []
        )
        run_concurrently(
            self.warehouse.spark,
            partial(self._record, to_audit),
            *[r.table.publish for r in committed],
        )
        if failed:
            raise LoadError(
                f"step {failed.step}, {failed.table.name}: {failed.error}"
            ) from failed.error

    def publish_as_one(self, results: Sequence[StepResult], **metadata: Any) -> None:
        """Atomically publish steps whose tables share a ledger. Nothing is published if a step or the commit fails."""
        drafts = [
            (result.table, result.draft)
            for result in self.require(results)
            if result.draft
        ]
        try:
            if drafts:
                commit_atomically(
                    drafts, run_id=self.run_id, attempt=self.attempt, **metadata
                )
        except Exception as error:
            results[-1].error = error
        tables = [result.table for result in self.require(results)]
        written = [result for result in results if result.draft]
        run_concurrently(
            self.warehouse.spark,
            partial(self._record, written),
            partial(publish_together, tables),
        )

    def require(self, results: Sequence[StepResult]) -> Sequence[StepResult]:
        """Return the results if all steps succeeded; otherwise abort the run without publishing any of them."""
        self.publish([result for result in results if result.error])
        return results

    def has_loaded(self, table: Table) -> bool:
        """Return whether any attempt of this run has overwritten the table."""
        return table.version().notes.get("run_id") == self.run_id

    def steps(self) -> DataFrame:
        """Return the audit rows for all attempts of this run."""
        return self._audit.read().filter(F.col("run_id") == self.run_id)

    def _write(
        self, step_number: int, table: Table, build_df: Callable[[], DataFrame]
    ) -> StepResult:
        result = StepResult(step_number, table)
        start_time = time.perf_counter()
        if self.has_loaded(table):
            return result
        try:
            result.draft = table.draft(build_df(), observation := Observation())
            result.n_rows = observation.get["n_rows"]
        except Exception as error:
            result.error = error
        result.seconds = time.perf_counter() - start_time
        return result

    def _commit(self, result: StepResult) -> bool:
        if result.draft and not result.error:
            try:
                result.table.commit(
                    result.draft, run_id=self.run_id, attempt=self.attempt
                )
            except Exception as error:
                result.error = error
        return not result.error

    def _record(self, results: Sequence[StepResult]) -> None:
        steps = []
        for result in results:
            metrics = (result.n_rows, result.seconds, *_status_from_error(result.error))
            steps.append((result.step, result.table.layer, result.table.name, *metrics))
            summary = "failed" if result.error else f"{result.n_rows} rows"
            log.info(
                "step %d, %s: %s after %.1f s",
                result.step,
                result.table.name,
                summary,
                result.seconds,
            )
        if steps:
            self._append(steps)

    def _append(self, steps: Sequence[tuple]) -> None:
        rows = [(self.run_id, self.attempt, self.load_time, *step) for step in steps]
        self._audit.append(
            create_local_dataframe(self.warehouse.spark, rows, AUDIT_COLUMNS).coalesce(
                1
            )
        )
        compact(self._audit)


def audit_table(warehouse: Warehouse) -> Table:
    """Return the step audit table for all runs. Errors outside any step, such as in a check, have a null step."""
    return warehouse.table("audit", "load_steps")


def _status_from_error(error: BaseException | None) -> tuple[str, str | None]:
    return ("failed", f"{type(error).__name__}: {error}") if error else ("ok", None)
