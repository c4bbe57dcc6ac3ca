"""The run log: a record of every job attempt, stored alongside the warehouse tables.

It includes the ``load_runs`` columns, so the reports in ``hiremill.quality.runs`` work on it.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame

from hiremill.operators.ranking import last_per_key
from hiremill.warehouse.store import LoadCounts, Release, Warehouse, utc_now
from hiremill.warehouse.tables import empty_dataframe

log = logging.getLogger(__name__)

# The ``source`` value logged for jobs that aren't specific to one source.
ALL_SOURCES = "all"

LOAD_RUNS_SCHEMA = """
    run_id BIGINT, source STRING, ds DATE, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ,
    run_state STRING, task_state STRING, rows_written BIGINT, rows_failed BIGINT,
    duration_seconds DOUBLE, details STRING"""
_SCHEMA = f"{LOAD_RUNS_SCHEMA}, job STRING, rows_skipped BIGINT"


@dataclass
class Run:
    """A single job attempt. The job sets ``counts`` and may call ``fail`` instead of raising."""

    job: str
    source: str
    ds: date
    run_id: int = field(default_factory=time.time_ns)
    started_at: datetime = field(default_factory=utc_now)
    finished_at: datetime | None = None
    run_state: str = "running"
    counts: LoadCounts = LoadCounts()
    details: str | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the run finished successfully."""
        return self.run_state == "success"

    @property
    def duration_seconds(self) -> float | None:
        """The run's duration in seconds, or ``None`` if it hasn't finished."""
        return (
            (self.finished_at - self.started_at).total_seconds()
            if self.finished_at
            else None
        )

    @property
    def rows_per_second(self) -> float:
        """The run's write throughput, or 0 if its duration is unknown or zero."""
        return (
            self.counts.rows_written / self.duration_seconds
            if self.duration_seconds
            else 0.0
        )

    def warn(self, message: str) -> None:
        """Log a warning and append it to ``details`` without failing the run."""
        log.warning("%s of %s for %s: %s", self.job, self.source, self.ds, message)
        self.details = f"{self.details}; {message}" if self.details else message

    def fail(self, message: str) -> None:
        """Mark the run as failed. Data it has already published is not rolled back."""
        self.warn(message)
        self.run_state = "failed"

    def as_json(self) -> str:
        """Serialize the run as a single-line JSON log entry."""
        entry = asdict(self)
        entry.update(entry.pop("counts"))
        entry.update(task_state=self.run_state, duration_seconds=self.duration_seconds)
        return json.dumps(entry, default=lambda value: value.isoformat())


@contextmanager
def logged_run(
    warehouse: Warehouse, job: str, ds: date, source: str = ALL_SOURCES
) -> Iterator[Run]:
    """Log the start and end of the enclosed block. A killed run stays logged as running."""
    run = Run(job, source, ds)
    warehouse.folder.add(f"_runs/{run.run_id}-start.json", run.as_json())
    try:
        yield run
    except Exception as error:
        run.fail(f"{type(error).__name__}: {error}")
        _finish_run(warehouse, run)
        raise
    _finish_run(warehouse, run)


def run_job(
    warehouse: Warehouse,
    job: str,
    ds: date,
    job_fn: Callable[[Release], LoadCounts],
    source: str = ALL_SOURCES,
) -> Run:
    """Run ``job_fn`` in a single release and log the run with its row counts."""
    with logged_run(warehouse, job, ds, source) as run, warehouse.release() as release:
        run.counts = job_fn(release)
    return run


def read_runs(warehouse: Warehouse) -> DataFrame:
    """Return the latest log entry for each run."""
    if warehouse.folder.last_matching("_runs/*.json") is None:
        return empty_dataframe(warehouse.spark, _SCHEMA)
    entries = warehouse.spark.read.schema(_SCHEMA).json(
        f"{warehouse.root}/_runs/*.json"
    )
    return last_per_key(entries, ["run_id"], ["finished_at"])


def _finish_run(warehouse: Warehouse, run: Run) -> None:
    run.finished_at = utc_now()
    if run.run_state == "running":
        run.run_state = "success"
    warehouse.folder.add(f"_runs/{run.run_id}-end.json", run.as_json())
    log.info(
        "%s %s: %s, %.0f rows/s",
        run.job,
        run.run_state,
        run.counts,
        run.rows_per_second,
    )
