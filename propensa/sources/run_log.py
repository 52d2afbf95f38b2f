"""Append-only log of campaign runs, stored as three Parquet tables that any engine can query."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from propensa.operators.runs import get_latest_entries
from propensa.session import materialize, create_small_dataframe
from propensa.settings import fingerprint
from propensa.sources.tables import SCHEMAS, read_or_empty, table_path

_RUNS = "tracking_runs"
_ENTRIES = "tracking_entries"
_FILES = "run_files"


@dataclass
class Run:
    """Tracking data for a run. ``artifacts`` holds paths; ``files`` holds small file contents."""

    run_id: str
    experiment: str
    start_time: datetime
    end_time: datetime | None = None
    status: str = "FINISHED"
    params: dict[str, object] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)
    tags: dict[str, str] = field(default_factory=dict)
    artifacts: dict[str, str] = field(default_factory=dict)
    files: dict[str, str | None] = field(default_factory=dict)


class RunLog:
    """Manages the ``tracking_runs``, ``tracking_entries`` and ``run_files`` tables in a directory.

    The run row is written last and commits the run, so recording is safe to interrupt and retry.
    A run tracked with ``following`` gets one row when it starts and a superseding row when it
    ends. Concurrent writers are not supported. If ``enabled`` is false, writes are no-ops and
    reads return no rows.
    """

    def __init__(self, spark: SparkSession, folder: str, enabled: bool = True):
        self.spark = spark
        self.folder = folder
        self.enabled = enabled

    def record(self, *runs: Run) -> None:
        """Append runs that have ended, skipping any that are already logged."""
        logged_statuses = self._statuses([run.run_id for run in runs])
        new_runs = [run for run in runs if run.run_id not in logged_statuses]
        self._add_rows(
            _FILES,
            [(run.run_id, *file) for run in new_runs for file in run.files.items()],
        )
        self._add_entries(
            [
                (*e, r.end_time or r.start_time)
                for r in new_runs
                for e in _to_entry_rows(r)
            ]
        )
        self._add_rows(_RUNS, list(map(_to_run_row, new_runs)))

    @contextmanager
    def following(self, run: Run) -> Iterator[Callable[[], None]]:
        """Log ``run`` as running on entry, and as finished or failed on exit.

        Yields a callback that flushes anything added to ``run`` so far. A killed run stays in
        ``RUNNING`` and resumes under the same ID when restarted. Retrying a failed run assigns a
        new ID, and retrying a finished run logs nothing.
        """
        while (
            previous_status := self._statuses([run.run_id]).get(run.run_id)
        ) == "FAILED":
            run.run_id = fingerprint(run.run_id, "retry")
        if previous_status == "FINISHED":
            yield lambda: None
            return
        wall_clock_start, flushed = datetime.now(), set()

        def now() -> datetime:
            return run.start_time + (datetime.now() - wall_clock_start)

        def flush() -> None:
            entries = _to_entry_rows(run)
            files = [(run.run_id, *f) for f in run.files.items()]
            self._add_rows(_FILES, [file for file in files if file not in flushed])
            self._add_entries(
                [(*entry, now()) for entry in entries if entry not in flushed]
            )
            flushed.update(entries, files)

        def log_status(status: str, end_time: datetime | None) -> None:
            flush()
            run.status, run.end_time = status, end_time
            self._add_rows(_RUNS, [_to_run_row(run)])

        log_status("RUNNING", None)
        try:
            yield flush
        except Exception:
            log_status("FAILED", now())
            raise
        log_status("FINISHED", now())

    def add_artifacts(
        self, name: str, paths: Mapping[str, str], logged_at: datetime
    ) -> None:
        """Log an artifact path per run ID, skipping runs that already have this artifact."""
        logged_paths = self.artifacts(name, list(paths))
        new_paths = [
            (run_id, path)
            for run_id, path in paths.items()
            if run_id not in logged_paths
        ]
        self._add_entries(
            [
                (run_id, "artifact", name, path, None, logged_at)
                for run_id, path in new_paths
            ]
        )

    def artifacts(self, name: str, run_ids: Sequence[str]) -> dict[str, str]:
        """Return the named artifact's path by run ID, omitting runs that do not have it."""
        is_match = (F.col("kind") == "artifact") & (F.col("entry_name") == name)
        artifacts_df = self.entries().filter(
            is_match & F.col("run_id").isin(list(run_ids))
        )
        return dict(
            get_latest_entries(artifacts_df).select("run_id", "text_value").collect()
        )

    def import_runs(
        self,
        runs_df: DataFrame,
        entries_df: DataFrame,
        files_df: DataFrame | None = None,
    ) -> None:
        """Import runs and their latest entries from another log, skipping existing runs."""
        if not self.enabled:
            return
        new_runs_df = materialize(
            runs_df.join(self._read(_RUNS), "run_id", "left_anti")
        )
        if files_df is not None:
            self._append(_FILES, files_df.join(new_runs_df, "run_id", "left_semi"))
        self._append(
            _ENTRIES,
            get_latest_entries(entries_df).join(new_runs_df, "run_id", "left_semi"),
        )
        self._append(_RUNS, new_runs_df)

    def runs(self) -> DataFrame:
        """Return the latest state of each run."""
        latest_state = F.max_by(F.struct("*"), F.col("end_time").isNotNull()).alias(
            "run"
        )
        return self._read(_RUNS).groupBy("run_id").agg(latest_state).select("run.*")

    def entries(self) -> DataFrame:
        """Return one row per logged entry."""
        return self._read(_ENTRIES)

    def files(self) -> DataFrame:
        """Return logged files, deduplicated by run ID and file name."""
        return self._read(_FILES).dropDuplicates(["run_id", "file_name"])

    def values(self) -> DataFrame:
        """Join the latest entries to their runs, with one row per run, kind and entry name."""
        joined_df = get_latest_entries(self.entries()).join(self.runs(), "run_id")
        return joined_df.select(
            "run_id",
            "kind",
            "entry_name",
            "experiment",
            "start_time",
            "text_value",
            "num_value",
        )

    def _statuses(self, run_ids: Sequence[str]) -> dict[str, str]:
        rows = self._read(_RUNS).filter(F.col("run_id").isin(list(run_ids))).collect()
        sorted_rows = sorted(rows, key=lambda row: row["end_time"] is not None)
        return {row["run_id"]: row["run_status"] for row in sorted_rows}

    def _add_entries(self, entries: list[tuple]) -> None:
        if entries and self.enabled:
            entry_id = F.xxhash64("run_id", "kind", "entry_name", "logged_at")
            entries_df = self._frame(_ENTRIES, [(None, *entry) for entry in entries])
            self._append(_ENTRIES, entries_df.withColumn("entry_id", entry_id))

    def _add_rows(self, table: str, rows: list[tuple]) -> None:
        if rows and self.enabled:
            self._append(table, self._frame(table, rows))

    def _frame(self, table: str, rows: list[tuple]) -> DataFrame:
        """Build a small, single-partition DataFrame so that it is written as one file."""
        return create_small_dataframe(self.spark, rows, SCHEMAS[table]).coalesce(1)

    def _append(self, table: str, df: DataFrame) -> None:
        columns = StructType.fromDDL(SCHEMAS[table]).names
        df.select(*columns).write.parquet(table_path(self.folder, table), mode="append")

    def _read(self, table: str) -> DataFrame:
        if not self.enabled:
            return create_small_dataframe(self.spark, [], SCHEMAS[table])
        return read_or_empty(self.spark, table_path(self.folder, table), SCHEMAS[table])


def _to_run_row(run: Run) -> tuple:
    return run.run_id, run.experiment, run.start_time, run.end_time, run.status


def _to_entry_rows(run: Run) -> list[tuple]:
    """Flatten a run into ``(run_id, kind, entry_name, text_value, num_value)`` tuples."""
    text_values = {"param": run.params, "tag": run.tags, "artifact": run.artifacts}
    entries = [
        (kind, name, str(v), None)
        for kind in text_values
        for name, v in text_values[kind].items()
    ]
    entries += [("metric", name, None, value) for name, value in run.metrics.items()]
    return [(run.run_id, *entry) for entry in entries]
