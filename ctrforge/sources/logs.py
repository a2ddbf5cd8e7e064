"""Daily impression logs: commit checks, range scans and rolling windows.

Log lines live in one table partitioned by day directory (``dt``); a day may be
used only once its ``_SUCCESS`` marker is written, which ``log_days`` records.
All day filters are plain ``dt`` predicates, so they reach the Parquet scan as
pushed filters (or partition pruning on a ``dt``-partitioned layout).
"""

from __future__ import annotations

import datetime as dt_
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class UncommittedDaysError(RuntimeError):
    """Raised when a requested day has no committed directory."""

    def __init__(self, days: list[dt_.date], what: str = "range"):
        self.days = sorted(days)
        names = ", ".join(d.isoformat() for d in self.days)
        super().__init__(f"{what} has uncommitted or missing days: {names}")


def as_date(value) -> dt_.date:
    if isinstance(value, dt_.datetime):
        return value.date()
    if isinstance(value, dt_.date):
        return value
    return dt_.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Window:
    """A run date's rolling window: train days, then test days ending at the run date."""

    run_date: dt_.date
    train_days: int = 30
    test_days: int = 1

    @property
    def test_start(self) -> dt_.date:
        return self.run_date - dt_.timedelta(days=self.test_days - 1)

    @property
    def train_start(self) -> dt_.date:
        return self.test_start - dt_.timedelta(days=self.train_days)

    @property
    def train_end(self) -> dt_.date:
        return self.test_start - dt_.timedelta(days=1)

    def days(self) -> list[dt_.date]:
        n = self.train_days + self.test_days
        return [self.train_start + dt_.timedelta(days=i) for i in range(n)]


def day_range(start, end) -> list[dt_.date]:
    start, end = as_date(start), as_date(end)
    return [start + dt_.timedelta(days=i) for i in range((end - start).days + 1)]


def committed_days(log_days: DataFrame) -> DataFrame:
    """Days whose directory has a ``_SUCCESS`` marker."""
    return log_days.where(F.col("marker_written_at").isNotNull()).select("dt")


def commit_markers(log_days: DataFrame, days: list[dt_.date] | None = None) -> dict[dt_.date, str]:
    """When the marker of each committed day was written; one entry per day."""
    found = log_days.where(F.col("marker_written_at").isNotNull())
    if days is not None:
        found = found.where(F.col("dt").isin(days))
    latest = found.groupBy("dt").agg(F.max("marker_written_at").cast("string").alias("marker"))
    return {r["dt"]: r["marker"] for r in latest.collect()}


def missing_days(log_days: DataFrame, days: list[dt_.date]) -> list[dt_.date]:
    """The requested days that are not committed."""
    return sorted(set(days) - set(commit_markers(log_days, days)))


def require_committed(log_days: DataFrame, days: list[dt_.date], what: str = "range") -> dict[dt_.date, str]:
    """The markers of ``days``; raises :class:`UncommittedDaysError` if one has none."""
    markers = commit_markers(log_days, days)
    missing = sorted(set(days) - set(markers))
    if missing:
        raise UncommittedDaysError(missing, what)
    return markers


def scan_daily_logs(logs: DataFrame, log_days: DataFrame, start, end) -> DataFrame:
    """Log lines of days ``start..end`` (inclusive), only if every day is committed.

    Raises :class:`UncommittedDaysError` naming the missing days otherwise.
    Columns and values are returned unchanged, repeats kept.
    """
    start, end = as_date(start), as_date(end)
    require_committed(log_days, day_range(start, end))
    return logs.where(F.col("dt").between(F.lit(start), F.lit(end)))


def rolling_window_split(
    logs: DataFrame, log_days: DataFrame, run_date, train_days: int = 30, test_days: int = 1
) -> DataFrame:
    """Rows of a run date's window with ``split`` = ``train`` or ``test``.

    Days come from ``dt`` (the directory), never from event times.
    """
    w = Window(as_date(run_date), train_days, test_days)
    require_committed(log_days, w.days(), f"window of {w.run_date.isoformat()}")
    return window_rows(logs, w)


def window_rows(logs: DataFrame, w: Window) -> DataFrame:
    """Rows of a window with a ``split`` column, without the commit check."""
    return logs.where(F.col("dt").between(F.lit(w.train_start), F.lit(w.run_date))).withColumn(
        "split",
        F.when(F.col("dt") >= F.lit(w.test_start), F.lit("test")).otherwise(F.lit("train")),
    )
