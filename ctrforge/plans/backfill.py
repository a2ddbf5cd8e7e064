"""Backfills: repeat a run-date job for an end date and the days before it.

Run dates whose window has a missing or uncommitted day are skipped and
reported in a ``skipped`` table with their missing days.  Finished datasets and
training runs are found again by their parameters and commit markers, so a
rerun after a stop builds only what is missing.
"""

from __future__ import annotations

import datetime as dt_
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.functions import tokens as T
from ctrforge.operators import vocabulary as V
from ctrforge.plans import datasets as D
from ctrforge.plans import training as TR
from ctrforge.plans.features import complete_run_dates
from ctrforge.session import read_table, scratch_dir
from ctrforge.sources import logs as L
from ctrforge.sources import sinks as S


def _complete(spark: SparkSession, tables: str, job: str, end_date, days: int, train_days: int, test_days: int) -> list[dt_.date]:
    """Run dates with a complete window; the others are written to the job's ``skipped`` table."""
    days = days if days >= 1 else 7
    log_days = read_table(spark, tables, "log_days")
    complete, skipped = complete_run_dates(log_days, end_date, days, train_days, test_days)
    report = spark.createDataFrame(list(skipped.items()), "run_date date, missing_days array<date>")
    S.write_table(report, S.job_dir(spark, job, tables, "skipped"))
    return complete


def _windows(spark: SparkSession, tables: str, dates: list[dt_.date], train_days: int, test_days: int) -> dict[dt_.date, str]:
    """Commit markers of the days of all windows."""
    days = {day for d in dates for day in L.Window(d, train_days, test_days).days()}
    return L.require_committed(read_table(spark, tables, "log_days"), sorted(days), "backfill")


def _written_once(spark: SparkSession, name: str, rows: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """``rows`` as a table that all run dates read, written when the first unfinished one asks for it."""
    lock, tables = Lock(), []

    def table() -> DataFrame:
        with lock:
            if not tables:
                path = scratch_dir(spark, name)
                S.write_table(rows(), path)
                tables.append(spark.read.parquet(path))
        return tables[0]

    return table


def _failed_rows(spark: SparkSession, rows: DataFrame) -> Callable[[], DataFrame]:
    """The few rows with an error, so that no run date reads its whole window for them."""
    failed = rows.where("error is not null").select("log_id", "dt", "line", "error")
    return _written_once(spark, "failed_rows", lambda: failed)


def _each(dates: list[dt_.date], run: Callable[[dt_.date], DataFrame], parallelism: int = 4) -> dict[dt_.date, DataFrame]:
    """The result of every run date.  Several are made at a time, as each has steps that leave most cores idle."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(zip(dates, pool.map(run, dates)))


def _together(spark: SparkSession, runs: dict[dt_.date, DataFrame], schema: str) -> DataFrame:
    dated = [rows.withColumn("run_date", F.lit(day)) for day, rows in runs.items()]
    empty = spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, dated).select(empty.columns) if dated else empty


def backfill_mixed_datasets(spark: SparkSession, tables: str, end_date="2024-04-15", days: int = 7,
                            train_days: int = 30, test_days: int = 1, allowed: Sequence[str] = T.DEFAULT_ALLOWED,
                            threshold: float = 30) -> DataFrame:
    """Mixed datasets of every complete run date in the range, each with its own vocabulary.

    The feature counts of all run dates come from one pass over the days, and so
    do the rows with an error.
    """
    dates = _complete(spark, tables, "backfill_mixed_datasets", end_date, days, train_days, test_days)
    markers = _windows(spark, tables, dates, train_days, test_days)
    rows = D.featured_days(spark, tables, markers, "mixed", allowed)
    shared = D.SharedDays(markers, rows, _failed_rows(spark, rows))
    counts = _written_once(spark, "feature_counts", lambda: V.counts_of_runs(
        rows.where("error is null"), dates, train_days, test_days, threshold))
    runs = _each(dates, lambda d: D.prepare_mixed_dataset(
        spark, tables, d, train_days, test_days, allowed, threshold,
        lambda: counts().where(F.col("run_date") == F.lit(d)).drop("run_date"), shared))
    return _together(spark, runs, "run_date date, split string, log_id bigint, dt date, label int, "
                                  "indices array<int>, values array<double>")


def backfill_sampled_datasets(spark: SparkSession, tables: str, end_date="2024-04-15", days: int = 7,
                              train_days: int = 30, test_days: int = 1, allowed: Sequence[str] = T.DEFAULT_ALLOWED,
                              threshold: float = 20.0, seed: int = 42) -> DataFrame:
    """Sampled datasets of every complete run date, each aged against midnight after its date.

    The weighted feature counts of all run dates come from one pass over the
    days, and so do the rows with an error.
    """
    dates = _complete(spark, tables, "backfill_sampled_datasets", end_date, days, train_days, test_days)
    markers = _windows(spark, tables, dates, train_days, test_days)
    rows = D.featured_days(spark, tables, markers, "categorical", allowed)
    shared = D.SharedDays(markers, rows, _failed_rows(spark, rows))
    counts = _written_once(spark, "weighted_counts", lambda: V.weighted_counts_of_runs(
        rows.where("error is null"), dates, train_days, test_days, threshold, seed))
    runs = _each(dates, lambda d: D.prepare_sampled_dataset(
        spark, tables, d, train_days, test_days, allowed, threshold, None, seed,
        lambda: counts().where(F.col("run_date") == F.lit(d)).drop("run_date"), shared))
    return _together(spark, runs, "run_date date, split string, log_id bigint, dt date, label int, age_days int, "
                                  "weight double, indices array<int>, values array<double>")


def backfill_train_evaluate(spark: SparkSession, tables: str, end_date="2024-04-14", days: int = 7,
                            setting_id: int = 1, train_days: int = 30, test_days: int = 1) -> DataFrame:
    """One trained and evaluated model per complete run date; one metrics row each."""
    params = TR.booster_setting(spark, tables, setting_id)
    dates = _complete(spark, tables, "backfill_train_evaluate", end_date, days, train_days, test_days)
    D.featured_days(spark, tables, _windows(spark, tables, dates, train_days, test_days), "mixed", T.DEFAULT_ALLOWED)

    def run(day: dt_.date) -> DataFrame:
        ds = D.mixed_dataset(spark, tables, day, train_days, test_days)
        done = S.finished(spark, TR.run_folder(ds, params), "metrics")
        return (spark.read.parquet(f"{done[-1]}/metrics") if done
                else TR.evaluate_run(spark, ds, day, params, TR.fit_dataset(spark, ds, params)))

    runs = _each(dates, run)
    return _together(spark, runs, TR.RUN_SCHEMA)
