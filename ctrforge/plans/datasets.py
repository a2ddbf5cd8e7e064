"""Train and test datasets of one run date.

Both kinds of dataset are built in the same steps:

1. check that every window day is committed, before writing anything;
2. parse the window's days that no earlier run date has parsed yet;
3. quarantine lines with parse errors;
4. build the vocabulary from train rows only and write it as text;
5. encode train and test rows, write them as Parquet and as LibSVM text.

A finished dataset is used again as long as its parameters and the commit
markers of its days stay the same.  A day that is committed again leads to a new
dataset in a folder of its own, so earlier results stay readable, and replaces
the run date's current dataset.
"""

from __future__ import annotations

import datetime as dt_
import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.functions import tokens as T
from ctrforge.operators import encoding as E
from ctrforge.operators import parsing as P
from ctrforge.operators import sampling as SM
from ctrforge.operators import vocabulary as V
from ctrforge.session import read_table
from ctrforge.sources import logs as L
from ctrforge.sources import sinks as S
from ctrforge.sources.day_tables import DayTables

DEFAULT_RUN_DATE = "2024-04-14"
FEATURE_TYPES = {"categorical": "array<string>", "mixed": "array<struct<feature:string,value:double>>"}


@dataclass
class Dataset:
    """Folder and frames of one prepared run date; ``featured`` holds its rows before encoding."""

    root: str
    vocabulary: DataFrame
    rows: DataFrame
    featured: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


@dataclass
class SharedDays:
    """Parsed days that hold the windows of several run dates, with their commit markers.

    ``failed`` gives the rows that have an error.
    """

    markers: dict[dt_.date, str]
    rows: DataFrame
    failed: Callable[[], DataFrame]


def short_key(*parts) -> str:
    return hashlib.sha1(repr(parts).encode()).hexdigest()[:16]


def featured_days(spark: SparkSession, tables: str, markers: dict[dt_.date, str], mode: str,
                  allowed: Sequence[str]) -> DataFrame:
    """Parsed rows of committed days with their features; error rows keep their line and ``error``.

    Each day is parsed once for all run dates whose window holds it.
    """
    days = DayTables(spark, S.job_dir(spark, "featured_days", tables, f"{mode}_{short_key(*allowed)}"))
    todo = days.missing(markers)
    if todo:
        parsed = P.parse_impressions(read_table(spark, tables, "impression_log").where(F.col("dt").isin(todo)))
        if mode == "mixed":
            featured = P.extract_mixed(parsed, allowed)
        else:
            bad = F.when(F.col("bad_token"), F.lit(P.ERROR_BAD_TOKEN))
            featured = P.extract_categorical(parsed, allowed, keep_bad=True).withColumn("error", F.coalesce("error", bad))
        line = F.when(F.col("error").isNotNull(), F.col("line")).alias("line")
        rows = featured.select("log_id", "label", "ts", "features", "error", line, "dt")
        days.load({"rows": rows}, {d: markers[d] for d in todo})
    schema = f"log_id bigint, label int, ts timestamp_ntz, features {FEATURE_TYPES[mode]}, error string, line string"
    return days.read("rows", schema, markers)


def _window_days(spark: SparkSession, tables: str, w: L.Window, mode: str, allowed: Sequence[str],
                 shared: SharedDays | None) -> SharedDays:
    """The days of one window, taken from ``shared`` where the caller has them."""
    if shared:
        return SharedDays({day: shared.markers[day] for day in w.days()}, shared.rows, shared.failed)
    markers = L.require_committed(read_table(spark, tables, "log_days"), w.days(), f"window of {w.run_date.isoformat()}")
    rows = featured_days(spark, tables, markers, mode, allowed)
    return SharedDays(markers, rows, lambda: rows.where(F.col("error").isNotNull()))


def current_folder(spark: SparkSession, tables: str, kind: str, run_date) -> str | None:
    """Folder of the latest ``mixed_dataset`` or ``sampled_dataset`` of a run date."""
    named = S.current(spark, S.job_dir(spark, kind, tables)).where(F.col("name") == L.as_date(run_date).isoformat())
    return next((r["path"] for r in named.collect()), None)


def _prepared(spark: SparkSession, base: str, run_date: dt_.date, version: str, failed: Callable[[], DataFrame],
              rows: DataFrame, counts: Callable[[], DataFrame]) -> Dataset:
    """The finished dataset of a run date and version, written first if there is none."""
    root = S.qualified(spark, f"{base}/{run_date.isoformat()}/{version}")
    done = S.finished(spark, root, "libsvm")
    path = done[0] if done else S.new_attempt(root)
    if not done:
        S.write_table(failed().select("split", "log_id", "dt", "line", "error"), f"{path}/quarantine")
        S.write_table(V.build_vocabulary(counts()), f"{path}/vocabulary_table")
    vocab = spark.read.parquet(f"{path}/vocabulary_table")
    if not done:
        S.write_text(V.vocabulary_lines(vocab), f"{path}/vocabulary")
        own = E.encode(rows.drop("ts"), vocab)
        for split in ("train", "test"):  # each by itself, as one write of both would sort all rows by split
            S.write_table(own.where(F.col("split") == split).drop("split"), f"{path}/rows/split={split}")
    encoded = spark.read.parquet(f"{path}/rows")
    if not done:
        line = E.libsvm_line(F.col("label"), F.col("indices"), F.col("values"))
        S.write_text(encoded.select("split", line.alias("value")), f"{path}/libsvm", ["split"])
    name = spark.createDataFrame([(run_date.isoformat(),)], "name string")
    if S.current(spark, base).where(F.col("path") == path).join(name, "name").isEmpty():
        S.publish(name, base, path)
    return Dataset(path, vocab, encoded, rows)


def mixed_dataset(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, train_days: int = 30,
                  test_days: int = 1, allowed: Sequence[str] = T.DEFAULT_ALLOWED, threshold: float = 30,
                  counts: Callable[[], DataFrame] | None = None, shared: SharedDays | None = None) -> Dataset:
    """A run date's mixed-feature vocabulary and encoded train and test rows.

    ``counts`` gives the feature counts where the caller has them, ``shared`` the parsed days.
    """
    w = L.Window(L.as_date(run_date), train_days, test_days)
    days = _window_days(spark, tables, w, "mixed", allowed, shared)
    rows = L.window_rows(days.rows, w).where(F.col("error").isNull()).drop("error", "line")
    version = short_key(sorted(days.markers.items()), train_days, test_days, tuple(allowed), float(threshold))
    return _prepared(spark, S.job_dir(spark, "mixed_dataset", tables), w.run_date, version,
                     lambda: L.window_rows(days.failed(), w), rows,
                     counts or (lambda: V.feature_counts(rows.where(F.col("split") == "train"), threshold)))


def sampled_dataset(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, train_days: int = 30,
                    test_days: int = 1, allowed: Sequence[str] = T.DEFAULT_ALLOWED, threshold: float = 20.0,
                    as_of=None, seed: int = 42, exponent: float = 0.25,
                    counts: Callable[[], DataFrame] | None = None, shared: SharedDays | None = None) -> Dataset:
    """A run date's weighted vocabulary and one-hot rows, train rows downsampled.

    Train rows are aged against ``as_of`` (default: midnight after the run
    date), rows with no time or no positive age are dropped, and non-clicks are
    kept with probability ``age^-exponent``.  Test rows are neither aged nor
    sampled.  ``counts`` gives the weighted feature counts where the caller has them,
    ``shared`` the parsed days.
    """
    w = L.Window(L.as_date(run_date), train_days, test_days)
    days = _window_days(spark, tables, w, "categorical", allowed, shared)
    as_of = SM.as_timestamp(as_of or SM.midnight_after(w.run_date))
    good = L.window_rows(days.rows, w).where(F.col("error").isNull()).drop("error", "line")
    aged = SM.event_age(good.where(F.col("split") == "train"), as_of)
    train = SM.downsample_negatives(aged, seed=seed, exponent=exponent)
    test = good.where(F.col("split") == "test").select(
        "*", F.lit(None).cast("int").alias("age_days"), F.lit(None).cast("double").alias("weight")
    )
    cols = ["split", "log_id", "dt", "label", "age_days", "weight", "features"]
    rows = train.select(*cols).unionByName(test.select(*cols))
    version = short_key(
        sorted(days.markers.items()), train_days, test_days, tuple(allowed), float(threshold), str(as_of), seed, exponent)
    return _prepared(spark, S.job_dir(spark, "sampled_dataset", tables), w.run_date, version,
                     lambda: L.window_rows(days.failed(), w), rows,
                     counts or (lambda: V.weighted_feature_counts(train, threshold)))


def prepare_mixed_dataset(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, train_days: int = 30,
                          test_days: int = 1, allowed: Sequence[str] = T.DEFAULT_ALLOWED, threshold: float = 30,
                          counts: Callable[[], DataFrame] | None = None, shared: SharedDays | None = None) -> DataFrame:
    """Encoded train and test rows of a run date, numbers of ctr features kept."""
    ds = mixed_dataset(spark, tables, run_date, train_days, test_days, allowed, threshold, counts, shared)
    return ds.rows.select("split", "log_id", "dt", "label", "indices", "values")


def prepare_sampled_dataset(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, train_days: int = 30,
                            test_days: int = 1, allowed: Sequence[str] = T.DEFAULT_ALLOWED, threshold: float = 20.0,
                            as_of=None, seed: int = 42, counts: Callable[[], DataFrame] | None = None,
                            shared: SharedDays | None = None) -> DataFrame:
    """One-hot rows of a run date with downsampled, weighted train rows."""
    ds = sampled_dataset(spark, tables, run_date, train_days, test_days, allowed, threshold, as_of, seed,
                         counts=counts, shared=shared)
    return ds.rows.select("split", "log_id", "dt", "label", "age_days", "weight", "indices", "values")
