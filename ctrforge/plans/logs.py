"""Jobs over the raw impression log: scans, parsing, audits and ingest.

Each job takes the session and the folder holding the tables
(``impression_log``, ``log_days``, ...) and returns a DataFrame.  Jobs that
must leave files behind (quarantine tables, ingested days) write them below
the shared folder before returning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ctrforge.functions import tokens as T
from ctrforge.operators import parsing as P
from ctrforge.operators import reports as R
from ctrforge.session import read_table, scratch_dir
from ctrforge.sources import day_directories as DD
from ctrforge.sources import logs as L
from ctrforge.sources import sinks as S
from ctrforge.sources.day_tables import DayTables

# Longest stretch of committed days in the log span, the default scan range.
DEFAULT_SCAN_START = "2024-03-04"
DEFAULT_SCAN_END = "2024-04-14"


def _logs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "impression_log")


def _log_days(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "log_days")


def scan_daily_logs(
    spark: SparkSession, tables: str, start=DEFAULT_SCAN_START, end=DEFAULT_SCAN_END
) -> DataFrame:
    """Log lines of the day directories ``start..end``; fails naming uncommitted days."""
    return L.scan_daily_logs(_logs(spark, tables), _log_days(spark, tables), start, end).select(
        "log_id", "dt", "source_file", "line"
    )


def quarantine_parse_errors(spark: SparkSession, tables: str, parsed: DataFrame, job: str) -> str:
    """Write rows with an error, with their line, to the job's quarantine table."""
    path = S.job_dir(spark, job, tables, "quarantine")
    S.write_table(
        parsed.where(F.col("error").isNotNull()).select("log_id", "dt", "line", "error"), path
    )
    return path


def parse_impressions(spark: SparkSession, tables: str) -> DataFrame:
    """Every log row split into label, time and body, with ``error`` on unusable lines.

    Error rows are also written to a quarantine table with their line.
    """
    parsed = P.parse_impressions(_logs(spark, tables))
    quarantine_parse_errors(spark, tables, parsed, "parse_impressions")
    return parsed.select("log_id", "dt", "label", "ts", "body", "error")


def extract_categorical_features(
    spark: SparkSession, tables: str, allowed: Sequence[str] = T.DEFAULT_ALLOWED
) -> DataFrame:
    """Allow-listed ``category=value`` features of every parsable line."""
    parsed = P.good_impressions(_logs(spark, tables))
    return P.extract_categorical(parsed, allowed).select("log_id", "dt", "label", "features")


def extract_mixed_features(
    spark: SparkSession, tables: str, allowed: Sequence[str] = T.DEFAULT_ALLOWED
) -> DataFrame:
    """Allow-listed features where ``ctr`` categories keep their number."""
    parsed = P.good_impressions(_logs(spark, tables))
    return P.extract_mixed(parsed, allowed).select("log_id", "dt", "label", "features", "error")


def token_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Every token of every parsable line with its parts, for auditing input."""
    return P.token_breakdown(P.good_impressions(_logs(spark, tables)))


def malformed_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and distinct records per day and parse outcome."""
    return R.malformed_line_report(_logs(spark, tables))


def late_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and clicks per day directory and lag between directory day and event day."""
    return R.late_line_report(P.good_impressions(_logs(spark, tables)))


def impression_row_keys(spark: SparkSession, tables: str) -> DataFrame:
    """A stable ``(dt, line, occurrence)`` identity for every log row."""
    return R.impression_row_keys(_logs(spark, tables))


def daily_ctr_wilson(spark: SparkSession, tables: str, z: float = 1.96) -> DataFrame:
    """Impressions, clicks, click rate and Wilson bounds per day directory."""
    return R.ctr_with_bounds(P.good_impressions(_logs(spark, tables)), ["dt"], z)


def _segments(spark: SparkSession, tables: str) -> DataFrame:
    parsed = P.good_impressions(_logs(spark, tables))
    return R.with_segment(P.extract_categorical(parsed))


def segment_ctr_wilson(spark: SparkSession, tables: str, z: float = 1.96) -> DataFrame:
    """Impressions, clicks, click rate and Wilson bounds per (os, nets) segment."""
    return R.ctr_with_bounds(_segments(spark, tables), ["os", "nets"], z)


def segment_ctr_wilson_reference(spark: SparkSession, tables: str, z: float = 1.96) -> DataFrame:
    """Per-segment bounds with the project's own Wilson variant (n = clicks)."""
    return R.ctr_with_bounds(_segments(spark, tables), ["os", "nets"], z, sample_size="successes")


def rolling_window_split(
    spark: SparkSession, tables: str, run_date="2024-04-14", train_days: int = 30, test_days: int = 1
) -> DataFrame:
    """Rows of one run date's window marked ``train`` or ``test``."""
    split = L.rolling_window_split(
        _logs(spark, tables), _log_days(spark, tables), run_date, train_days, test_days
    )
    return split.select("log_id", "dt", "split", "line")


def _load_batches(spark: SparkSession, parsed: DataFrame, target: DayTables, batches: list[list], markers: dict) -> None:
    """Load the good and the error rows of each batch of days.

    A log that is not laid out by day is read as a whole for every batch.  So the
    few error rows of all batches are looked for once.
    """
    good = parsed.where(F.col("error").isNull()).select("log_id", "label", "ts", "body", "dt")
    bad = parsed.where(F.col("error").isNotNull()).select("log_id", "line", "error", "dt")
    if len(batches) > 1:
        path = scratch_dir(spark, "failed_lines")
        S.write_table(bad.where(F.col("dt").isin([day for days in batches for day in days])), path)
        bad = spark.read.parquet(path)
    for days in batches:
        own = F.col("dt").isin(days)
        target.load({"impressions": good.where(own), "quarantine": bad.where(own)}, {d: markers[d] for d in days})


def ingest_committed_days(
    spark: SparkSession,
    tables: str,
    reload_days: Sequence | None = None,
    batch_days: int = 7,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Load every committed day into a parsed impressions table, once.

    A rerun loads only days that are missing, whose commit marker was written
    again, or that ``reload_days`` names; a reloaded day replaces its earlier
    rows.  Error rows go to a quarantine table; one pass finds those of all
    batches.  ``stop_after_batches`` ends after that many batches of
    ``batch_days`` days.
    """
    target = DayTables(spark, S.job_dir(spark, "ingest_committed_days", tables))
    markers = L.commit_markers(_log_days(spark, tables))
    again = {L.as_date(d) for d in reload_days or []} & set(markers)
    todo = sorted(set(target.missing(markers)) | again)
    batches = [todo[i : i + batch_days] for i in range(0, len(todo), batch_days)][:stop_after_batches]
    if batches:
        _load_batches(spark, P.parse_impressions(_logs(spark, tables)), target, batches, markers)
    rows = target.read("impressions", "log_id bigint, label int, ts timestamp_ntz, body string", markers)
    return rows.select("log_id", "dt", "label", "ts", "body")


def import_day_directories(spark: SparkSession, directory: str) -> DataFrame:
    """Load text log lines from ``directory/yyyy/MM/dd`` into a table, committed days only.

    A day is committed when its directory holds ``_SUCCESS``.  A rerun loads new
    days and those whose marker was written again.
    """
    target = DayTables(spark, S.job_dir(spark, "import_day_directories", directory))
    markers = DD.committed_directories(spark, directory)
    todo = target.missing(markers)
    if todo:
        target.load({"lines": DD.day_lines(spark, directory, todo)}, {d: markers[d] for d in todo})
    return target.read("lines", "line string", markers).select("dt", "line")


def user_ctr_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's clicks and click rate over the 7 and 30 days before every day they are active on.

    Rows are counted per user and day first, so the window sees a user's days,
    however many impressions they have.
    """
    committed = L.committed_days(_log_days(spark, tables)).distinct()
    logs = _logs(spark, tables).join(committed, "dt", "left_semi")
    rows = P.extract_categorical(P.good_impressions(logs), ["uid"])
    known = rows.select("dt", "label", P.first_value(F.col("features"), "uid").alias("uid")).where(F.col("uid") != T.NO_VALUE)
    daily = known.groupBy("uid", "dt").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col("label").cast("bigint")).alias("_clicks"))
    day = F.datediff("dt", F.lit("1970-01-01").cast("date"))
    columns = []
    for n in (7, 30):
        before = W.partitionBy("uid").orderBy(day).rangeBetween(-n, -1)
        shown, clicked = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("_rows", "_clicks"))
        columns += [shown.alias(f"impressions_{n}d"), clicked.alias(f"clicks_{n}d"),
                    F.when(shown > 0, clicked / shown).alias(f"ctr_{n}d")]
    return daily.select("uid", "dt", *columns)
