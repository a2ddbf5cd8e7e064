"""Audit and rate reports over parsed impressions.

Every report is a single grouped aggregation: Spark combines partial counts
map-side before the shuffle, so a hot key (one dominant segment or day) costs
one small record per partition rather than a skewed task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrforge.functions.stats import wilson_bounds, wilson_bounds_by_successes
from ctrforge.operators import parsing as P

# Numbers of one repeated line that are held in memory together.
NUMBERS_AT_ONCE = 10_000
# Lines that one task counts, all of which may differ.
LINES_AT_ONCE = 250_000


def ctr_with_bounds(
    df: DataFrame, by: Sequence[str], z: float = 1.96, sample_size: str = "trials"
) -> DataFrame:
    """Impressions, clicks, click rate and Wilson bounds per group of ``by``.

    ``sample_size="trials"`` is the textbook interval (n = impressions);
    ``"successes"`` is the project's own variant with n = clicks.
    """
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("clicks"),
    )
    ctr = F.col("clicks").cast("double") / F.col("impressions").cast("double")
    if sample_size == "trials":
        lower, upper = wilson_bounds(ctr, F.col("impressions"), z)
    elif sample_size == "successes":
        lower, upper = wilson_bounds_by_successes(F.col("clicks"), F.col("impressions"), z)
    else:
        raise ValueError(f"sample_size must be 'trials' or 'successes', not {sample_size!r}")
    return agg.select(
        *by,
        "impressions",
        "clicks",
        ctr.alias("ctr"),
        lower.alias("lower"),
        upper.alias("upper"),
    )


def with_segment(df: DataFrame, features: str = "features") -> DataFrame:
    """Add ``os`` and ``nets``: the values of the row's first ``os=`` and ``nets=`` features."""
    return df.withColumn("os", P.first_value(F.col(features), "os")).withColumn(
        "nets", P.first_value(F.col(features), "nets")
    )


def malformed_line_report(logs: DataFrame) -> DataFrame:
    """Lines and distinct records per (dt, outcome).

    Outcome: ``short_line``, ``bad_label``, ``bad_token``, ``missing_number``
    (mixed mode, default allow-list), then ``bad_time``, else ``ok``.
    """
    parsed = P.extract_mixed(P.parse_impressions(logs))
    bad_number = F.col("error") == P.ERROR_BAD_NUMBER
    outcome = (
        F.when(F.col("error").isNotNull() & ~bad_number, F.col("error"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )
    return (
        parsed.select("dt", "log_id", outcome.alias("outcome"))
        .groupBy("dt", "outcome")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("log_id").alias("distinct_records"),
        )
    )


def late_line_report(parsed_ok: DataFrame) -> DataFrame:
    """Lines and clicks per (dt, lag_days), lag = directory day minus event day."""
    return (
        parsed_ok.where(F.col("ts").isNotNull())
        .select(
            "dt",
            F.datediff(F.col("dt"), F.to_date(F.col("ts"))).cast("int").alias("lag_days"),
            "label",
        )
        .groupBy("dt", "lag_days")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("clicks"),
        )
    )


def impression_row_keys(logs: DataFrame) -> DataFrame:
    """``(dt, line, occurrence, n_identical)``: one row per log row.

    Identical lines of a day are counted with a grouped aggregation and then
    numbered 1..n, instead of sorting every row in a window.  Most lines differ,
    so they are dealt to as many tasks as keep each one's counts small.
    """
    tasks = max(1, math.ceil(logs.count() / LINES_AT_ONCE))
    counts = logs.select("dt", "line").repartition(tasks, "dt", "line").groupBy("dt", "line").agg(F.count(F.lit(1)).cast("int").alias("n_identical"))
    starts = F.sequence(F.lit(1), F.col("n_identical"), F.lit(NUMBERS_AT_ONCE))
    blocks = counts.select("*", F.explode(starts).alias("_start"))
    end = F.least(F.col("n_identical"), F.col("_start") + (NUMBERS_AT_ONCE - 1))
    return blocks.select("dt", "line", F.explode(F.sequence("_start", end)).alias("occurrence"), "n_identical")
