"""Feature support counts and frequency-ranked vocabularies.

Counting explodes feature arrays and aggregates with map-side partial
aggregation, so a feature present in a third of all rows is combined per
partition before the shuffle.  Ranking assigns dense ids 1..V with a
distributed sort, never a single-partition window.
"""

from __future__ import annotations

import datetime as dt_
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrforge.operators import sampling as SM
from ctrforge.operators.ranking import dense_ids


def feature_occurrences(rows: DataFrame, features: str = "features") -> DataFrame:
    """One row per feature occurrence: ``feature`` (and ``value`` for struct features)."""
    dtype = rows.schema[features].dataType.elementType.simpleString()
    exploded = rows.select(F.explode(features).alias("_f"), *[c for c in rows.columns if c != features])
    if dtype.startswith("struct"):
        return exploded.select("*", F.col("_f.feature").alias("feature"), F.col("_f.value").alias("value")).drop("_f")
    return exploded.withColumnRenamed("_f", "feature")


def feature_counts(
    rows: DataFrame, threshold: float = 30, features: str = "features", by: Sequence[str] = ()
) -> DataFrame:
    """``(feature, support)``: occurrences (not rows), kept when strictly above ``threshold``.

    With ``by``, each group of these columns is counted by itself.
    """
    occ = feature_occurrences(rows.select(*by, features), features)
    return (
        occ.groupBy(*by, "feature")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") > F.lit(threshold))
    )


def counts_of_runs(
    rows: DataFrame, run_dates: list[dt_.date], train_days: int = 30, test_days: int = 1, threshold: float = 30
) -> DataFrame:
    """``(run_date, feature, support)``: the feature counts of several run dates from one pass.

    Occurrences are counted once by day, and each run date adds up its train days.
    """
    daily = feature_counts(rows, 0, by=["dt"])

    def support(run_date: dt_.date) -> Column:
        before = F.date_diff(F.lit(run_date), F.col("dt"))
        return F.sum(F.when(before.between(test_days, test_days + train_days - 1), F.col("support")))

    runs = F.array(*[F.struct(F.lit(d).alias("run_date"), support(d).alias("support")) for d in run_dates])
    each = daily.groupBy("feature").agg(runs.alias("runs")).select("feature", F.inline("runs"))
    return each.where(F.col("support") > F.lit(threshold)).select("run_date", "feature", "support")


def weighted_feature_counts(
    rows: DataFrame, threshold: float = 20.0, features: str = "features", weight: str = "weight"
) -> DataFrame:
    """``(feature, support)`` with support the sum of row weights over occurrences.

    Weights are summed as decimals so the result, the threshold test and the
    ranking do not depend on summation order.
    """
    occ = feature_occurrences(rows.select(features, weight), features)
    return (
        occ.groupBy("feature")
        .agg(F.sum(F.col(weight).cast("decimal(30,15)")).alias("_support"))
        .where(F.col("_support") > F.lit(threshold))
        .select("feature", F.col("_support").cast("double").alias("support"))
    )


def weighted_counts_of_runs(
    rows: DataFrame, run_dates: list[dt_.date], train_days: int = 30, test_days: int = 1, threshold: float = 20.0,
    seed: int = 42, exponent: float = 0.25,
) -> DataFrame:
    """``(run_date, feature, support)``: the weighted feature counts of several run dates from one pass.

    ``rows`` has log_id, dt, label, ts and features.  Each run date ages its rows
    against the midnight after it.  From one midnight to the next all ages grow
    by one, so occurrences are counted once by day, age and the age at which
    the row drops out, and these few counts are weighed for every run date.
    """
    first = min(run_dates)
    span = F.lit((max(run_dates) - first).days)
    aging, age = F.col("label") == 0, SM.age_days(F.col("ts"), SM.midnight_after(first))
    aged = SM.with_last_age(rows.where("ts is not null"), "log_id", seed, exponent).select(
        "features", "dt", "last_age", aging.alias("aging"), F.explode(F.array(age)).alias("age"))
    lasts = F.when(F.col("aging"), F.least(F.col("last_age") - F.col("age"), span)).otherwise(span)
    aged = aged.select("features", "dt", "aging", "age", lasts.alias("lasts")).where("lasts >= 0")
    counts = feature_occurrences(aged).groupBy("feature", "dt", "aging", "age", "lasts").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("*", F.explode(F.array(*[F.lit(d) for d in run_dates])).alias("run_date"))
    later, before = F.date_diff("run_date", F.lit(first)), F.date_diff("run_date", "dt")
    age = (F.col("age") + later).cast("double")
    kept = counts.where(before.between(test_days, test_days + train_days - 1) & (age > 0) & (later <= F.col("lasts")))
    # Of these precisions the product keeps all 15 decimals, as the sum over single rows does.
    weight = F.when(F.col("aging"), F.pow(age, F.lit(exponent))).otherwise(1.0).cast("decimal(22,15)")
    return (
        kept.groupBy("run_date", "feature").agg(F.sum(weight * F.col("n").cast("decimal(15,0)")).alias("_support"))
        .where(F.col("_support") > F.lit(threshold))
        .select("run_date", "feature", F.col("_support").cast("double").alias("support"))
    )


def build_vocabulary(counts: DataFrame) -> DataFrame:
    """``(feature, feature_id, support)``: ids 1..V by descending support, ties by feature bytes."""
    ties = [F.col("feature").cast("binary").asc()]
    return dense_ids(counts, "support", ties, "feature_id").select("feature", "feature_id", "support")


def vocabulary_lines(vocab: DataFrame) -> DataFrame:
    """``feature TAB feature_id TAB support`` text, one line per feature."""
    return vocab.select(
        F.concat_ws("\t", "feature", F.col("feature_id").cast("string"), F.col("support").cast("string")).alias(
            "value"
        )
    )


def read_vocabulary_lines(lines: DataFrame, support_type: str = "bigint") -> DataFrame:
    """Parse vocabulary text back into ``(feature, feature_id, support)``.

    The feature is everything before the last two tabs, so features holding a
    tab survive the round trip.
    """
    parts = F.split(F.col("value"), "\t")
    n = F.size(parts)
    return lines.select(
        F.array_join(F.slice(parts, F.lit(1), n - 2), "\t").alias("feature"),
        F.element_at(parts, -2).cast("bigint").alias("feature_id"),
        F.element_at(parts, -1).cast(support_type).alias("support"),
    )
