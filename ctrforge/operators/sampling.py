"""Event age, age-decayed downsampling of non-clicks and inverse-probability weights.

The random draw is a hash of the seed and the record id (see
``md5_uniform``), so it is the same on every rerun, retry and partitioning,
copies of one record share their outcome, and the filter is deterministic
enough for Catalyst to push it down.
"""

from __future__ import annotations

import datetime as dt_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrforge.functions.stats import md5_uniform


def as_timestamp(value) -> dt_.datetime:
    if isinstance(value, dt_.datetime):
        return value
    if isinstance(value, dt_.date):
        return dt_.datetime(value.year, value.month, value.day)
    return dt_.datetime.fromisoformat(str(value))


def midnight_after(day) -> dt_.datetime:
    d = day if isinstance(day, dt_.date) else dt_.date.fromisoformat(str(day))
    return dt_.datetime(d.year, d.month, d.day) + dt_.timedelta(days=1)


def age_days(ts: Column, as_of) -> Column:
    """``ceil(seconds from ts to as_of / 86400)`` as INT."""
    ref = F.lit(as_timestamp(as_of)).cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", ts, ref)
    return F.ceil(seconds / F.lit(86400.0)).cast("int")


def event_age(df: DataFrame, as_of, ts: str = "ts") -> DataFrame:
    """Add ``age_days``; drop rows with no time or an age of 0 or less."""
    return df.withColumn("age_days", age_days(F.col(ts), as_of)).where(
        F.col("age_days").isNotNull() & (F.col("age_days") > 0)
    )


def sample_uniform(key: Column, seed: int) -> Column:
    return md5_uniform(F.lit(f"sample:{seed}:"), key.cast("string"))


def with_last_age(df: DataFrame, key: str = "log_id", seed: int = 42, exponent: float = 0.25) -> DataFrame:
    """Add ``last_age``, until which :func:`downsample_negatives` keeps a non-click, a million days at most.

    A row's random number stays the same while its keep probability falls with
    age: so it drops out once and for all.
    """
    # Generated columns are computed once for each row; projected ones again for every use.
    drawn = df.select("*", F.explode(F.array(sample_uniform(F.col(key), seed))).alias("_u"))
    guess = F.floor(F.least(F.pow("_u", F.lit(-1 / exponent)), F.lit(1e6)))
    near = drawn.select("*", F.explode(F.array(guess)).alias("_guess"))
    ages = [F.greatest(F.col("_guess") + step, F.lit(1)).cast("double") for step in (-1, 0, 1)]  # rounding can miss by one
    last = F.greatest(*[F.when(F.col("_u") < F.pow(age, F.lit(-exponent)), age).otherwise(0.0) for age in ages]).cast("int")
    return near.select(*df.columns, F.explode(F.array(last)).alias("last_age"))


def downsample_negatives(
    aged: DataFrame, key: str = "log_id", seed: int = 42, exponent: float = 0.25
) -> DataFrame:
    """Keep every click and a non-click with probability ``age^-exponent``; add ``weight``.

    ``weight`` is the inverse keep probability: ``age^exponent`` for kept
    non-clicks and 1 for clicks.
    """
    age = F.col("age_days").cast("double")
    keep = (F.col("label") == 1) | (sample_uniform(F.col(key), seed) < F.pow(age, F.lit(-exponent)))
    return aged.where(keep).withColumn(
        "weight",
        F.when(F.col("label") == 0, F.pow(age, F.lit(exponent))).otherwise(F.lit(1.0)),
    )
