"""Column expressions for rates, confidence bounds, hashing and number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def md5_uniform(*parts: Column | str) -> Column:
    """A reproducible uniform number in [0, 1) from the text of ``parts``.

    The first eight hex digits of md5 of the concatenated text, read as an
    unsigned integer and divided by 2^32.  It depends only on the row's key,
    never on partitioning or task order, so reruns and retries agree.
    """
    text = F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])
    return F.conv(F.substr(F.md5(text), F.lit(1), F.lit(8)), 16, 10).cast("bigint") / F.lit(
        TWO_POW_32
    )


def wilson_bounds(p: Column, n: Column, z: float = 1.96) -> tuple[Column, Column]:
    """Wilson score interval of a rate ``p`` observed over ``n`` trials.

    ``(p + z^2/(2n) -/+ z*sqrt((p(1-p) + z^2/(4n))/n)) / (1 + z^2/n)``, clipped
    to [0, 1] against rounding.  NULL when ``n`` is 0 or NULL.
    """
    n = n.cast("double")
    z2 = z * z
    denom = F.lit(1.0) + F.lit(z2) / n
    center = p + F.lit(z2) / (F.lit(2.0) * n)
    margin = F.lit(z) * F.sqrt((p * (F.lit(1.0) - p) + F.lit(z2) / (F.lit(4.0) * n)) / n)
    valid = n > 0
    lower = F.when(valid, F.greatest(F.lit(0.0), F.least(p, (center - margin) / denom)))
    upper = F.when(valid, F.least(F.lit(1.0), F.greatest(p, (center + margin) / denom)))
    return lower, upper


def wilson_bounds_by_successes(
    clicks: Column, impressions: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """The project's own Wilson variant, whose sample size is the click count.

    Both bounds are 0 when either count is 0 or clicks exceed impressions.
    Its intervals are wider than the textbook ones; it is kept because earlier
    reports were computed this way.
    """
    p = clicks.cast("double") / impressions.cast("double")
    n = clicks.cast("double")
    z2 = z * z
    denom = F.lit(1.0) + F.lit(z2) / n
    center = p + F.lit(z2) / (F.lit(2.0) * n)
    margin = F.lit(z) * F.sqrt((p * (F.lit(1.0) - p) + F.lit(z2) / (F.lit(4.0) * n)) / n)
    degenerate = (clicks == 0) | (impressions == 0) | (clicks > impressions)
    lower = F.when(degenerate, F.lit(0.0)).otherwise((center - margin) / denom)
    upper = F.when(degenerate, F.lit(0.0)).otherwise((center + margin) / denom)
    return lower, upper


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def double_text(v: Column) -> Column:
    """Print a double like the JVM's ``Double.toString``.

    Plain notation when 0.001 <= |v| < 10^7 (``1.0``, ``0.05``), otherwise
    scientific (``1.5E-4``, ``1.2345678E7``).  Spark's cast already matches
    below 10^7; above it, the plain digits are rewritten as mantissa and
    exponent.
    """
    s = v.cast("string")
    plain_big = (F.abs(v) >= F.lit(1e7)) & ~s.contains("E") & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(s, "^-", "")
    int_part = F.substring_index(digits, ".", 1)
    frac_part = F.when(digits.contains("."), F.substring_index(digits, ".", -1)).otherwise(F.lit(""))
    tail = F.regexp_replace(F.concat(F.substr(int_part, F.lit(2)), frac_part), "0+$", "")
    mantissa = F.concat(
        F.substr(int_part, F.lit(1), F.lit(1)),
        F.lit("."),
        F.when(tail == "", F.lit("0")).otherwise(tail),
    )
    sci = F.concat(sign, mantissa, F.lit("E"), (F.length(int_part) - 1).cast("string"))
    return F.when(plain_big, sci).otherwise(s)
