"""Wilson bounds, hashed uniforms and JVM-style number text."""

import pytest
from pyspark.sql import functions as F

from ctrforge.functions.stats import double_text, wilson_bounds, wilson_bounds_by_successes


@pytest.mark.parametrize(
    "imps,clicks,trials,successes",
    [
        (100, 10, (0.055229, 0.174367), (0.017876, 0.404156)),
        (1000, 100, (0.082909, 0.120152), (0.055229, 0.174367)),
        (10, 10, (0.722460, 1.0), (0.722460, 1.0)),
        (100, 0, (0.0, 0.036995), (0.0, 0.0)),
    ],
)
def test_wilson_golden(spark, imps, clicks, trials, successes):
    df = spark.createDataFrame([(imps, clicks)], "n long, k long")
    p = F.col("k") / F.col("n")
    lo, hi = wilson_bounds(p, F.col("n"))
    rlo, rhi = wilson_bounds_by_successes(F.col("k"), F.col("n"))
    r = df.select(lo.alias("a"), hi.alias("b"), rlo.alias("c"), rhi.alias("d")).collect()[0]
    assert r["a"] == pytest.approx(trials[0], abs=1e-6) and r["b"] == pytest.approx(trials[1], abs=1e-6)
    assert r["c"] == pytest.approx(successes[0], abs=1e-6) and r["d"] == pytest.approx(successes[1], abs=1e-6)


def test_double_text(spark):
    vals = [1.0, 0.05, 1.5e-4, 0.001, 1234567.0, 12345678.0, 1e7, -2.5e8]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(double_text(F.col("v"))).collect()]
    assert got == ["1.0", "0.05", "1.5E-4", "0.001", "1234567.0", "1.2345678E7", "1.0E7", "-2.5E8"]
