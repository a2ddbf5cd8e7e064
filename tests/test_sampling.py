"""Event age and the age-decayed sample weights."""

import datetime as dt

import pytest

from ctrforge.operators import sampling as SM
from ctrforge.operators import vocabulary as V
from ctrforge.sources import logs as L


def test_age_and_weights(spark):
    stamps = [dt.datetime(2024, 1, 31), dt.datetime(2024, 1, 30), dt.datetime(2024, 1, 29, 23, 59, 59),
              dt.datetime(2024, 1, 15), None]
    rows = spark.createDataFrame([(i, 1, t) for i, t in enumerate(stamps)], "log_id long, label int, ts timestamp_ntz")
    aged = {r["log_id"]: r["age_days"] for r in SM.event_age(rows, dt.datetime(2024, 1, 31)).collect()}
    assert aged == {1: 1, 2: 2, 3: 16}
    negs = spark.createDataFrame([(i, 0, a) for i, a in enumerate([1, 2, 16])], "log_id long, label int, age_days int")
    out = SM.downsample_negatives(negs, seed=42, exponent=0.25).collect()
    weights = {r["age_days"]: r["weight"] for r in out}
    assert weights[1] == 1.0
    for a, w in weights.items():
        assert w == pytest.approx(a ** 0.25)


def test_clicks_always_kept(spark):
    rows = spark.createDataFrame([(i, 1, 100) for i in range(200)], "log_id long, label int, age_days int")
    assert SM.downsample_negatives(rows).count() == 200


def test_counts_of_several_run_dates_draw_once_for_each_row(spark, capsys):
    first, dates = dt.date(2024, 2, 1), [dt.date(2024, 2, 1), dt.date(2024, 2, 3)]
    lines = [(i, first - dt.timedelta(1 + i % 9), int(i % 11 == 0), dt.datetime(2024, 1, 31) - dt.timedelta(hours=7 * (i % 50)), [f"os={i % 3}"])
             for i in range(600)]
    rows = spark.createDataFrame(lines, "log_id long, dt date, label int, ts timestamp_ntz, features array<string>")
    counts = V.weighted_counts_of_runs(rows, dates, 7, 1, 1.0)
    counts.explain()
    assert capsys.readouterr().out.count("md5(") == 1
    expected = {}
    for day in dates:
        train = L.window_rows(rows, L.Window(day, 7, 1)).where("split = 'train'")
        kept = SM.downsample_negatives(SM.event_age(train, SM.midnight_after(day)))
        expected |= {(day, r["feature"]): r["support"] for r in V.weighted_feature_counts(kept, 1.0).collect()}
    assert {(r["run_date"], r["feature"]): r["support"] for r in counts.collect()} == expected and len(expected) == 6
