"""Jobs over committed days: reuse, replacement, restarts and backfills, on small invented logs."""

import datetime as dt
import subprocess
import sys
import textwrap

import pytest

from ctrforge.plans import backfill, datasets, features, logs
from ctrforge.sources.day_tables import DayTables
from ctrforge.sources.logs import UncommittedDaysError

DAY = dt.date(2024, 3, 1)


def write_tables(spark, folder, lines, markers):
    """Made-up log lines ``{day number: [line]}`` and commit times ``{day number: hour or None}``."""
    rows = [(100 * d + i, DAY + dt.timedelta(d), "part", line) for d, day in lines.items() for i, line in enumerate(day)]
    spark.createDataFrame(rows, "log_id bigint, dt date, source_file string, line string").write.mode("overwrite").parquet(
        f"{folder}/impression_log.parquet")
    days = [(DAY + dt.timedelta(d), None if h is None else dt.datetime(2024, 4, 1, h), 1) for d, h in markers.items()]
    spark.createDataFrame(days, "dt date, marker_written_at timestamp_ntz, file_count int").write.mode("overwrite").parquet(
        f"{folder}/log_days.parquet")
    return str(folder)


def line(label, os, uid=1):
    return f"{label}\t2024-03-01_10:00:00\tos&{os}:1\tuid&{uid}:1"


def test_reloaded_day_is_replaced_even_by_no_good_rows(spark, tmp_path):
    tables = write_tables(spark, tmp_path, {0: [line(1, "a"), "bad"], 1: [line(0, "b")]}, {0: 1, 1: 1, 2: None})
    before = logs.ingest_committed_days(spark, tables)
    assert sorted(r["log_id"] for r in before.collect()) == [0, 100]
    assert features.daily_feature_counts(spark, tables).count() == 2
    write_tables(spark, tmp_path, {0: ["bad"], 1: [line(0, "b"), line(0, "c")]}, {0: 2, 1: 1, 2: None})
    after = logs.ingest_committed_days(spark, tables)
    assert [r["log_id"] for r in after.collect()] == [100]  # day 1 keeps its marker, so it is not read again
    assert sorted(r["log_id"] for r in before.collect()) == [0, 100]
    assert [r["feature"] for r in features.daily_feature_counts(spark, tables).collect()] == ["os=b"]


def test_batches_take_their_error_rows_from_one_pass_over_the_log(spark, tmp_path, monkeypatch):
    # Made-up lines: malformed, null and repeated ones among good ones.
    lines = {0: [line(1, "a"), "bad", "bad"], 1: [None, line(0, "b")], 2: [], 3: ["2\t\tos&a:1"], 4: ["bad"]}
    tables = write_tables(spark, tmp_path, lines, {0: 1, 1: 1, 2: 1, 3: 1, 4: None})
    loads, load = [], DayTables.load
    monkeypatch.setattr(DayTables, "load", lambda self, frames, markers: loads.append(frames) or load(self, frames, markers))
    found = logs.ingest_committed_days(spark, tables, batch_days=1)
    assert sorted(r["log_id"] for r in found.collect()) == [0, 101]
    kept = [sorted((r["log_id"], r["line"], r["error"]) for r in frames["quarantine"].collect()) for frames in loads]
    short, label = "short_line", "bad_label"
    assert kept == [[(1, "bad", short), (2, "bad", short)], [(100, None, label)], [], [(300, "2\t\tos&a:1", label)]]
    assert not any("impression_log" in file for frames in loads for file in frames["quarantine"].inputFiles())


def test_new_application_loads_only_missing_days(spark, tmp_path):
    tables = write_tables(spark, tmp_path / "t", {0: [line(1, "a")], 1: [line(0, "b")]}, {0: 1, 1: 1})
    code = textwrap.dedent(f"""
        import sys
        from pyspark.sql import SparkSession
        from ctrforge.plans import logs
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.checkpoint.dir", "{tmp_path}/shared").getOrCreate())
        stop = int(sys.argv[1]) or None
        rows = logs.ingest_committed_days(spark, "{tables}", batch_days=1, stop_after_batches=stop)
        print("rows", sorted(r["log_id"] for r in rows.collect()))
    """)
    run = lambda stop: subprocess.run([sys.executable, "-c", code, stop], capture_output=True, text=True, check=True).stdout
    assert "rows [0]" in run("1")
    loads = set((tmp_path / "shared").rglob("impressions/load=*"))
    assert "rows [0, 100]" in run("0")
    assert len(loads) == 1 and len(set((tmp_path / "shared").rglob("impressions/load=*")) - loads) == 1


def test_earlier_dataset_stays_readable_and_each_run_date_equals_its_own_run(spark, tmp_path):
    days = {d: [line(int(i == 0), "a" if i < 3 else f"x{d}") for i in range(4)] for d in range(5)}
    tables = write_tables(spark, tmp_path, days, {0: 1, 1: 1, 2: 1, 3: 1, 4: None})
    day = lambda n: DAY + dt.timedelta(n)
    how = dict(train_days=2, threshold=2)
    single = datasets.prepare_mixed_dataset(spark, tables, day(3), **how)
    again = datasets.prepare_mixed_dataset(spark, tables, day(3), train_days=2, threshold=0)
    assert sorted(r["indices"] for r in single.collect()) == [[]] * 3 + [[1]] * 9
    assert max(max(r["indices"], default=0) for r in again.collect()) == 3
    many = backfill.backfill_mixed_datasets(spark, tables, day(4), days=3, **how)
    assert {r["run_date"] for r in many.collect()} == {day(2), day(3)}
    assert sorted(map(str, many.where(many.run_date == day(3)).drop("run_date").collect())) == sorted(map(str, single.collect()))
    with pytest.raises(UncommittedDaysError, match="2024-03-05"):
        datasets.prepare_mixed_dataset(spark, tables, day(4), **how)


def test_click_history_counts_only_earlier_committed_days(spark, tmp_path):
    lines = {0: [line(1, "a"), line(0, "a")], 1: [line(1, "a")], 7: [line(0, "a", 2), line(0, "a")], 8: [line(1, "a")]}
    tables = write_tables(spark, tmp_path, lines, {0: 1, 1: None, 7: 1, 8: 1})
    rows = {(r["uid"], (r["dt"] - DAY).days): tuple(r)[2:] for r in logs.user_ctr_history(spark, tables).collect()}
    assert rows == {
        ("1", 0): (0, 0, None, 0, 0, None), ("2", 7): (0, 0, None, 0, 0, None),
        ("1", 7): (2, 1, 0.5, 2, 1, 0.5), ("1", 8): (1, 0, 0.0, 3, 1, 1 / 3),
    }


def test_directories_without_marker_are_left_out(spark, tmp_path):
    for name, text, done in [("2024/03/01", b"a\t b\r\n\nc\rd \n", True), ("2024/03/02", b"no\n", False), ("2024/03/03", None, True)]:
        (tmp_path / name).mkdir(parents=True)
        if text is not None:
            (tmp_path / name / "part-0").write_bytes(text)
        if done:
            (tmp_path / name / "_SUCCESS").touch()
    found = logs.import_day_directories(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(DAY, ""), (DAY, "a\t b"), (DAY, "c"), (DAY, "d ")]


def test_category_information_equals_its_definition(spark, tmp_path):
    import math
    rows = [line(int(i % 4 == 0), "a" if i % 4 < 2 else "b", i) for i in range(80)]
    tables = write_tables(spark, tmp_path, {**{d: [] for d in range(29)}, 29: rows, 30: [line(0, "z")]}, {d: 1 for d in range(31)})
    out = {r["category"]: tuple(r)[1:] for r in features.category_click_information(spark, tables, DAY + dt.timedelta(30)).collect()}
    # os=a holds every click: p(a,1) = p(a,0) = 1/4 and p(b,0) = 1/2.
    told = 0.25 * math.log(0.25 / (0.5 * 0.25)) + 0.25 * math.log(0.25 / (0.5 * 0.75)) + 0.5 * math.log(0.5 / (0.5 * 0.75))
    assert out["os"] == pytest.approx((80, 2, 2, told, told - 1 / 160))
    assert out["uid"] == (80, 80, 0, 0.0, 0.0)


def test_drift_equals_its_definition(spark, tmp_path):
    import math
    days = {0: ["a", "a", "b"], 2: ["b", "c", None, None], 3: ["a"], 9: ["a", "d"], 30: ["a"]}
    lines = {d: [f"0\t\tuid&1:1\tuctr&k:0.{d}\tos&{v}:1\tos&z:1" if v else f"0\t\tuid&1:1\tuctr&k:0.{d}" for v in values] for d, values in days.items()}
    tables = write_tables(spark, tmp_path, {**lines, 1: [line(0, "x")]}, {**{d: 1 for d in days}, 1: None})
    right = {}
    for day, now in days.items():
        past = [v for d, values in days.items() if day - 7 <= d < day for v in values]
        if past:
            share = lambda values, v: values.count(v) / len(values)
            drift = sum(x * math.log(2 * x / (share(now, v) + share(past, v))) / 2
                        for v in {*now, *past} for x in (share(now, v), share(past, v)) if x)
            unseen = sum(v is not None and v not in past for v in now) / len(now)
            right[day, "os"] = (len(now), share(now, None), share(past, None), unseen, drift)
            right[day, "uid"] = right[day, "uctr"] = (len(now), 0, 0, 0, 0)
    found = {((r["dt"] - DAY).days, r["category"]): tuple(r)[2:] for r in features.category_drift_report(spark, tables).collect()}
    assert found.keys() == right.keys() and all(found[k] == pytest.approx(right[k]) for k in right)
