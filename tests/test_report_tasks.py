"""Tasks of the log reports: how many share the work, and that the results stay whole."""

import datetime as dt
from collections import Counter

import pytest

from ctrforge.operators import parsing as P
from ctrforge.operators import reports as R
from ctrforge.plans import features


@pytest.fixture(scope="module")
def log(spark):
    """Made-up log lines of ten days, some of them repeated."""
    rows = [(i, dt.date(2024, 3, 1 + i % 10), "part", f"{i % 2}\t2024-03-01_00:00:00\tos&{i % 7}:1\tuid&{i % 90}:1") for i in range(900)]
    return spark.createDataFrame(rows, "log_id bigint, dt date, source_file string, line string")


def test_a_line_is_split_once(log, capsys):
    P.good_impressions(log).select("label", "ts", "body").explain()
    assert capsys.readouterr().out.count("split(line") == 1


def test_more_lines_get_more_tasks_to_number_them(log, monkeypatch):
    monkeypatch.setattr(R, "LINES_AT_ONCE", 100)
    keys = R.impression_row_keys(log)
    assert keys.rdd.getNumPartitions() == 9
    rows = keys.collect()
    expected = Counter((r["dt"], r["line"]) for r in log.collect())
    assert {(r["dt"], r["line"], r["occurrence"]) for r in rows} == {(*k, i + 1) for k, n in expected.items() for i in range(n)}
    assert len(rows) == 900 and all(r["n_identical"] == expected[r["dt"], r["line"]] for r in rows)


def test_more_values_get_more_tasks_to_spread_their_counts(spark, log, tmp_path, monkeypatch):
    tables, tasks, write = str(tmp_path), {}, features.S.write_table
    log.write.parquet(f"{tables}/impression_log.parquet")
    days = [(dt.date(2024, 3, 1 + i), dt.datetime(2024, 4, 1), 1) for i in range(10)]
    spark.createDataFrame(days, "dt date, marker_written_at timestamp, file_count int").write.parquet(f"{tables}/log_days.parquet")
    whole = sorted(features.category_drift_report(spark, tables).drop("drift").collect())

    def watched(rows, path):
        tasks[path.rpartition("/")[2].rpartition("-")[0]] = rows.rdd.getNumPartitions()
        write(rows, path)

    monkeypatch.setattr(features.S, "write_table", watched)
    monkeypatch.setattr(features, "COUNTS_AT_ONCE", 10)
    assert sorted(features.category_drift_report(spark, tables).drop("drift").collect()) == whole != []
    assert tasks["drift"] > 10
