"""Streams: part files, committed days and scores, each row once."""

import os

import pytest
from pyspark.sql import functions as F

from ctrforge.operators import parsing as P
from ctrforge.plans import logs, training
from ctrforge.plans.features import per_day_feature_counts
from ctrforge.sources import sinks as S
from ctrforge.streaming import jobs


def test_stream_reads_part_files_and_new_ones_only_once(spark, tmp_path):
    log = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "impression_log.parquet")).limit(600)
    rows = log.collect()
    tables = f"file://{tmp_path}"
    part = lambda some: spark.createDataFrame(some, log.schema).coalesce(1).write.mode("append").parquet(f"{tables}/impression_log.parquet")
    part(rows[:200])
    part(rows[200:400])
    first = jobs.stream_parse_impressions(spark, tables).count()
    assert first == logs.parse_impressions(spark, tables).where("error is null").count() > 0
    part(rows[400:])
    again = jobs.stream_parse_impressions(spark, tables)
    assert again.count() == logs.parse_impressions(spark, tables).where("error is null").count() > first


def batches(spark, job, tables, kind):
    """Batches that a stream has written."""
    return spark.read.parquet(f"{S.job_dir(spark, job, tables)}/{kind}").select("batch").distinct().count()


@pytest.fixture
def small_files(spark, tmp_path):
    """Tables folder whose log has many small files."""
    log = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "impression_log.parquet"))
    log.repartition(6, "log_id").write.parquet(f"file://{tmp_path}/impression_log.parquet")
    return f"file://{tmp_path}"


def test_small_files_update_the_counts_together(spark, small_files):
    found = jobs.stream_daily_feature_counts(spark, small_files)
    log = spark.read.parquet(f"{small_files}/impression_log.parquet")
    expected = per_day_feature_counts(P.extract_categorical(P.good_impressions(log)))
    assert sorted(found.collect()) == sorted(expected.collect()) != []
    assert batches(spark, "stream_daily_feature_counts", small_files, "updates") == 1


def test_small_files_update_the_event_days_together(spark, small_files):
    found = {r["event_day"]: (r["impressions"], r["clicks"], r["late_rows"]) for r in jobs.stream_event_day_ctr(spark, small_files).collect()}
    expected = {}
    for r in logs.parse_impressions(spark, small_files).where("error is null and ts is not null").collect():
        n, clicks, late = expected.get(r["ts"].date(), (0, 0, 0))
        expected[r["ts"].date()] = (n + 1, clicks + r["label"], late + (r["dt"] > r["ts"].date()))
    assert found == expected != {}
    assert batches(spark, "stream_event_day_ctr", small_files, "updates") == 1


def test_later_lines_add_to_their_event_days_without_stored_state(spark, tmp_path):
    # Lines made up for the test: the second file is a day late for the first one's day.
    part = lambda day, *lines: spark.createDataFrame(
        [(i, day, "a", line) for i, line in enumerate(lines)], "log_id long, dt string, source_file string, line string").withColumn(
        "dt", F.col("dt").cast("date")).coalesce(1).write.mode("append").parquet(f"file://{tmp_path}/impression_log.parquet")
    read = lambda: {str(r["event_day"]): tuple(r)[1:] for r in jobs.stream_event_day_ctr(spark, f"file://{tmp_path}").collect()}
    part("2024-03-01", "1\t2024-03-01_10:00:00\tos&a:1", "0\t2024-03-01_11:00:00\tos&a:1")
    assert read() == {"2024-03-01": (2, 1, 0)}
    part("2024-03-02", "1\t2024-03-01_23:00:00\tos&a:1", "0\t2024-03-02_11:00:00\tos&a:1")
    assert read() == read() == {"2024-03-01": (3, 2, 1), "2024-03-02": (1, 0, 0)}
    root = S.job_dir(spark, "stream_event_day_ctr", f"file://{tmp_path}")
    assert S.table_exists(spark, f"{root}/_checkpoint/commits") and not S.table_exists(spark, f"{root}/_checkpoint/state")


def test_small_files_are_parsed_together_and_bad_lines_kept_apart(spark, small_files):
    good = jobs.stream_parse_impressions(spark, small_files)
    parsed = logs.parse_impressions(spark, small_files)
    assert good.exceptAll(parsed.where("error is null").select(good.columns)).isEmpty()
    assert good.count() == parsed.where("error is null").count()
    bad = spark.read.parquet(f"{S.job_dir(spark, 'stream_parse_impressions', small_files)}/quarantine")
    assert bad.count() == parsed.where("error is not null").count() > 0
    assert batches(spark, "stream_parse_impressions", small_files, "good") == 1


def commit(folder, day, text):
    (folder / day).mkdir(parents=True, exist_ok=True)
    (folder / day / "part-0").write_text(text)
    (folder / day / "_SUCCESS").touch()


def test_days_arrive_once_after_their_marker_in_any_order(spark, tmp_path):
    read = lambda: sorted((f"{r['dt']:%d}", r["line"]) for r in jobs.stream_committed_days(spark, str(tmp_path)).collect())
    assert read() == []
    commit(tmp_path, "2024/03/05", "e\ne\n")
    (tmp_path / "2024/03/04").mkdir()
    (tmp_path / "2024/03/04/part-0").write_text("unfinished\n")
    assert read() == [("05", "e"), ("05", "e")]
    commit(tmp_path, "2024/03/04", "d\n")
    commit(tmp_path, "2024/03/06", "")
    assert read() == read() == [("04", "d"), ("05", "e"), ("05", "e")]


def test_a_batch_cut_off_before_its_commit_is_written_again_with_the_same_days(spark, tmp_path):
    days = tmp_path / "days"
    commit(days, "2024/03/01", "a\n")
    jobs.stream_committed_days(spark, str(days))
    root = S.job_dir(spark, "stream_committed_days", str(days)).removeprefix("file:")
    for name in ("0", ".0.crc"):  # as if the run had ended before it noted the batch as done
        os.rename(f"{root}/_checkpoint/commits/{name}", tmp_path / f"moved{name}")
    commit(days, "2024/03/02", "b\n")
    assert sorted(r["line"] for r in jobs.stream_committed_days(spark, str(days)).collect()) == ["a", "b"]


def test_arriving_lines_get_the_scores_of_the_daily_run(spark, tables):
    found = {(r["log_id"], r["label"]): r["p1"] for r in jobs.stream_score_impressions(spark, tables).where("dt = '2024-04-08'").collect()}
    daily = training.score_with_booster(spark, tables, "2024-04-08").collect()
    assert daily and all(abs(found[r["log_id"], r["label"]] - r["p1"]) < 1e-9 for r in daily)


def test_scored_lines_are_parsed_once_for_scores_and_quarantine(spark, tables, monkeypatch):
    root = []
    monkeypatch.setattr(jobs, "load_ensemble", lambda spark, path, load=jobs.load_ensemble: root.append(path.removesuffix("/model")) or load(spark, path))
    scored = jobs.stream_score_impressions(spark, tables)
    parsed = P.extract_mixed(logs.parse_impressions(spark, tables))
    featured, bad = (spark.read.parquet(f"{root[0]}/{kind}") for kind in ("featured", "quarantine"))
    assert featured.count() == parsed.count() == scored.count() + bad.count()
    assert bad.where("line is null").isEmpty() and bad.count() == parsed.where("error is not null").count() > 0


def test_slots_add_up_to_the_test_day(spark, tables):
    slots = training.slot_quality_report(spark, tables).collect()
    day = training.score_with_booster(spark, tables).collect()
    assert sum(r["rows"] for r in slots) == len(day) and sum(r["clicks"] for r in slots) == sum(r["label"] for r in day)
    assert sum(r["predicted_clicks"] for r in slots) == pytest.approx(sum(r["p1"] for r in day))
    assert len({r["slot"] for r in slots}) == len(slots) > 1
