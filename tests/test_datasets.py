"""Datasets of run dates: sampled ones against plain Python, repeated ones, several at once."""

import datetime as dt
import random
from collections import Counter
from hashlib import md5

import pytest

from ctrforge.operators import vocabulary as V
from ctrforge.plans import backfill, datasets, evaluation, training
from ctrforge.sources import sinks as S

START = dt.date(2024, 3, 1)


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    """Made-up log lines of eight committed days, some of them days late."""
    draw, rows = random.Random(2), []
    for i in range(1500):
        day = START + dt.timedelta(i % 8)
        time = dt.datetime(day.year, day.month, day.day, draw.randrange(24), 5) - dt.timedelta(days=draw.choice([0, 0, 0, 1, 3, 90]))
        stamp = draw.choice([time.strftime("%Y-%m-%d_%H:%M:%S")] * 20 + ["bad", day.strftime("%Y-%m-%d_00:00:00")])
        tokens = "\t".join([f"os&{draw.choice('aaab')}:1", *([f"nets&{draw.choice('xyz')}:1"] * draw.choice([0, 1, 1, 2]))])
        rows.append((i, day, "part", f"{int(draw.random() < 0.2)}\t{stamp}\t{tokens}"))
    tables = str(tmp_path_factory.mktemp("logs"))
    spark.createDataFrame(rows, "log_id bigint, dt date, source_file string, line string").write.parquet(f"{tables}/impression_log.parquet")
    commit(spark, tables, dt.datetime(2024, 4, 1))
    return tables, rows


def commit(spark, tables, at):
    days = [(START + dt.timedelta(i), at, 1) for i in range(8)]
    spark.createDataFrame(days, "dt date, marker_written_at timestamp_ntz, file_count int").write.mode("overwrite").parquet(f"{tables}/log_days.parquet")


def plain_sample(rows, run_date, train_days, threshold):
    """Kept train rows (log_id: age, weight) and the weighted vocabulary of a run date."""
    as_of, kept, support = dt.datetime(run_date.year, run_date.month, run_date.day) + dt.timedelta(days=1), {}, Counter()
    for log_id, day, _, line in rows:
        label, stamp, *tokens = line.split("\t")
        if not 1 <= (run_date - day).days <= train_days or stamp == "bad":
            continue
        age = -(-(as_of - dt.datetime.strptime(stamp, "%Y-%m-%d_%H:%M:%S")).total_seconds() // 86400)
        u = int(md5(f"sample:42:{log_id}".encode()).hexdigest()[:8], 16) / 2**32
        if age > 0 and (label == "1" or u < age**-0.25):
            kept[log_id] = age, 1.0 if label == "1" else age**0.25
            for token in tokens:
                support[token.split(":")[0].replace("&", "=")] += kept[log_id][1]
    ranked = sorted((f for f in support if support[f] > threshold), key=lambda f: (-support[f], f))
    return kept, [(f, i + 1, pytest.approx(support[f])) for i, f in enumerate(ranked)]


def test_sampled_dataset_equals_plain_python(spark, logs):
    tables, rows = logs
    run_date = START + dt.timedelta(6)
    found = datasets.sampled_dataset(spark, tables, run_date, train_days=5, threshold=40.0)
    kept, vocabulary = plain_sample(rows, run_date, 5, 40.0)
    assert {r.log_id: (r.age_days, r.weight) for r in found.train.collect()} == {k: (a, pytest.approx(w)) for k, (a, w) in kept.items()}
    assert [tuple(r) for r in found.vocabulary.orderBy("feature_id").collect()] == vocabulary
    assert {r.log_id for r in found.test.collect()} == {r[0] for r in rows if r[1] == run_date}
    saved = V.read_vocabulary_lines(spark.read.text(f"{found.root}/vocabulary"), "double")
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, found.vocabulary.collect()))
    ids, names = {f: i for f, i, _ in vocabulary}, {r[0]: r[3].split("\t")[2:] for r in rows}
    for r in found.rows.collect():
        held = {ids.get(t.split(":")[0].replace("&", "=")) for t in names[r.log_id]} - {None}
        assert r.indices == sorted(held) and r["values"] == [1.0] * len(held)


def test_counts_of_several_run_dates_equal_single_ones(spark, logs):
    tables, rows = logs
    dates = [START + dt.timedelta(i) for i in (5, 6, 7)]
    found = backfill.backfill_sampled_datasets(spark, tables, dates[-1], 3, train_days=4, threshold=30.0)
    together = {(r.run_date, r.log_id) for r in found.where("split = 'train'").collect()}
    for run_date in dates:
        kept, vocabulary = plain_sample(rows, run_date, 4, 30.0)
        path = datasets.current_folder(spark, tables, "sampled_dataset", run_date)
        table = spark.read.parquet(f"{path}/vocabulary_table").orderBy("feature_id")
        assert [tuple(r) for r in table.collect()] == vocabulary
        assert {i for d, i in together if d == run_date} == kept.keys()


def test_backfilled_run_dates_share_one_parse_of_their_days(spark, logs, tmp_path):
    tables = str(tmp_path)
    spark.read.parquet(f"{logs[0]}/impression_log.parquet").write.parquet(f"{tables}/impression_log.parquet")
    commit(spark, tables, dt.datetime(2024, 4, 1))
    dates = [START + dt.timedelta(i) for i in (5, 6, 7)]
    found = backfill.backfill_mixed_datasets(spark, tables, dates[-1], 3, train_days=4, threshold=5)
    assert {r["run_date"] for r in found.select("run_date").distinct().collect()} == set(dates)
    manifests = spark.read.parquet(f"{S.job_dir(spark, 'featured_days', tables)}/*/manifest")
    assert manifests.select("load").distinct().count() == 1
    assert all(datasets.current_folder(spark, tables, "mixed_dataset", day) for day in dates)


def write_odd_tables(spark, folder):
    """Made-up log lines of eight days: malformed, null and repeated ones among good ones."""
    good = [f"{int(i % 5 == 0)}\t2024-03-0{1 + i % 8}_10:00:00\tos&{'ab'[i % 3 == 0]}:1\tnets&{'xy'[i % 2]}:1" for i in range(240)]
    odd = [None, "", "no tabs", "2\t2024-03-01_10:00:00\tos&a:1", "0\tbad time\tos&a:1", "1\t\t:", "0\t\tos", "0\t2024-03-02_10:00:00\t"]
    rows = [(i, START + dt.timedelta(i % 8), "part", text) for i, text in enumerate(good)]
    rows += [(1000 + i, START + dt.timedelta(day), "part", text) for i, text in enumerate(odd) for day in (0, 2, 2, 7)]
    spark.createDataFrame(rows + rows[:50], "log_id bigint, dt date, source_file string, line string").write.parquet(f"{folder}/impression_log.parquet")
    commit(spark, folder, dt.datetime(2024, 4, 1))
    return str(folder)


def written(spark, tables, kind, run_date):
    """Rows of every table of a run date's current dataset."""
    path = datasets.current_folder(spark, tables, kind, run_date)
    found = {name: spark.read.parquet(f"{path}/{name}") for name in ("quarantine", "vocabulary_table", "rows")}
    found |= {name: spark.read.text(f"{path}/{name}") for name in ("vocabulary", "libsvm")}
    return {name: sorted(map(str, table.select(*sorted(table.columns)).collect())) for name, table in found.items()}


@pytest.mark.parametrize("kind", ["sampled_dataset", "mixed_dataset"])
def test_backfilled_datasets_equal_single_ones_and_list_their_days_once(spark, tmp_path, monkeypatch, kind):
    together, single = (write_odd_tables(spark, tmp_path / name) for name in ("together", "single"))
    dates, how = [START + dt.timedelta(i) for i in (5, 6, 7)], {"train_days": 4, "threshold": 20}
    listed, featured_days = [], datasets.featured_days
    monkeypatch.setattr(datasets, "featured_days", lambda *args: listed.append(args) or featured_days(*args))
    getattr(backfill, f"backfill_{kind}s")(spark, together, dates[-1], 3, **how)
    assert len(listed) == 1
    for day in dates:
        getattr(datasets, kind)(spark, single, day, **how)
        found = written(spark, together, kind, day)
        assert found == written(spark, single, kind, day) and all(found.values())


def test_a_new_dataset_replaces_the_one_before(spark, logs):
    tables, _ = logs
    day = START + dt.timedelta(7)
    first = datasets.mixed_dataset(spark, tables, day, train_days=3, threshold=5)
    again = datasets.mixed_dataset(spark, tables, day, train_days=3, threshold=5)
    assert again.root == first.root == datasets.current_folder(spark, tables, "mixed_dataset", day)
    commit(spark, tables, dt.datetime(2024, 4, 2))
    second = datasets.mixed_dataset(spark, tables, day, train_days=3, threshold=5)
    assert second.root != first.root and datasets.current_folder(spark, tables, "mixed_dataset", day) == second.root
    assert sorted(map(repr, first.rows.collect())) == sorted(map(repr, second.rows.collect()))
    lines = spark.read.text(f"{second.root}/libsvm").groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in lines} == {"train": second.train.count(), "test": second.test.count()}


def test_a_new_metric_replaces_that_of_the_same_run(spark, tmp_path):
    run = lambda key, scores: [(i, START, key, f"[{y}.0,[{1 - s},{s}]]") for i, (y, s) in enumerate(scores)]
    write = lambda rows: spark.createDataFrame(rows, "pred_id bigint, run_date date, run_key string, line string").write.mode("overwrite").parquet(
        f"{tmp_path}/prediction_lines.parquet")
    write(run("a", [(0, 0.25), (1, 0.75)]) + run("b", [(1, 0.25), (0, 0.5), (0, 0.75)]))
    first = evaluation.prediction_auc_report(spark, str(tmp_path))
    assert {r.run_key: r.auc for r in first.collect()} == {"a": 0.0, "b": -0.5}
    write(run("a", [(1, 0.25), (0, 0.75)]))
    evaluation.prediction_auc_report(spark, str(tmp_path))
    assert {r.run_key: r.auc for r in evaluation.current_metrics(spark, str(tmp_path)).collect()} == {"a": -1.0, "b": -0.5}
    assert first.count() == 2


def test_alike_rows_go_through_stump_rounds_as_one(spark):
    rows = spark.createDataFrame([(i % 2, [1, 2] if i % 3 else []) for i in range(60)], "label int, indices array<int>")
    found = {(r["label"], tuple(r["indices"])): r["n"] for r in training.alike_rows(rows).collect()}
    assert found == {(0.0, (1, 2)): 20, (1.0, (1, 2)): 20, (0.0, ()): 10, (1.0, ()): 10}
