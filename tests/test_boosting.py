"""Boosting stump golden case and model round trip."""

import pytest
from pyspark.sql import functions as F

from ctrforge.operators import boosting as B


def _rows(spark):
    # Four made-up positives hold feature 1, four negatives hold nothing.
    data = [(i, 1.0, [1], [1.0]) for i in range(4)] + [(10 + i, 0.0, [], []) for i in range(4)]
    return spark.createDataFrame(data, "rid long, label double, fids array<int>, vals array<double>").withColumn("w", F.lit(1.0))


def test_resumed_fit_equals_uninterrupted(spark):
    import random

    rng = random.Random(11)
    # Made-up rows: three presence features and one numeric feature with a planted signal.
    data = []
    for i in range(400):
        fids, vals = [], []
        for f in (1, 2, 3):
            if rng.random() < 0.5:
                fids.append(f)
                vals.append(1.0)
        x = round(rng.random(), 3)
        fids.append(4)
        vals.append(x)
        y = 1.0 if rng.random() < 0.2 + 0.5 * (1 in fids) * x else 0.0
        data.append((i, y, 1.0, fids, vals))
    rows = spark.createDataFrame(data, "rid long, label double, w double, fids array<int>, vals array<double>")
    p = B.BoosterParams(max_depth=2, num_rounds=5, sub_sample=0.8, col_sample=0.8, checkpoint_interval=2)
    full = B.fit(rows, p)
    saved = []
    B.fit(rows, p, stop_after=3, on_checkpoint=lambda e: saved.append(B.Ensemble.from_metadata(e[0].metadata(), list(e[0].nodes))))
    assert saved and saved[-1].num_trees == 2
    resumed = B.fit(rows, p, start=saved[-1])
    a = {r["rid"]: r["probability"] for r in B.score(full, rows, "fids", "vals").collect()}
    b = {r["rid"]: r["probability"] for r in B.score(resumed, rows, "fids", "vals").collect()}
    assert a == b


def _brute_force(rows, p, node=1, depth=0):
    """Nodes of one tree at margin 0, found by trying every observed value of every feature."""
    def side(part):
        return sum(0.5 - y for y, _ in part), 0.25 * len(part)

    def score(part):
        g, h = side(part)
        return g * g / (h + 1.0)

    g, h = side(rows)
    best = None
    for f in sorted({f for _, x in rows for f in x}) if depth < p.max_depth else []:
        for cut in sorted({x[f] for _, x in rows if f in x}):
            for missing_left in (False, True):
                left = [r for r in rows if (r[1][f] <= cut if f in r[1] else missing_left)]
                right = [r for r in rows if not (r[1][f] <= cut if f in r[1] else missing_left)]
                gain = round((score(left) + score(right) - score(rows)) / 2, 9)
                if gain > 0 and min(side(left)[1], side(right)[1]) >= p.min_child_weight:
                    best = min(best or (1,), (-gain, f, cut, missing_left, left, right), key=lambda b: b[:4])
    if not best:
        return {node: (None, None, None, round(-g / (h + 1.0) * p.eta, 6))}
    _, f, cut, missing_left, left, right = best
    return ({node: (f, cut, missing_left, None)} | _brute_force(left, p, 2 * node, depth + 1)
            | _brute_force(right, p, 2 * node + 1, depth + 1))


@pytest.mark.parametrize("partitions", [1, 7])
def test_tree_equals_brute_force(spark, monkeypatch, partitions):
    import random

    rng = random.Random(5)
    data = []
    for i in range(300):
        x = {f: 1.0 for f in (1, 2, 3) if rng.random() < 0.4} | ({4: float(rng.randrange(6))} if rng.random() < 0.8 else {})
        data.append((i, float(rng.random() < 0.2 + 0.3 * (1 in x) + 0.08 * x.get(4, 0)), 1.0, list(x), list(x.values())))
    rows = spark.createDataFrame(data, "rid long, label double, w double, fids array<int>, vals array<double>")
    monkeypatch.setattr(B, "LEAST_TASK_ROWS", 300)
    monkeypatch.setattr(B, "MOST_TASK_ROWS", 300 // partitions)
    p = B.BoosterParams(max_depth=3, num_rounds=1, sub_sample=1.0, col_sample=1.0)
    found = {n.node: (n.feature_id, n.threshold, n.missing_left, None if n.leaf is None else round(n.leaf, 6)) for n in B.fit(rows, p).nodes}
    assert found == _brute_force([(y, dict(zip(f, v))) for _, y, _, f, v in data], p)
    assert max(found) > 7


def test_models_trained_together_equal_single_ones(spark):
    rows = _rows(spark).withColumn("fold", (F.col("rid") % 2).cast("int"))
    deep, flat = (B.BoosterParams(max_depth=d, num_rounds=r, min_child_weight=0.1) for d, r in ((3, 4), (1, 2)))
    together = B.fit_all(rows, [B.Fit(deep), B.Fit(flat), B.Fit(flat, held_out=1)])
    assert [m.num_trees for m in together] == [4, 2, 2]
    assert together[0].nodes == B.fit(rows, deep).nodes and together[1].nodes == B.fit(rows, flat).nodes
    assert together[2].nodes == B.fit(rows.where("fold = 0"), flat).nodes


def test_joint_scores_equal_those_tree_by_tree():
    import numpy as np

    rng = np.random.default_rng(3)

    def tree(t, node=1):
        """A made-up tree of uneven depth."""
        if node > 40 or rng.random() < 0.2 * (node > 1):
            return [B.Node(t, node, t % 2, leaf=float(rng.normal()))]
        own = B.Node(t, node, t % 2, int(rng.integers(1, 7)), float(rng.random()), bool(rng.random() < 0.5))
        return [own, *tree(t, 2 * node), *tree(t, 2 * node + 1)]

    model = B.Ensemble(B.BoosterParams(num_class=2), [n for t in range(9) for n in tree(t)], 9)
    row, fid = np.nonzero(rng.random((500, 8)) < 0.5)
    x, expected = rng.random(len(row)), np.zeros((501, 2))
    for (_, k), nodes in model.trees().items():
        t = B.as_tree(nodes)
        expected[:, k] += t.leaf[B.reached(t, row, fid, x, np.zeros(501, np.int64))]
    assert (B.forest_margins(B.as_forest(model), row, fid, x, 501, 2) == expected).all()
    assert (B.forest_margins(B.as_forest(B.Ensemble(B.BoosterParams())), row, fid, x, 501, 1) == 0).all()


def test_repeated_rows_train_as_one_and_give_the_same_trees(spark, monkeypatch):
    data = [(i, float(i % 7 < 3 + i % 2), [1, 2], [float(i % 5), float(i % 3) / 2]) for i in range(600)]
    rows = spark.createDataFrame(data, "rid long, label double, fids array<int>, vals array<double>").withColumn("w", F.lit(1.0))
    p = B.BoosterParams(max_depth=3, num_rounds=4, sub_sample=1.0, col_sample=1.0)
    merged = B.merged_rows(rows.withColumn("fold", F.lit(-2)), B.split_candidates(rows))
    assert merged.count() == 30 and merged.agg(F.sum("n")).first()[0] == 600
    found = B.fit(rows, p).nodes
    monkeypatch.setattr(B, "merged_rows", lambda rows, cuts: rows.withColumn("n", F.lit(1)))
    assert found == B.fit(rows, p).nodes and len(found) > 20


def test_samples_of_repeated_rows_are_drawn_row_by_row(spark):
    data = [(i, float(i % 7 < 3 + i % 2), [1, 2], [float(i % 5), float(i % 3) / 2]) for i in range(600)]
    rows = spark.createDataFrame(data, "rid long, label double, fids array<int>, vals array<double>").withColumn("w", F.lit(1.0))
    p = B.BoosterParams(max_depth=3, num_rounds=4, sub_sample=0.6, col_sample=0.8)
    numbered = rows.withColumn("n", F.lit(1)).withColumn("fold", F.lit(-2))
    block = B.binned_blocks(numbered, B.split_candidates(rows), 1).collect()
    assert sum(len(b["label"]) for b in block) == 30 and sum(len(b["rid"]) for b in block) == 600
    apart = rows.withColumn("fold", (-2 - F.col("rid")).cast("int"))  # rows of different folds are never merged
    found = B.fit(rows, p).nodes
    assert found == B.fit(apart, p).nodes and len(found) > 20


def test_few_different_rows_of_many_tasks_train_in_one(spark, monkeypatch):
    data = [(i, float(i % 7 < 3 + i % 2), [1, 2], [float(i % 5), float(i % 3) / 2]) for i in range(600)]
    rows = spark.createDataFrame(data, "rid long, label double, fids array<int>, vals array<double>").withColumn("w", F.lit(1.0))
    p = B.BoosterParams(max_depth=3, num_rounds=4, sub_sample=0.6)
    expected = B.fit(rows, p).nodes
    monkeypatch.setattr(B, "LEAST_TASK_ROWS", 100)
    numbered = rows.withColumn("n", F.lit(1)).withColumn("fold", F.lit(-2))
    assert B.binned_blocks(numbered, B.split_candidates(rows), 1).getNumPartitions() == 1
    assert B.fit(rows, p).nodes == expected


def test_scoring_a_batch_with_many_trees_needs_little_memory():
    import tracemalloc

    import numpy as np

    nodes = [n for t in range(100) for k in range(3) for n in (
        B.Node(t, 1, k, 1 + t % 4, 0.5, False), B.Node(t, 2, k, leaf=0.1), B.Node(t, 3, k, leaf=-0.1))]
    forest = B.as_forest(B.Ensemble(B.BoosterParams(num_class=3), nodes, 100))
    row, fid = np.repeat(np.arange(10_000), 4), np.tile(np.arange(1, 5), 10_000)
    tracemalloc.start()
    B.forest_margins(forest, row, fid, np.linspace(0, 1, len(row)), 10_000, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6
