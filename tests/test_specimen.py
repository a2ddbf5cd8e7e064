"""Multiclass jobs on made-up specimen lines, against plain Python."""

import math
from collections import Counter
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrforge.operators import boosting as B
from ctrforge.plans import specimen

BAD = ["", "a,b,c,d,class", "1,2,3,4", "1,2,3,4,x,y", "1,2,,4,x", "1,2,NA,4,x", "1,2,3,4, "]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw = np.random.default_rng(4)
    lines = [*BAD, *(f" {draw.normal(c, 0.6):.2f},{draw.normal():.2f},{draw.normal(-c, 0.6):.2f} ,{draw.integers(3)}, {'xyz'[c]}" for c in draw.choice(3, 240, p=[0.5, 0.3, 0.2]))]
    path = str(tmp_path_factory.mktemp("specimen"))
    spark.createDataFrame([*enumerate(lines)], "line_no bigint, line string").write.parquet(f"{path}/specimen_csv.parquet")
    return path, {i: ([float(x) for x in line.split(",")[:4]], line.split(",")[4].strip()) for i, line in enumerate(lines) if i >= len(BAD)}


def test_reading_indexing_and_splitting(spark, tables):
    path, rows = tables
    assert {r[0]: (list(r[1:5]), r[5]) for r in specimen.read_specimen_csv(spark, path).collect()} == rows
    assert {r.line_no: (r.features, r["class"]) for r in specimen.assemble_feature_vectors(spark, path).collect()} == rows
    ranked = sorted(Counter(c for _, c in rows.values()).items(), key=lambda c: (-c[1], c[0]))
    assert sorted(map(tuple, specimen.class_index_table(spark, path).collect())) == [(float(i), c, n) for i, (c, n) in enumerate(ranked)]
    index = {c: float(i) for i, (c, _) in enumerate(ranked)}
    assert {r.line_no: r.class_index for r in specimen.index_class_labels(spark, path).collect()} == {i: index[c] for i, (_, c) in rows.items()}
    u = {i: int(md5(f"split:123:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in rows}
    parts = {r.line_no: r.part for r in specimen.random_split_by_key(spark, path, (0.6, 0.3, 0.1)).collect()}
    assert parts == {i: (x >= 0.6) + (x >= 0.9) for i, x in u.items()}


def test_one_softmax_round_equals_a_search_of_all_splits(spark, tables):
    rows = specimen.labelled_rows(spark, tables[0]).collect()
    x, y = np.array([r.features for r in rows]), np.array([int(r.class_index) for r in rows])
    data = specimen.labelled_rows(spark, tables[0])
    model = specimen.fit_multiclass(spark, data, num_rounds=1, max_depth=1, eta=1.0)
    for k in range(3):
        g, h = 1 / 3 - (y == k), np.full(len(y), 2 / 9)
        score = lambda mine: g[mine].sum() ** 2 / (h[mine].sum() + 1)
        tried = [(score(x[:, f] <= cut) + score(x[:, f] > cut), f + 1, cut) for f in range(4) for cut in model.cuts[f + 1]]
        best = max(t[0] for t in tried)
        root, left, right = ({n.node: n for n in model.nodes if n.klass == k}[i] for i in (1, 2, 3))
        assert any(f == root.feature_id and cut == root.threshold and s == pytest.approx(best, rel=1e-5) for s, f, cut in tried)
        mine = x[:, root.feature_id - 1] <= root.threshold
        for node, side in ((left, mine), (right, ~mine)):
            assert node.leaf == pytest.approx(-g[side].sum() / (h[side].sum() + 1), abs=1e-4)


def walk(nodes, x):
    n = nodes[1]
    while n.leaf is None:
        n = nodes[2 * n.node + (x[n.feature_id - 1] > n.threshold)]
    return n.leaf


def test_history_and_scores_equal_margins_summed_by_hand(spark, tables):
    data = specimen.labelled_rows(spark, tables[0], weights=(0.6, 0.2, 0.1, 0.1))
    model = specimen.fit_multiclass(spark, data.where("part = 0"), num_rounds=4)
    names, losses = {0: "train", 2: "eval1", 3: "eval2"}, {}
    scored = {r.line_no: r.probability for r in specimen.predict_multiclass(model, data).collect()}
    for r in data.collect():
        margin = [0.0] * 3
        for (t, k), nodes in model.trees().items():
            margin[k] += walk(nodes, r.features)
            if k == 2:
                p = np.exp(margin) / np.exp(margin).sum()
                losses.setdefault((t + 1, names.get(r.part)), []).append(-math.log(p[int(r.class_index)]))
        assert scored[r.line_no] == pytest.approx(p.tolist())
    found = {(r["round"], r.dataset): r.loss for r in specimen.training_history(spark, tables[0], rounds=4).collect()}
    assert found == {k: pytest.approx(np.mean(v)) for k, v in losses.items() if k[1]}


def test_metrics(spark):
    pairs = [(0.0, 0.0)] * 5 + [(0.0, 1.0)] * 2 + [(1.0, 1.0)] * 3 + [(2.0, 0.0)]
    (found,) = specimen.weighted_f1(spark.createDataFrame(pairs, "class_index double, prediction double")).collect()
    assert tuple(found) == (11, pytest.approx(8 / 11), pytest.approx((7 * 10 / 13 + 3 * 6 / 8) / 11))


def test_best_setting_and_saved_pipeline(spark, tables):
    found = specimen.cross_validate_booster(spark, tables[0], depths=(1, 2), etas=(0.3,), folds=2).collect()
    best = max(found, key=lambda r: (round(r.mean_f1, 12), -r.max_depth))
    assert [r for r in found if r.best] == [best] and best.mean_f1 > 0.7 and len(found) == 2
    saved = specimen.model_save_reload(spark, tables[0])
    assert saved.where("same_after_reload").count() == saved.count() > 0
    assert saved.where(F.col("class") == F.col("predicted_class")).count() > 0.7 * saved.count()
