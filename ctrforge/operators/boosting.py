"""Gradient-boosted trees (logistic and softmax), many models in one pass.

The learner follows the second-order boosting recipe of Chen and Guestrin
(KDD 2016): per row ``g`` and ``h`` from the current margin, leaf weight
``-G/(H+lambda)`` (clipped to ``max_delta_step`` when positive, shrunk by
``eta``), split gain ``(GL^2/(HL+l) + GR^2/(HR+l) - G^2/(H+l)) / 2``, a minimum
hessian sum per child, and a learned direction for rows that lack the feature.

How it runs on Spark:

* Training rows are binned once and cached as blocks of NumPy arrays.  Growing
  trees runs thousands of short jobs over these blocks, so they are RDD jobs: a
  DataFrame plan for each would cost more than the work in it.
* Each tree level is one job for all models, classes and open nodes.  A task
  sums ``g`` and ``h`` by node, feature and bin; the sums are shuffled by
  feature, every reducer finds the best split among its features, and only those
  splits reach the driver.
* Of two sibling nodes only the one with fewer rows is summed.  The reducers keep
  the sums of the level before, and the parent's less one child's are the other's.
* Rows that one task holds need no exchange: there one job grows the trees of all
  rounds up to the next checkpoint, by the same steps, with the models dealt to its tasks.
* Rows with equal bins, label and weight are one row that counts as often as it
  occurs, or as often as it is drawn into a tree's sample.  The sums are whole
  numbers, so the trees are the same.
* ``g`` and ``h`` are summed as integers (units of ``2^-20``), so neither
  partitioning nor a retried task changes a model.
* After each round the blocks' margins advance by the new trees.  Every
  ``checkpoint_interval`` rounds the blocks go to the checkpoint folder.
* Row and column sampling hash ``(seed, tree, key)``, so a rerun or a resumed
  run draws the same samples.
"""

from __future__ import annotations

import json
import math
import pickle
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.session import shared_root

UNIT = 2.0**20
FEATURE_BITS, BIN_BITS = 31, 10
# Rows that are worth a task of their own, and the most that one task should hold.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 50_000, 2_000_000
# With several models, tasks can share the models instead of the rows, of which each then holds all: up to this many times the least.
MOST_SHARES = 6
# The most rows that one task may draw samples from, where merging leaves few different ones.
MOST_DRAWN_ROWS = 10 * MOST_TASK_ROWS
# Pairs of a row and a tree that are scored together; they fit in a core's cache.
SCORED_CELLS = 250_000


@dataclass
class BoosterParams:
    max_depth: int = 2
    min_child_weight: float = 1.0
    num_rounds: int = 10
    eta: float = 0.3
    sub_sample: float = 0.8
    col_sample: float = 0.8
    max_delta_step: float = 0.0
    reg_lambda: float = 1.0
    num_class: int = 1
    bins: int = 32
    seed: int = 1
    checkpoint_interval: int = 10

    @property
    def run_key(self) -> str:
        """``depth_minChild_rounds_eta_subsample_colsample_maxDelta``."""
        def num(x: float) -> str:
            return repr(float(x))

        return "_".join(
            [str(int(self.max_depth)), str(int(self.min_child_weight)), str(int(self.num_rounds)),
             num(self.eta), num(self.sub_sample), num(self.col_sample), num(self.max_delta_step)]
        )


@dataclass
class Node:
    tree: int
    node: int
    klass: int = 0
    feature_id: int | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    leaf: float | None = None


@dataclass
class Ensemble:
    """A trained ensemble: nodes of every tree, the parameters that grew it, thresholds of numeric features."""

    params: BoosterParams
    nodes: list[Node] = field(default_factory=list)
    num_trees: int = 0
    cuts: dict[int, list[float]] | None = None

    def trees(self) -> dict[tuple[int, int], dict[int, Node]]:
        """Nodes by id of every (tree, class), in training order."""
        out: dict[tuple[int, int], dict[int, Node]] = {}
        for n in sorted(self.nodes, key=lambda n: (n.tree, n.klass)):
            out.setdefault((n.tree, n.klass), {})[n.node] = n
        return out

    def metadata(self) -> str:
        """Everything but the nodes, as JSON."""
        return json.dumps({"params": asdict(self.params), "num_trees": self.num_trees,
                           "cuts": None if self.cuts is None else list(self.cuts.items())})

    @staticmethod
    def from_metadata(text: str, nodes: list[Node]) -> Ensemble:
        d = json.loads(text)
        cuts = None if d["cuts"] is None else dict(d["cuts"])
        return Ensemble(BoosterParams(**d["params"]), nodes, d["num_trees"], cuts)

    def node_table(self, spark: SparkSession) -> DataFrame:
        rows = [(n.tree, n.node, n.klass, n.feature_id, n.threshold, n.missing_left, n.leaf) for n in self.nodes]
        return spark.createDataFrame(
            rows,
            "tree int, node int, class int, feature_id bigint, threshold double, missing_left boolean, leaf double",
        )


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


# ----------------------------------------------------------------------------- trees over entries


class Tree(NamedTuple):
    """A tree as arrays over its nodes in id order; the right child follows the left one."""

    feature: np.ndarray  # 0 at leaves and open nodes
    cut: np.ndarray  # values (or bins) up to this go left
    missing_left: np.ndarray
    child: np.ndarray
    leaf: np.ndarray


def as_tree(nodes: dict[int, Node], cuts: dict[int, list[float]] | None = None) -> Tree:
    """Arrays of a possibly unfinished tree; with ``cuts``, thresholds become bins."""
    ids = sorted(nodes)
    place = {node: i for i, node in enumerate(ids)}

    def cut(n: Node) -> float:
        if n.feature_id is None:
            return 0.0
        return n.threshold if cuts is None else bisect_left(cuts.get(n.feature_id, [1.0]), n.threshold)

    found = [nodes[i] for i in ids]
    return Tree(
        np.array([n.feature_id or 0 for n in found], np.int64), np.array([cut(n) for n in found], float),
        np.array([bool(n.missing_left) for n in found]), np.array([place.get(2 * i, 0) for i in ids], np.int64),
        np.array([n.leaf or 0.0 for n in found], float),
    )


def reached(tree: Tree, row: np.ndarray, fid: np.ndarray, x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Place of the node that each row reaches from place ``at``; entry ``i`` says that ``row[i]`` has ``x[i]`` for ``fid[i]``."""
    while (wanted := tree.feature[at]).any():
        hit = np.flatnonzero(fid == wanted[row])
        left = tree.missing_left[at]
        left[row[hit]] = x[hit] <= tree.cut[at[row[hit]]]
        at = np.where(wanted > 0, tree.child[at] + 1 - left, at)
    return at


def entries(ids: pa.Array, values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, feature id and value of every entry of two list columns, without missing values."""
    sizes = pa.compute.fill_null(pa.compute.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    row, fid = np.repeat(np.arange(len(ids)), sizes), ids.flatten().to_numpy(zero_copy_only=False)
    x = values.flatten().to_numpy(zero_copy_only=False).astype(float)
    known = ~np.isnan(x)
    return row[known], fid[known].astype(np.int64), x[known]


# ----------------------------------------------------------------------------- binning


def split_candidates(rows: DataFrame, bins: int = 32) -> dict[int, list[float]]:
    """Candidate thresholds of numeric features: distinct approximate quantiles plus the maximum.

    Presence features, whose values are all 1.0, are left out: their only split is
    present versus absent.  So the result has ``bins`` numbers at most for each
    numeric feature, however large the vocabulary is.
    """
    qs = [q / bins for q in range(1, bins)]
    cells = rows.select(F.explode(F.arrays_zip(F.col("fids").alias("f"), F.col("vals").alias("v"))).alias("e")).select(
        "e.f", "e.v").where(~F.isnan("v"))
    numeric = [r["f"] for r in cells.where("v != 1.0").select("f").distinct().collect()]
    if not numeric:
        return {}
    found = cells.where(F.col("f").isin(numeric)).groupBy("f").agg(
        F.percentile_approx("v", qs, 10000).alias("q"), F.max("v").alias("hi")).collect()
    return {int(r["f"]): sorted({float(x) for x in r["q"]} | {float(r["hi"])}) for r in found}


def merged_rows(rows: DataFrame, cuts: dict[int, list[float]]) -> DataFrame:
    """Rows that no split can tell apart as one row, with their number ``n``."""

    @F.arrow_udf("array<double>")
    def bin_ends(ids: pa.Array, vals: pa.Array) -> pa.Array:
        fid, x = ids.flatten().to_numpy(zero_copy_only=False), vals.flatten().to_numpy(zero_copy_only=False).astype(float)
        for f, c in cuts.items():
            mine = (fid == f) & ~np.isnan(x)
            x[mine] = np.append(c, np.inf)[np.searchsorted(c, x[mine])]
        sizes = pa.compute.fill_null(pa.compute.list_value_length(vals), 0).to_numpy(zero_copy_only=False)
        return pa.ListArray.from_arrays(np.cumsum([0, *sizes]).astype(np.int32), pa.array(x))

    key = ["label", "w", "fold", "fids", "vals"]
    counted = rows.withColumn("vals", bin_ends("fids", "vals")).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.xxhash64(*key).alias("rid"), *key, "n")


def joined(blocks: list[dict]) -> dict:
    """Several blocks as one, in which rows with equal entries, label, weight and fold are one row.

    ``rid`` keeps the keys of all rows, those of one merged row from its place in ``first`` on.
    """
    offsets = np.cumsum([0, *(len(b["label"]) for b in blocks)])
    members = np.cumsum([0, *(len(b["rid"]) for b in blocks)])
    b = {c: np.concatenate([x[c] for x in blocks]) for c in ("rid", "label", "w", "fold", "n", "fid", "bin")}
    row = np.concatenate([x["row"] + o for x, o in zip(blocks, offsets)])
    first = np.concatenate([x["first"] + o for x, o in zip(blocks, members)])
    rows, entry = len(b["label"]), (b["fid"] << BIN_BITS) | b["bin"]
    sizes = np.bincount(row, minlength=rows)
    start = np.cumsum(sizes) - sizes
    place = np.arange(len(row)) - start[row]
    # Rows are gathered by a hash of their entries and then compared with the first one of their group.
    digest = np.zeros(rows, np.int64)
    np.add.at(digest, row, (uniform(3, 0, entry + (place << 42)) * 2.0**53).astype(np.int64))
    order = np.lexsort((digest, b["fold"], b["w"], b["label"]))
    change = np.ones(rows, bool)
    change[1:] = np.any([np.diff(x[order]) != 0 for x in (digest, b["fold"], b["w"], b["label"])], axis=0)
    leader = np.empty(rows, np.int64)
    leader[order] = order[np.flatnonzero(change)][np.cumsum(change) - 1]
    same = sizes == sizes[leader]
    e = np.flatnonzero(same[row])
    same[row[e[entry[e] != entry[start[leader[row[e]]] + place[e]]]]] = False
    leader = np.where(same, leader, np.arange(rows))
    kept, group = np.unique(leader, return_inverse=True)
    count = np.diff(first, append=len(b["rid"]))
    by_group = np.argsort(np.repeat(group, count), kind="stable")
    own = np.flatnonzero(leader[row] == row)
    per_group = np.bincount(group, count, len(kept)).astype(np.int64)
    return {
        "rid": b["rid"][by_group], "first": np.cumsum(per_group) - per_group, "label": b["label"][kept], "w": b["w"][kept],
        "fold": b["fold"][kept], "n": np.bincount(group, b["n"], len(kept)).astype(np.int64),
        "row": np.searchsorted(kept, row[own]), "fid": b["fid"][own], "bin": b["bin"][own],
    }


def merged_blocks(blocks):
    """Blocks merged with each other as long as the result stays small."""
    held, waiting = [], []
    for b in blocks:
        waiting.append(b)
        if sum(len(x["label"]) for x in waiting) > max(LEAST_TASK_ROWS, *(len(x["label"]) for x in held), 0):
            held, waiting = [joined(held + waiting)], []
            if len(held[0]["label"]) > 4 * LEAST_TASK_ROWS:
                yield held.pop()
    if held or waiting:
        yield joined(held + waiting)


def binned_blocks(rows: DataFrame, cuts: dict[int, list[float]], models: int) -> RDD:
    """Rows as cached blocks of arrays, all in one partition if few of them differ."""

    def binned(batches):
        for batch in batches:
            row, fid, x = entries(batch["fids"], batch["vals"])
            bins = np.zeros(len(x), np.int64)
            for f, c in cuts.items():
                mine = fid == f
                bins[mine] = np.searchsorted(c, x[mine])
            block = {c: batch[c].to_numpy(zero_copy_only=False) for c in ("rid", "label", "w", "fold", "n")}
            yield joined([block | {"first": np.arange(len(batch)), "row": row, "fid": fid, "bin": bins}])

    def pack(batches):
        for block in merged_blocks(binned(batches)):
            yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(block)], pa.binary())})

    held = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    size, cores = sum(held), rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(cores, math.ceil(size / LEAST_TASK_ROWS)), math.ceil(size / MOST_TASK_ROWS))
    together = min(MOST_TASK_ROWS, LEAST_TASK_ROWS * min(models, MOST_SHARES))
    if size <= together:
        tasks = 1
    if tasks == 1 or max(held) > 2 * size / min(tasks, cores):  # else all cores have rows as they are, and blocks bound what a task holds
        rows = rows.repartition(tasks, "rid")
    packed = rows.mapInArrow(pack, "block binary").rdd.map(lambda r: pickle.loads(r["block"]))
    packed = packed.persist(StorageLevel.MEMORY_AND_DISK)
    if tasks == 1 or size > MOST_DRAWN_ROWS or different(packed) > together * tasks:
        return packed
    whole = packed.repartition(1).mapPartitions(merged_blocks).persist(StorageLevel.MEMORY_AND_DISK)
    kept, other = (whole, packed) if different(whole) <= together else (packed, whole)
    other.unpersist()
    return kept


def different(blocks: RDD) -> int:
    """Rows of all blocks after merging."""
    return blocks.map(lambda b: len(b["label"])).sum()


# ----------------------------------------------------------------------------- one level


class Open(NamedTuple):
    """A model in the current round: its unfinished trees and the number of each of their open nodes (else -1)."""

    model: int
    params: BoosterParams
    held_out: int
    trees: list[Tree]
    numbers: list[np.ndarray]


def uniform(seed: int, tree: int, keys: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) hashed from integer keys (the finaliser of splitmix64)."""
    start = (seed * 0x9E3779B97F4A7C15 + (tree + 1) * 0xD1B54A32D192ED03) % 2**64
    x = keys.astype(np.int64).view(np.uint64) + np.uint64(start)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def gradients(margin: np.ndarray, label: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``g`` and ``h`` of every row and class in whole units."""
    if margin.shape[1] == 1:
        p, y = 1.0 / (1.0 + np.exp(-margin)), label[:, None]
    else:
        p = np.exp(margin - margin.max(axis=1, keepdims=True))
        p, y = p / p.sum(axis=1, keepdims=True), label[:, None] == np.arange(margin.shape[1])
    return np.rint((p - y) * w[:, None] * UNIT), np.rint(p * (1.0 - p) * w[:, None] * UNIT)


class Sums:
    """Sums of ``g`` and ``h`` by key, merged whenever the parts outgrow the merged sums."""

    def __init__(self):
        self.parts, self.waiting, self.merged = [], 0, 0

    def add(self, keys: np.ndarray, g: np.ndarray, h: np.ndarray) -> None:
        self.parts.append((keys, g.astype(np.int64), h.astype(np.int64)))
        self.waiting += len(keys)
        if self.waiting > max(1_000_000, 2 * self.merged):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys in order and their sums."""
        if not self.parts:
            return (np.zeros(0, np.int64),) * 3
        keys, g, h = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        merged = (keys[first], np.add.reduceat(g[order], first), np.add.reduceat(h[order], first)) if len(keys) else (keys, g, h)
        self.parts, self.waiting, self.merged = [merged], 0, len(first)
        return merged


class Drawn(NamedTuple):
    """A block's part in one round of one model."""

    rows: np.ndarray  # whether each row is in the sample
    entries: np.ndarray  # whether each entry is, by its row and its feature
    g: np.ndarray
    h: np.ndarray
    at: list[np.ndarray]  # for every class the place of the node that each row has reached


def draw(b: dict, m: Open, tree: int) -> Drawn:
    p = m.params
    times = b["n"]
    if p.sub_sample < 1.0 and len(times):
        times = np.add.reduceat((uniform(p.seed, tree, b["rid"]) < p.sub_sample).astype(np.int64), b["first"])
    rows = (b["fold"] != m.held_out) & (times > 0)
    taken = rows[b["row"]] & (uniform(p.seed + 7919, tree, b["fid"]) < p.col_sample)
    g, h = (x * times[:, None] for x in gradients(b["margins"][m.model], b["label"], b["w"]))
    return Drawn(rows, taken, g, h, [np.zeros(len(rows), np.int64) for _ in m.trees])


def level_sums(blocks, models: list[Open], tree: int, known: dict | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of a task's rows by numbered node, feature and bin.  Feature 0 stands for all rows of a node.

    ``known`` keeps what was drawn, and where rows are, from one level to the next.
    """
    sums = Sums()
    for i, b in enumerate(blocks):
        row, fid = b["row"], b["fid"]
        for m in models:
            own = known.get((i, m.model)) if known else None
            own = own or draw(b, m, tree)
            if known is not None:
                known[i, m.model] = own
            for k, (t, numbers) in enumerate(zip(m.trees, m.numbers)):
                own.at[k] = reached(t, row, fid, b["bin"], own.at[k])
                number = numbers[own.at[k]]
                rows = np.flatnonzero(own.rows & (number >= 0))
                sums.add(number[rows] << (FEATURE_BITS + BIN_BITS), own.g[rows, k], own.h[rows, k])
                e = np.flatnonzero(own.entries & (number[row] >= 0))
                keys = (number[row[e]] << (FEATURE_BITS + BIN_BITS)) | (fid[e] << BIN_BITS) | b["bin"][e]
                sums.add(keys, own.g[row[e], k], own.h[row[e], k])
    return sums.total()


def dealt_sums(sums: tuple[np.ndarray, np.ndarray, np.ndarray], reducers: int):
    """The sums for each reducer by feature; every reducer gets those of whole nodes."""
    feature = (sums[0] >> BIN_BITS) % 2**FEATURE_BITS
    for r in range(reducers):
        mine = (feature == 0) | (feature % reducers == r)
        yield r, (False, *(x[mine] for x in sums))


class Siblings(NamedTuple):
    """Numbers of the nodes of a level that are not summed, of their siblings, and of the parents in the level before."""

    other: np.ndarray
    summed: np.ndarray
    parent: np.ndarray


def all_sums(parts, siblings: Siblings | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of all open nodes, of parts ``(is it of the level before, keys, g, h)``."""
    shift, sums = FEATURE_BITS + BIN_BITS, Sums()
    for old, keys, g, h in parts:
        number, rest = keys >> shift, keys % 2**shift
        if not old:
            sums.add(keys, g, h)
        if siblings is None:
            continue
        to = np.full(1 + max(number.max(initial=0), (siblings.parent if old else siblings.summed).max()), -1)
        to[siblings.parent if old else siblings.summed] = siblings.other
        mine = to[number] >= 0
        sign = 1 if old else -1
        sums.add((to[number[mine]] << shift) | rest[mine], sign * g[mine], sign * h[mine])
    keys, g, h = sums.total()
    held = (g != 0) | (h != 0) | ((keys >> BIN_BITS) % 2**FEATURE_BITS == 0)  # the others were all in the sibling
    return keys[held], g[held], h[held]


def best_splits(sums: tuple[np.ndarray, np.ndarray, np.ndarray], params: list[BoosterParams]):
    """``number, (G, H), split`` of every open node, the split being the best among the features in ``sums``.

    A split is ``(-gain, feature, bin, missing_left, GL, HL)``, so the smallest is the best: gains are
    rounded to 9 places, ties go to the smaller feature, then threshold, then to missing on the right.
    ``params`` has the parameters for every number.
    """
    keys, g, h = sums
    if not len(keys):
        return
    number, cell = keys >> (FEATURE_BITS + BIN_BITS), keys >> BIN_BITS
    feature, total = cell % 2**FEATURE_BITS, np.flatnonzero(cell % 2**FEATURE_BITS == 0)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    group = np.repeat(np.arange(len(first)), np.diff(first, append=len(keys)))
    of = np.searchsorted(number[total], number)

    def sides(x):
        run = np.cumsum(x)
        return (run - (run - x)[first][group]) / UNIT, np.add.reduceat(x, first)[group] / UNIT, x[total][of] / UNIT

    (g_left, g_here, g_all), (h_left, h_here, h_all) = sides(g), sides(h)
    lam = np.array([p.reg_lambda for p in params])[number]
    least = np.array([p.min_child_weight for p in params])[number]
    best = {}
    for missing_left in (False, True):
        gl, hl = (g_left + g_all - g_here, h_left + h_all - h_here) if missing_left else (g_left, h_left)
        gr, hr = g_all - gl, h_all - hl
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.round((gl**2 / (hl + lam) + gr**2 / (hr + lam) - g_all**2 / (h_all + lam)) / 2.0, 9)
        valid = np.flatnonzero((feature > 0) & (hl >= least) & (hr >= least) & (gain > 0))
        order = valid[np.lexsort((keys[valid], -gain[valid], number[valid]))]
        for i in order[np.flatnonzero(np.diff(number[order], prepend=-1))].tolist():
            split = (-float(gain[i]), int(feature[i]), int(keys[i] % 2**BIN_BITS), missing_left, float(gl[i]), float(hl[i]))
            best[int(number[i])] = min(split, best.get(int(number[i]), split))
    for i in total.tolist():
        yield int(number[i]), (float(g[i]) / UNIT, float(h[i]) / UNIT), best.get(int(number[i]))


# ----------------------------------------------------------------------------- training


class Fit(NamedTuple):
    """One model to train, and the fold whose rows it must not see (-1: it sees all rows)."""

    params: BoosterParams
    held_out: int = -1


def training_rows(
    df: DataFrame, label: str = "label", indices: str = "indices", values: str = "values",
    weight: str | None = None, key: str = "log_id",
) -> DataFrame:
    """Normalise an encoded table to ``rid, label, w, fids, vals`` for training."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    return df.select(
        F.col(key).cast("bigint").alias("rid"), F.col(label).cast("double").alias("label"), w.alias("w"),
        F.col(indices).cast("array<int>").alias("fids"), F.col(values).cast("array<double>").alias("vals"),
    )


def leaf_value(p: BoosterParams, g: float, h: float) -> float:
    w = -g / (h + p.reg_lambda) if h + p.reg_lambda > 0 else 0.0
    if p.max_delta_step > 0:
        w = max(-p.max_delta_step, min(p.max_delta_step, w))
    return w * p.eta


def grow(level, fits: dict[int, Fit], tree: int, cuts: dict[int, list[float]]) -> dict[int, list[dict[int, Node]]]:
    """The next tree of every class and model.

    ``level(models, siblings, params)`` gives the :func:`best_splits` of a level, some once for each reducer.
    """
    grown = {m: [{1: Node(tree, 1, k)} for k in range(max(1, f.params.num_class))] for m, f in fits.items()}
    waiting = [(m, k, 1) for m, trees in grown.items() for k in range(len(trees))]
    summed, siblings, depth = set(waiting), None, 0
    while waiting:
        number = {place: i for i, place in enumerate(waiting) if place in summed}
        models = [
            Open(m, fits[m].params, fits[m].held_out, [as_tree(nodes, cuts) for nodes in grown[m]],
                 [np.array([number.get((m, k, i), -1) for i in sorted(nodes)]) for k, nodes in enumerate(grown[m])])
            for m in dict.fromkeys(m for m, _, _ in waiting)
        ]
        params = [fits[m].params for m, _, _ in waiting]
        sides, splits = {}, {}
        for i, side, split in level(models, siblings, params):
            sides[i] = side
            if split:
                splits[i] = min(split, splits.get(i, split))
        following, summed, related = [], set(), []
        for i, (m, k, n) in enumerate(waiting):
            p, nodes, (g, h) = params[i], grown[m][k], sides.get(i, (0.0, 0.0))
            if i not in splits or depth >= p.max_depth:
                nodes[n].leaf = leaf_value(p, g, h)
                continue
            _, feature, cell, missing_left, gl, hl = splits[i]
            nodes[n] = Node(tree, n, k, feature, cuts.get(feature, [1.0])[cell], missing_left)
            last = depth + 1 >= p.max_depth
            for child, side in ((2 * n, (gl, hl)), (2 * n + 1, (g - gl, h - hl))):
                nodes[child] = Node(tree, child, k, leaf=leaf_value(p, *side) if last else None)
            if not last:
                small = int(hl > h - hl)  # the hessian sum tells which child has fewer rows that matter
                related.append((len(following) + 1 - small, len(following) + small, i))
                following += [(m, k, 2 * n), (m, k, 2 * n + 1)]
                summed.add(following[small - 2])
        siblings = Siblings(*np.array(related).T) if related else None
        waiting, depth = following, depth + 1
    return grown


def grow_everywhere(blocks: RDD, fits: dict[int, Fit], tree: int, cuts: dict[int, list[float]]) -> dict[int, list[dict[int, Node]]]:
    """The next trees from blocks of many tasks: one job for each level."""
    reducers = math.ceil(math.sqrt(blocks.getNumPartitions()))
    kept: list[RDD] = []

    def level(models: list[Open], siblings: Siblings | None, params: list[BoosterParams]) -> list:
        parts = blocks.mapPartitions(lambda b: dealt_sums(level_sums(b, models, tree), reducers)).partitionBy(reducers, int)
        if kept:  # dealt by feature in the same way, so this moves nothing
            parts = parts.union(kept[-1]).partitionBy(reducers, int)

        def whole(dealt):
            dealt = list(dealt)
            if dealt:
                yield dealt[0][0], (True, *all_sums((part for _, part in dealt), siblings))

        kept.append(parts.mapPartitions(whole, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK))
        found = kept[-1].flatMap(lambda s: best_splits(s[1][1:], params)).collect()
        for old in kept[:-1]:
            old.unpersist()
        return found

    try:
        return grow(level, fits, tree, cuts)
    finally:
        kept[-1].unpersist()


def grow_here(blocks, fits: dict[int, Fit], rounds: range, cuts: dict[int, list[float]]):
    """The trees of several rounds from the blocks of one task, which holds all rows."""
    blocks = list(blocks)
    for t in rounds:
        known, before = {}, []

        def level(models: list[Open], siblings: Siblings | None, params: list[BoosterParams]):
            parts = [*before, (False, *level_sums(blocks, models, t, known))]
            before[:] = [(True, *all_sums(parts, siblings))]
            return best_splits(before[0][1:], params)

        grown = grow(level, unfinished(fits, t), t, cuts)
        blocks = [with_trees(b, [binned_trees(grown, cuts)]) for b in blocks]
        yield grown


def grow_apart(blocks: RDD, fits: dict[int, Fit], rounds: range, cuts: dict[int, list[float]]) -> list[dict[int, list[dict[int, Node]]]]:
    """The trees of several rounds, where every partition holds all rows for its share of the models."""
    shares = blocks.getNumPartitions()

    def own(share: int, part):
        return grow_here(part, {m: f for m, f in fits.items() if m % shares == share}, rounds, cuts)

    found = blocks.mapPartitionsWithIndex(own).collect()
    return [{m: trees for grown in found[i :: len(rounds)] for m, trees in grown.items()} for i in range(len(rounds))]


def unfinished(fits: dict[int, Fit], tree: int) -> dict[int, Fit]:
    return {m: f for m, f in fits.items() if tree < f.params.num_rounds}


def binned_trees(grown: dict[int, list[dict[int, Node]]], cuts: dict[int, list[float]]) -> dict[int, list[Tree]]:
    return {m: [as_tree(nodes, cuts) for nodes in trees] for m, trees in grown.items()}


def with_trees(b: dict, rounds: list[dict[int, list[Tree]]]) -> dict:
    """A block whose margins include the trees of further rounds."""
    margins, start = list(b["margins"]), np.zeros(len(b["label"]), np.int64)
    for models in rounds:
        for m, trees in models.items():
            leaves = [t.leaf[reached(t, b["row"], b["fid"], b["bin"], start)] for t in trees]
            margins[m] = margins[m] + np.stack(leaves, axis=1)
    return b | {"margins": margins}


def advanced(blocks: RDD, rounds: list[dict[int, list[Tree]]], shares: int = 0) -> RDD:
    """Blocks after further rounds; with ``shares``, each partition keeps the margins of its own models only."""
    if not shares:
        return blocks.map(lambda b: with_trees(b, rounds))

    def own(share: int, part):
        mine = [{m: trees for m, trees in models.items() if m % shares == share} for models in rounds]
        return (with_trees(b, mine) for b in part)

    return blocks.mapPartitionsWithIndex(own)


def fit_all(rows: DataFrame, fits: list[Fit], start: Ensemble | None = None, stop_after: int | None = None,
            on_checkpoint=None) -> list[Ensemble]:
    """Train all models together on ``rid, label, w, fids, vals`` rows, and ``fold`` if a fit holds one out.

    Thresholds come from all rows.  ``start`` continues a single model from its
    saved trees: margins are summed in the same order, so the result equals an
    uninterrupted run.  ``stop_after`` ends after that many rounds;
    ``on_checkpoint(ensembles)`` is called every ``checkpoint_interval`` rounds.
    """
    shared_root(rows.sparkSession)
    if "fold" not in rows.columns:
        rows = rows.withColumn("fold", F.lit(-2))
    interval = min(f.params.checkpoint_interval for f in fits)
    cuts = start.cuts if start and start.cuts is not None else split_candidates(rows, max(f.params.bins for f in fits))
    out = [Ensemble(f.params, cuts=cuts) for f in fits]
    sampled = any(f.params.sub_sample < 1.0 for f in fits)
    rows = rows.withColumn("n", F.lit(1)) if sampled else merged_rows(rows, cuts).persist(StorageLevel.MEMORY_AND_DISK)
    classes, numbered = [max(1, f.params.num_class) for f in fits], dict(enumerate(fits))
    before = binned_blocks(rows, cuts, len(fits))
    blocks = before.map(lambda b: b | {"margins": [np.zeros((len(b["label"]), k)) for k in classes]})
    first = 0
    if start:
        out[0].nodes, first = list(start.nodes), start.num_trees
        out[0].num_trees = first
        done: list[dict[int, list[Tree]]] = [{0: []} for _ in range(first)]
        for (t, _), nodes in start.trees().items():
            done[t][0].append(as_tree(nodes, cuts))
        blocks = advanced(blocks, done)
    shares = min(len(fits), blocks.ctx.defaultParallelism) if blocks.getNumPartitions() == 1 else 0
    if shares > 1:
        blocks = blocks.ctx.union([blocks] * shares)
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    last = max(f.params.num_rounds for f in fits)
    try:
        t, end = first, last if stop_after is None else min(last, stop_after)
        while t < end:
            if not shares:
                rounds = [grow_everywhere(blocks, unfinished(numbered, t), t, cuts)]
            else:
                now = range(t, min(end, (t // interval + 1) * interval))
                rounds = grow_apart(blocks, unfinished(numbered, t), now, cuts)
            before.unpersist()
            for grown in rounds:
                t += 1
                for m, trees in grown.items():
                    out[m].nodes += [nodes[i] for nodes in trees for i in sorted(nodes)]
                    out[m].num_trees = t
            before, blocks = blocks, advanced(blocks, [binned_trees(grown, cuts) for grown in rounds], shares)
            blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
            if t % interval == 0:
                blocks.checkpoint()
                if on_checkpoint:
                    on_checkpoint(out)
    finally:
        for cached in (before, blocks):
            cached.unpersist()
        if not sampled:
            rows.unpersist()
    return out


def fit(rows: DataFrame, params: BoosterParams, **how) -> Ensemble:
    """Train one model; see :func:`fit_all`."""
    return fit_all(rows, [Fit(params)], **how)[0]


# ----------------------------------------------------------------------------- scoring


class Forest(NamedTuple):
    """All trees side by side.  A leaf leads to itself, by a feature that no row has."""

    used: np.ndarray  # ids of the features that the trees ask for
    feature: np.ndarray  # place in ``used``
    cut: np.ndarray
    missing_left: np.ndarray
    child: np.ndarray
    leaf: np.ndarray
    roots: np.ndarray
    classes: list[int]
    depth: int


def as_forest(ens: Ensemble) -> Forest:
    trees = [(k, nodes, as_tree(nodes)) for (_, k), nodes in ens.trees().items()]
    feature, cut, missing, child, leaf = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*(t for _, _, t in trees))) if trees else [np.zeros(0)] * 5
    roots = np.cumsum([0, *(len(t.leaf) for _, _, t in trees)])[:-1] if trees else np.zeros(0, np.int64)
    used, ends = np.unique(feature[feature > 0]), feature == 0
    base = np.repeat(roots, [len(t.leaf) for _, _, t in trees])
    return Forest(
        used, np.where(ends, len(used), np.searchsorted(used, feature)), cut, ends | (missing > 0),
        np.where(ends, np.arange(len(ends)), child + base), leaf, roots, [k for k, _, _ in trees],
        max((max(nodes).bit_length() - 1 for _, nodes, _ in trees), default=0),
    )


def forest_margins(forest: Forest, row: np.ndarray, fid: np.ndarray, x: np.ndarray, rows: int, classes: int) -> np.ndarray:
    """Margins of all rows.  Every step takes each row one level down in all trees."""
    found = np.zeros((rows, classes))
    place = np.searchsorted(forest.used, fid)
    asked = np.append(forest.used, 0)[place] == fid
    row, place, x = row[asked], place[asked], x[asked]
    together = max(1, SCORED_CELLS // (len(forest.used) + len(forest.roots) + 1))
    for first in range(0, rows, together):
        n = min(together, rows - first)
        own = slice(*np.searchsorted(row, [first, first + n]))
        values = np.full((n, len(forest.used) + 1), np.nan)
        values[row[own] - first, place[own]] = x[own]
        at, here = np.tile(forest.roots, (n, 1)), np.arange(n)[:, None]
        for _ in range(forest.depth):
            value = values[here, forest.feature[at]]
            left = np.where(np.isnan(value), forest.missing_left[at], value <= forest.cut[at])
            at = forest.child[at] + 1 - left
        for k, leaves in zip(forest.classes, forest.leaf[at].T):
            found[first : first + n, k] += leaves
    return found


def score(ens: Ensemble, df: DataFrame, indices: str = "indices", values: str = "values") -> DataFrame:
    """Add ``raw_margin`` and ``probability`` (array, one entry per class)."""
    classes = max(1, ens.params.num_class)
    model = df.sparkSession.sparkContext.broadcast(as_forest(ens))

    @F.arrow_udf("array<double>")
    def margins(ids: pa.Array, vals: pa.Array) -> pa.Array:
        row, fid, x = entries(ids, vals)
        m = forest_margins(model.value, row, fid, x, len(ids), classes)
        return pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * classes, m.ravel())

    out = df.withColumn("raw_margin", margins(F.col(indices).cast("array<int>"), F.col(values).cast("array<double>")))
    if classes == 1:
        p1 = sigmoid(F.element_at("raw_margin", 1))
        return out.withColumn("probability", F.array(F.lit(1.0) - p1, p1))
    exps = F.transform("raw_margin", lambda m: F.exp(m - F.array_max("raw_margin")))
    out = out.withColumn("_exps", exps)
    total = F.aggregate("_exps", F.lit(0.0), lambda a, b: a + b)
    return out.withColumn("probability", F.transform("_exps", lambda e: e / total)).drop("_exps")
