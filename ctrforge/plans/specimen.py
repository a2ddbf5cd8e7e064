"""Multiclass jobs over headerless specimen CSV lines: four measurements and a class.

Reading, indexing and splitting are plain DataFrame expressions; the classifier
is the softmax variant of the boosted-tree learner in ``operators.boosting``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.functions.stats import md5_uniform
from ctrforge.operators import boosting as B
from ctrforge.operators.ranking import dense_ids
from ctrforge.session import read_table
from ctrforge.sources import sinks as S
from ctrforge.sources.models import save_ensemble

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
MULTICLASS = dict(num_class=3, max_depth=2, eta=0.1, num_rounds=100, sub_sample=1.0, col_sample=1.0,
                  min_child_weight=1.0, max_delta_step=0.0)


def parse_specimen_lines(lines: DataFrame) -> DataFrame:
    """Add the five declared columns and ``reject`` to raw CSV lines.

    A line is accepted with exactly five comma-separated fields, the first
    four numbers after trimming spaces and a non-empty trimmed class.
    """
    fields = F.split(F.col("line"), ",")
    nums = [F.trim(F.get(fields, i)).try_cast("double") for i in range(4)]
    klass = F.trim(F.get(fields, 4))
    reject = (
        F.when(F.size(fields) != 5, F.lit("field_count"))
        .when(F.exists(F.array(*nums), lambda x: x.isNull()), F.lit("bad_number"))
        .when(klass == "", F.lit("empty_class"))
    )
    return lines.select(
        "*", *[n.alias(name) for n, name in zip(nums, MEASUREMENTS)], klass.alias("class"), reject.alias("reject")
    )


def _accepted(spark: SparkSession, tables: str) -> DataFrame:
    return parse_specimen_lines(read_table(spark, tables, "specimen_csv")).where(F.col("reject").isNull())


def read_specimen_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted specimen lines with the five-column schema; rejects are quarantined."""
    parsed = parse_specimen_lines(read_table(spark, tables, "specimen_csv"))
    S.write_table(parsed.where(F.col("reject").isNotNull()).select("line_no", "line", "reject"),
                  S.job_dir(spark, "read_specimen_csv", tables, "quarantine"))
    return parsed.where(F.col("reject").isNull()).select("line_no", *MEASUREMENTS, "class")


def assemble_feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The four measurements of each accepted row as one feature array."""
    return _accepted(spark, tables).select("line_no", "class", F.array(*MEASUREMENTS).alias("features"))


def class_indices(rows: DataFrame) -> DataFrame:
    """``class, class_index, rows``: classes by descending count, ties by name bytes, from 0."""
    counts = rows.groupBy("class").agg(F.count(F.lit(1)).alias("rows"))
    ranked = dense_ids(counts, "rows", [F.col("class").cast("binary").asc()], "rank")
    return ranked.select("class", (F.col("rank") - 1).cast("double").alias("class_index"), "rows")


def index_class_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Each accepted row with its class index (by class frequency)."""
    rows = _accepted(spark, tables)
    return rows.join(class_indices(rows).select("class", "class_index"), "class").select("line_no", "class", "class_index")


def class_index_table(spark: SparkSession, tables: str) -> DataFrame:
    """Class index, name and row count, to map predicted indices back to names."""
    return class_indices(_accepted(spark, tables)).select("class_index", "class", "rows")


def split_part(key, weights, seed: int = 123, salt: str = "split"):
    """Part index of a row: where its hash-uniform lands among cumulative weights."""
    total = float(sum(weights))
    cum, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        cum.append(acc)
    u = md5_uniform(F.lit(f"{salt}:{seed}:"), key.cast("string"))
    part = F.lit(0)
    for c in cum:
        part = part + F.when(u >= F.lit(c), 1).otherwise(0)
    return part.cast("int")


def random_split_by_key(spark: SparkSession, tables: str, weights=(0.8, 0.2), seed: int = 123) -> DataFrame:
    """Reproducible weighted part of every accepted row, independent of partitioning."""
    return _accepted(spark, tables).select("line_no", split_part(F.col("line_no"), list(weights), seed).alias("part"))


def labelled_rows(spark: SparkSession, tables: str, weights=(0.8, 0.2), seed: int = 123) -> DataFrame:
    """Rows of the three most frequent classes with features, class index and split part.

    Written once to the shared folder: training reads it many times, and the
    written table also cuts the lineage of class ranking and splitting.
    """
    rows = _accepted(spark, tables)
    idx = class_indices(rows).select("class", "class_index")
    out = rows.join(idx, "class").where(F.col("class_index") < 3).select(
        "line_no", "class", "class_index", F.array(*MEASUREMENTS).alias("features"),
        split_part(F.col("line_no"), list(weights), seed).alias("part"),
    )
    key = "_".join(str(w) for w in weights) + f"_{seed}"
    path = S.job_dir(spark, "specimen_rows", tables, key)
    S.write_table(out, path)
    return spark.read.parquet(path)


def dense_training_rows(df: DataFrame) -> DataFrame:
    """Dense measurement arrays as the learner's sparse layout (ids 1..4), with the fold if there is one."""
    return df.select(
        *[c for c in df.columns if c == "fold"],
        F.col("line_no").alias("rid"), F.col("class_index").alias("label"), F.lit(1.0).alias("w"),
        F.sequence(F.lit(1), F.size("features")).alias("fids"), F.col("features").alias("vals"),
    )


def fit_multiclass(spark: SparkSession, train: DataFrame, **overrides) -> B.Ensemble:
    return B.fit(dense_training_rows(train), B.BoosterParams(**{**MULTICLASS, **overrides}))


def predict_multiclass(ens: B.Ensemble, df: DataFrame) -> DataFrame:
    scored = B.score(ens, df.withColumn("fids", F.sequence(F.lit(1), F.size("features"))), "fids", "features")
    best = F.array_position("probability", F.array_max("probability")) - 1
    return scored.withColumn("prediction", best.cast("double"))


def train_multiclass_booster(spark: SparkSession, tables: str) -> DataFrame:
    """Softmax boosted trees on part 0 of an 80/20 split; probabilities of part-1 rows."""
    rows = labelled_rows(spark, tables)
    ens = fit_multiclass(spark, rows.where("part = 0"))
    return predict_multiclass(ens, rows.where("part = 1")).select("line_no", "class_index", "probability", "prediction")


def weighted_f1(scored: DataFrame, label: str = "class_index", prediction: str = "prediction") -> DataFrame:
    """``rows, accuracy, f1``: per-class F1 averaged with class row counts as weights."""
    y, p, c = F.col(label), F.col(prediction), F.col("c")
    pairs = scored.groupBy(y.alias("y"), p.alias("p")).agg(F.count(F.lit(1)).alias("n"))
    stats = pairs.select("y", "p", "n", F.explode(F.array_distinct(F.array("y", "p"))).alias("c")).groupBy("c").agg(
        F.sum(F.when((F.col("y") == c) & (F.col("p") == c), F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("y") != c, F.col("n")).otherwise(0)).alias("fp"),
        F.sum(F.when(F.col("p") != c, F.col("n")).otherwise(0)).alias("fn"),
    )
    f1 = F.when(F.col("tp") > 0, 2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(0.0)
    support = F.col("tp") + F.col("fn")
    agg = stats.agg(F.sum(f1 * support).alias("wf1"), F.sum(support).alias("n"), F.sum("tp").alias("tp"))
    return agg.select(
        F.col("n").cast("bigint").alias("rows"), (F.col("tp") / F.col("n")).alias("accuracy"),
        (F.col("wf1") / F.col("n")).alias("f1"),
    )


def multiclass_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and weighted F1 of the multiclass booster on the held-out part."""
    return weighted_f1(train_multiclass_booster(spark, tables))


def training_history(spark: SparkSession, tables: str, rounds: int = 100) -> DataFrame:
    """Mean multiclass log loss after every round on the train and two evaluation parts.

    Each Arrow batch walks the trees in order and emits one sum of losses for
    every round and dataset; Spark then averages them.
    """
    rows = labelled_rows(spark, tables, weights=(0.6, 0.2, 0.1, 0.1))
    ens = fit_multiclass(spark, rows.where("part = 0"), num_rounds=rounds)
    named = rows.where(F.col("part").isin(0, 2, 3)).select(
        F.when(F.col("part") == 0, "train").when(F.col("part") == 2, "eval1").otherwise("eval2").alias("dataset"),
        F.col("class_index").cast("int").alias("y"), F.sequence(F.lit(1), F.size("features")).alias("fids"), "features",
    )
    classes = ens.params.num_class
    model = spark.sparkContext.broadcast([(t, k, B.as_tree(nodes)) for (t, k), nodes in ens.trees().items()])

    def losses(batches):
        for batch in batches:
            row, fid, x = B.entries(batch["fids"], batch["features"])
            y, dataset = batch["y"].to_numpy(), batch["dataset"].to_numpy(zero_copy_only=False)
            size, out = len(y), []
            m = np.zeros((size, classes))
            for t, k, tree in model.value:
                m[:, k] += tree.leaf[B.reached(tree, row, fid, x, np.zeros(size, np.int64))]
                if k == classes - 1:
                    top = m.max(axis=1)
                    loss = top + np.log(np.exp(m - top[:, None]).sum(axis=1)) - m[np.arange(size), y]
                    out += [(t + 1, d, loss[dataset == d].sum(), (dataset == d).sum()) for d in np.unique(dataset)]
            names = ["round", "dataset", "loss", "n"]
            types = [pa.int32(), pa.string(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    sums = named.mapInArrow(losses, "round int, dataset string, loss double, n long")
    return sums.groupBy("round", "dataset").agg((F.sum("loss") / F.sum("n")).alias("loss"))


def cross_validate_booster(spark: SparkSession, tables: str, depths=(3, 8), etas=(0.2, 0.6), folds: int = 3,
                           parallelism: int = 4) -> DataFrame:
    """Cross-validated weighted F1 of each (depth, eta), and the best of them fitted on all of part 0.

    All folds of all grid points, and each grid point's model on all rows, train
    together, so the best one needs no second fit.
    """
    train = labelled_rows(spark, tables).where("part = 0")
    train = train.withColumn("fold", F.floor(md5_uniform(F.lit("fold:123:"), F.col("line_no").cast("string")) * folds).cast("int"))
    grid = [(d, e) for d in depths for e in etas]
    fits = [B.Fit(B.BoosterParams(**{**MULTICLASS, "max_depth": d, "eta": e}), k) for d, e in grid for k in [*range(folds), -1]]
    models = dict(zip([(f.params.max_depth, f.params.eta, f.held_out) for f in fits],
                      B.fit_all(dense_training_rows(train), fits)))

    def f1(point) -> float:
        d, e, k = point
        return weighted_f1(predict_multiclass(models[point], train.where(F.col("fold") == k))).collect()[0]["f1"]

    points = [m for m in models if m[2] >= 0]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = dict(zip(points, pool.map(f1, points)))
    results = [(d, e, sum(scores[d, e, k] for k in range(folds)) / folds) for d, e in grid]
    best = sorted(results, key=lambda r: (-round(r[2], 12), r[0], r[1]))[0]
    save_ensemble(spark, models[best[0], best[1], -1], S.job_dir(spark, "cross_validate_booster", tables, "best_model"))
    return spark.createDataFrame(
        [(d, e, f, (d, e) == (best[0], best[1])) for d, e, f in results],
        "max_depth int, eta double, mean_f1 double, best boolean",
    )


def model_save_reload(spark: SparkSession, tables: str) -> DataFrame:
    """Fit class indexing, feature assembly, booster and index-to-name stages; save, reload, compare."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    from ctrforge.operators.ml import BoostedTreesClassifier

    rows = labelled_rows(spark, tables)
    train = rows.where("part = 0").select("line_no", "class", *[F.col("features")[i].alias(m) for i, m in enumerate(MEASUREMENTS)])
    test = rows.where("part = 1").select("line_no", "class", *[F.col("features")[i].alias(m) for i, m in enumerate(MEASUREMENTS)])
    indexer = StringIndexer(inputCol="class", outputCol="label", stringOrderType="frequencyDesc", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=MEASUREMENTS, outputCol="features")
    booster = BoostedTreesClassifier(numClass=3, maxDepth=2, eta=0.1, numRounds=100)
    fitted_indexer = indexer.fit(train)
    back = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=fitted_indexer.labels)
    model = Pipeline(stages=[fitted_indexer, assembler, booster, back]).fit(train)
    path = S.job_dir(spark, "model_save_reload", tables, "pipeline")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    a = model.transform(test).select("line_no", "class", "predicted_class", F.col("probability").alias("p_a"))
    b = reloaded.transform(test).select("line_no", F.col("probability").alias("p_b"))
    return a.join(b, "line_no").select(
        "line_no", "class", "predicted_class", (F.col("p_a") == F.col("p_b")).alias("same_after_reload"))
