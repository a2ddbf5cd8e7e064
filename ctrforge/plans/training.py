"""Boosted-tree training, scoring and evaluation on a run date's prepared dataset.

``train_and_evaluate`` is the main job: fit on the train rows, score the test
day, save predictions as ``[label,[p0,p1]]`` lines under the run key, save the
test AUC metric and save the model so it can be reloaded.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.functions import tokens as T
from ctrforge.operators import boosting as B
from ctrforge.operators import encoding as E
from ctrforge.operators import evaluation as EV
from ctrforge.operators import parsing as P
from ctrforge.plans import datasets as D
from ctrforge.session import read_table
from ctrforge.sources import libsvm as LS
from ctrforge.sources import logs as L
from ctrforge.sources import predictions as PR
from ctrforge.sources import sinks as S
from ctrforge.sources.models import load_ensemble, save_ensemble

DEFAULT_RUN_DATE = D.DEFAULT_RUN_DATE
SAVED_RUN_SCHEMA = "run_date date, run_key string, train_rows bigint, test_rows bigint, test_clicks bigint, auc double"
RUN_SCHEMA = "run_date date, run_key string, train_rows bigint, test_rows bigint, auc double"


def booster_setting(spark: SparkSession, tables: str, setting_id: int = 1, seed: int = 1) -> B.BoosterParams:
    """Training parameters of one named setting."""
    rows = read_table(spark, tables, "booster_settings").where(F.col("setting_id") == setting_id).collect()
    if not rows:
        raise KeyError(f"no booster setting {setting_id}")
    r = rows[0]
    return B.BoosterParams(
        max_depth=int(r["max_depth"]), min_child_weight=float(r["min_child_weight"]),
        num_rounds=int(r["num_rounds"]), eta=float(r["eta"]), sub_sample=float(r["sub_sample"]),
        col_sample=float(r["col_sample"]), max_delta_step=float(r["max_delta_step"]), seed=seed,
    )


def all_settings(spark: SparkSession, tables: str) -> list[int]:
    return [int(r["setting_id"]) for r in read_table(spark, tables, "booster_settings").select("setting_id").orderBy("setting_id").collect()]


def fit_dataset(spark: SparkSession, ds: D.Dataset, params: B.BoosterParams, weight: str | None = None,
                start: B.Ensemble | None = None, stop_after: int | None = None, on_checkpoint=None) -> B.Ensemble:
    rows = B.training_rows(ds.train, weight=weight)
    return B.fit(rows, params, start=start, stop_after=stop_after, on_checkpoint=on_checkpoint)


def scored_test(ens: B.Ensemble, ds: D.Dataset) -> DataFrame:
    scored = B.score(ens, ds.test)
    return scored.select(
        "log_id", F.col("label").cast("double").alias("label"),
        F.element_at("probability", 1).alias("p0"), F.element_at("probability", 2).alias("p1"),
    ).withColumn("prediction", F.when(F.col("p1") > 0.5, 1.0).otherwise(0.0))


def run_folder(ds: D.Dataset, params: B.BoosterParams) -> str:
    """Folder of all runs over one dataset with the same parameters."""
    return f"{ds.root}/runs/{params.run_key}/{D.short_key(params)}"


def evaluate_run(spark: SparkSession, ds: D.Dataset, run_date, params: B.BoosterParams, ens: B.Ensemble) -> DataFrame:
    """Write predictions, the AUC metric and the model of one run; return its metrics row."""
    root = S.new_attempt(run_folder(ds, params))
    S.write_table(scored_test(ens, ds), f"{root}/scored")
    scored = spark.read.parquet(f"{root}/scored")
    S.write_text(scored.select(PR.prediction_line(F.col("label"), F.col("p0"), F.col("p1")).alias("value")), f"{root}/predictions")
    auc = EV.roc_auc(scored, (), "label", "p1").collect()
    counts = {r["split"]: r["count"] for r in ds.rows.groupBy("split").count().collect()}
    metrics = spark.createDataFrame(
        [(L.as_date(run_date), params.run_key, counts.get("train", 0), counts.get("test", 0), auc[0]["auc"] if auc else None)],
        RUN_SCHEMA,
    )
    S.write_text(metrics.select(PR.metric_line("test eval", F.col("auc")).alias("value")), f"{root}/metric_line")
    save_ensemble(spark, ens, f"{root}/model")
    S.write_table(metrics, f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics")


def train_binary_booster(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, setting_id: int = 1) -> DataFrame:
    """Node table of logistic boosted trees fitted on a run date's train rows."""
    ds = D.mixed_dataset(spark, tables, run_date)
    params = booster_setting(spark, tables, setting_id)
    ens = fit_dataset(spark, ds, params)
    root = S.new_attempt(f"{ds.root}/models/{params.run_key}")
    save_ensemble(spark, ens, f"{root}/model")
    return load_ensemble(spark, f"{root}/model").node_table(spark).drop("class")


def score_with_booster(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, setting_id: int = 1) -> DataFrame:
    """Class probabilities and predicted class of a run date's test rows."""
    ds = D.mixed_dataset(spark, tables, run_date)
    params = booster_setting(spark, tables, setting_id)
    ens = fit_dataset(spark, ds, params)
    return scored_test(ens, ds).select("log_id", "label", "p0", "p1", "prediction")


def train_and_evaluate(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, setting_id: int = 1,
                       train_days: int = 30) -> DataFrame:
    """Fit, score the test day, save predictions, metric and model; one metrics row."""
    ds = D.mixed_dataset(spark, tables, run_date, train_days)
    params = booster_setting(spark, tables, setting_id)
    ens = fit_dataset(spark, ds, params)
    return evaluate_run(spark, ds, run_date, params, ens)


def ctr_auc_slice(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, train_days: int = 29,
                  setting_id: int = 1) -> DataFrame:
    """How well os and network type over the previous 29 days predict a run date's clicks."""
    ds = D.mixed_dataset(spark, tables, run_date, train_days)
    params = booster_setting(spark, tables, setting_id)
    ens = fit_dataset(spark, ds, params)
    m = evaluate_run(spark, ds, run_date, params, ens)
    size = ds.vocabulary.count()
    return m.select("run_date", "train_rows", "test_rows", F.lit(size).cast("bigint").alias("vocabulary_size"), "auc")


def booster_parameter_sweep(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, parallelism: int = 4) -> DataFrame:
    """One trained and evaluated model per named setting on the same run date.

    All settings train together, so each tree level is one job for all of them;
    their test days are then scored from several threads.
    """
    ds = D.mixed_dataset(spark, tables, run_date)
    ids = all_settings(spark, tables)
    params = [booster_setting(spark, tables, i) for i in ids]
    models = B.fit_all(B.training_rows(ds.train), [B.Fit(p) for p in params])

    def evaluate(setting: int, p: B.BoosterParams, ens: B.Ensemble) -> DataFrame:
        return evaluate_run(spark, ds, run_date, p, ens).withColumn(
            "setting_id", F.lit(setting).cast("bigint"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(evaluate, ids, params, models))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("setting_id", "run_date", "run_key", "train_rows", "test_rows", "auc")


def weighted_booster_training(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, setting_id: int = 1) -> DataFrame:
    """Train on downsampled rows weighted by inverse keep probability; calibration and AUC."""
    ds = D.sampled_dataset(spark, tables, run_date)
    params = booster_setting(spark, tables, setting_id)
    ens = fit_dataset(spark, ds, params, weight="weight")
    scored = scored_test(ens, ds)
    auc = EV.roc_auc(scored, (), "label", "p1").select("auc")
    test = scored.groupBy().agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg("label").alias("test_ctr"), F.avg("p1").alias("mean_p1"))
    train = ds.train.groupBy().agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.sum(F.col("weight").cast("decimal(30,15)")).cast("double").alias("weight_sum"))
    one = F.lit(0).alias("_one")
    return (
        train.select("*", one).join(test.select("*", one), "_one").join(auc.select("*", one), "_one")
        .select(F.lit(L.as_date(run_date)).alias("run_date"), "train_rows", "weight_sum", "test_rows",
                "test_ctr", "mean_p1", "auc")
    )


def fit_resumably(spark: SparkSession, ds: D.Dataset, params: B.BoosterParams, stop_after: int | None = None) -> B.Ensemble:
    """Train with saved checkpoints, starting from the last one that an earlier run left.

    Checkpoints belong to one dataset and one set of parameters, so a new
    application finds those of a stopped one.
    """
    folder = f"{run_folder(ds, params)}/checkpoints"

    def keep(models: list[B.Ensemble]) -> None:
        save_ensemble(spark, models[0], f"{folder}/trees-{models[0].num_trees:05d}")

    saved = S.finished(spark, folder, "nodes")
    start = load_ensemble(spark, saved[-1]) if saved else None
    return fit_dataset(spark, ds, params, start=start, stop_after=stop_after, on_checkpoint=keep)


def resume_training_from_checkpoint(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE,
                                    setting_id: int = 1, interval: int = 2) -> DataFrame:
    """Score the test day with a model whose training is saved every ``interval`` trees and resumes after a stop."""
    ds = D.mixed_dataset(spark, tables, run_date)
    params = replace(booster_setting(spark, tables, setting_id), checkpoint_interval=interval)
    return scored_test(fit_resumably(spark, ds, params), ds).select("log_id", "p1")


def model_ageing_report(spark: SparkSession, tables: str, run_date="2024-04-08", setting_id: int = 1) -> DataFrame:
    """AUC of one run date's model on that day and on every later committed day."""
    ds = D.mixed_dataset(spark, tables, run_date)
    ens = fit_dataset(spark, ds, booster_setting(spark, tables, setting_id))
    first = L.as_date(run_date)
    markers = L.commit_markers(read_table(spark, tables, "log_days").where(F.col("dt") >= F.lit(first)))
    days = D.featured_days(spark, tables, markers, "mixed", T.DEFAULT_ALLOWED).where(F.col("error").isNull())
    scored = B.score(ens, E.encode(days.select("dt", "label", "features"), ds.vocabulary))
    auc = EV.roc_auc(scored.select("dt", "label", F.element_at("probability", 2).alias("p1")), ["dt"], "label", "p1")
    return auc.select("dt", F.datediff("dt", F.lit(first)).alias("age_days"),
                      (F.col("positives") + F.col("negatives")).alias("rows"), F.col("positives").alias("clicks"), "auc")


def slot_quality_report(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, setting_id: int = 1) -> DataFrame:
    """How well a run date's model ranks the test lines of each ad slot, and predicted against real clicks.

    The slot is read beside the features and takes no part in training.  Lines
    without one form a group of their own.
    """
    ds = D.mixed_dataset(spark, tables, run_date)
    ens = fit_dataset(spark, ds, booster_setting(spark, tables, setting_id))
    tested = read_table(spark, tables, "impression_log").where(F.col("dt") == F.lit(L.as_date(run_date)))
    parsed = P.extract_categorical(P.parse_impressions(tested), ["slot"], keep_bad=True)
    slots = parsed.withColumn("slot", P.first_value(F.col("features"), "slot")).drop("features", "bad_token")
    rows = P.extract_mixed(slots).where(F.col("error").isNull()).select("slot", "label", "features")
    scored = B.score(ens, E.encode(rows, ds.vocabulary)).select(
        F.struct("slot").alias("of"), "label", F.element_at("probability", 2).alias("p1"))
    path = S.new_attempt(S.job_dir(spark, "slot_quality_report", tables))
    S.write_table(scored, path)
    scored = spark.read.parquet(path)
    sums = scored.groupBy("of").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("label").cast("bigint")).alias("clicks"),
        F.sum("p1").alias("predicted_clicks"))
    return sums.join(EV.roc_auc(scored, ["of"], "label", "p1").select("of", "auc"), "of", "left").select(
        "of.slot", "rows", "clicks", "predicted_clicks", "auc")


def train_from_saved_dataset(spark: SparkSession, folder: str, params: B.BoosterParams) -> DataFrame:
    """Train on saved LibSVM text, score its test part, and save predictions and AUC for every run date.

    ``folder`` holds text folders ``run_date=<date>/split=train`` and ``split=test``.
    Lines that the format does not allow are left out.
    """
    lines = spark.read.schema("line string, run_date date, split string").text(folder)
    dates = sorted(r["run_date"] for r in lines.select("run_date").distinct().collect())
    root = S.new_attempt(S.job_dir(spark, "train_from_saved_dataset", folder, params.run_key))
    for day in dates:
        parsed = LS.parse_lines(lines.where(F.col("run_date") == F.lit(day)))
        readable = parsed.where(F.col("reject").isNull()).select(
            "split", F.monotonically_increasing_id().alias("log_id"), (F.col("label") > 0).cast("int").alias("label"), "ids", "vals")
        out = f"{root}/run_date={day.isoformat()}"
        S.write_table(readable, f"{out}/rows")
        rows = spark.read.parquet(f"{out}/rows").withColumnsRenamed({"ids": "indices", "vals": "values"})
        train, test = (rows.where(F.col("split") == split) for split in ("train", "test"))
        n = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
        auc = None
        if n.get("train"):
            scored = B.score(B.fit(B.training_rows(train), params), test)
            p0, p1 = F.element_at("probability", 1), F.element_at("probability", 2)
            S.write_text(scored.select(PR.prediction_line(F.col("label"), p0, p1).alias("value")), f"{out}/predictions")
            saved = PR.parse_prediction_lines(spark.read.text(f"{out}/predictions"), "value")
            auc = next((r["auc"] for r in EV.roc_auc(saved).collect()), None)
        clicks = test.where(F.col("label") == 1).count()
        metrics = spark.createDataFrame(
            [(day, params.run_key, n.get("train", 0), n.get("test", 0), clicks, auc)], SAVED_RUN_SCHEMA)
        S.append_table(metrics, f"{root}/metrics")
    return S.read_if_exists(spark, f"{root}/metrics", SAVED_RUN_SCHEMA)


# ------------------------------------------------------------------ exact stumps at margin 0 and after


def _stump_table(train: DataFrame, vocab: DataFrame, lam: float, eta: float, mcw: float) -> DataFrame:
    """Gain and leaves of every feature; each row of ``train`` stands for ``n`` rows with its ``indices``, ``g`` and ``h``."""
    train = train.select("indices", "n", (F.col("g") * F.col("n")).alias("g"), (F.col("h") * F.col("n")).alias("h"))
    per_feature = (
        train.select("n", "g", "h", F.explode(F.array_distinct("indices")).alias("feature_id"))
        .groupBy("feature_id")
        .agg(F.sum("n").alias("present_rows"), F.sum("g").alias("g_present"), F.sum("h").alias("h_present"))
    )
    tot = train.agg(F.sum("g").alias("GT"), F.sum("h").alias("HT"))
    one = F.lit(0).alias("_one")
    t = (
        vocab.select(F.col("feature_id").cast("int").alias("feature_id"), one)
        .join(tot.select("*", one), "_one")
        .join(per_feature, "feature_id", "left")
        .fillna(0, ["present_rows"]).fillna(0.0, ["g_present", "h_present"])
    )
    L_ = F.lit(lam)

    def sc(G, H):
        return G * G / (H + L_)

    ga = F.col("GT") - F.col("g_present")
    ha = F.col("HT") - F.col("h_present")
    gain = (sc(F.col("g_present"), F.col("h_present")) + sc(ga, ha) - sc(F.col("GT"), F.col("HT"))) / F.lit(2.0)
    return t.select(
        F.col("feature_id").cast("bigint").alias("feature_id"), F.col("present_rows").cast("bigint").alias("present_rows"),
        "g_present", "h_present", ga.alias("g_absent"), ha.alias("h_absent"), gain.alias("gain"),
        (-F.lit(eta) * F.col("g_present") / (F.col("h_present") + L_)).alias("leaf_present"),
        (-F.lit(eta) * ga / (ha + L_)).alias("leaf_absent"),
        ((gain > 0) & (F.col("h_present") >= F.lit(mcw)) & (ha >= F.lit(mcw))).alias("valid"),
    )


def boosting_stump_gains(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, reg_lambda: float = 1.0,
                         eta: float = 0.3, min_child_weight: float = 1.0) -> DataFrame:
    """First-round gain and leaves of a presence split on every vocabulary feature."""
    ds = D.mixed_dataset(spark, tables, run_date)
    train = alike_rows(ds.train).select("indices", "n", (F.lit(0.5) - F.col("label")).alias("g"), F.lit(0.25).alias("h"))
    return _stump_table(train, ds.vocabulary, reg_lambda, eta, min_child_weight)


def alike_rows(train: DataFrame) -> DataFrame:
    """``label, indices, n``: rows with the same label and features, which no presence split tells apart, as one."""
    return train.groupBy(F.col("label").cast("double").alias("label"), "indices").agg(F.count(F.lit(1)).alias("n"))


def boosted_stump_rounds(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, rounds: int = 5,
                         reg_lambda: float = 1.0, eta: float = 0.3, min_child_weight: float = 1.0) -> DataFrame:
    """Depth-one boosting on presence splits, no sampling: each round's split, leaves and train log loss.

    Rows that are alike keep equal margins in every round, so they are counted once and go through the rounds as one.
    """
    ds = D.mixed_dataset(spark, tables, run_date)
    vocab = ds.vocabulary
    rows = alike_rows(ds.train).withColumn("margin", F.lit(0.0))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    cached = [rows]
    out = []
    try:
        for r in range(1, rounds + 1):
            p = B.sigmoid(F.col("margin"))
            gh = rows.select("indices", "n", (p - F.col("label")).alias("g"), (p * (F.lit(1.0) - p)).alias("h"))
            table = _stump_table(gh, vocab, reg_lambda, eta, min_child_weight)
            best = (
                table.where("valid")
                .orderBy(F.round("gain", 9).desc(), F.col("feature_id").asc())
                .limit(1)
                .collect()
            )
            if best:
                b = best[0]
                step = F.when(F.array_contains("indices", int(b["feature_id"])), F.lit(float(b["leaf_present"]))).otherwise(
                    F.lit(float(b["leaf_absent"])))
                rows = rows.withColumn("margin", F.col("margin") + step).persist(StorageLevel.MEMORY_AND_DISK)
                cached.append(rows)
            q = B.sigmoid(F.col("margin"))
            eps = F.lit(1e-15)
            qc = F.least(F.greatest(q, eps), F.lit(1.0) - eps)
            each = -(F.col("label") * F.log(qc) + (F.lit(1.0) - F.col("label")) * F.log(F.lit(1.0) - qc))
            loss = rows.agg(F.sum(each * F.col("n")) / F.sum("n")).collect()[0][0]
            if best:
                out.append((r, int(b["feature_id"]), float(b["gain"]), float(b["leaf_present"]), float(b["leaf_absent"]), float(loss)))
            else:
                out.append((r, None, None, None, None, float(loss)))
    finally:
        for c in cached:
            c.unpersist()
    return spark.createDataFrame(
        out, "round int, feature_id bigint, gain double, leaf_present double, leaf_absent double, logloss double")
