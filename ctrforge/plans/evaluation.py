"""AUC reports over saved prediction lines of earlier training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.operators import evaluation as EV
from ctrforge.session import read_table
from ctrforge.sources import predictions as PR
from ctrforge.sources import sinks as S

RUN = ["run_date", "run_key"]


def _parsed(spark: SparkSession, tables: str) -> DataFrame:
    return PR.parse_prediction_lines(read_table(spark, tables, "prediction_lines"))


def parse_prediction_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Label and click score of every readable prediction line; rejects are quarantined."""
    parsed = _parsed(spark, tables)
    S.write_table(
        parsed.where(F.col("reject").isNotNull()).select("pred_id", "run_date", "run_key", "line", "reject"),
        S.job_dir(spark, "parse_prediction_lines", tables, "quarantine"),
    )
    return parsed.where(F.col("reject").isNull()).select("pred_id", "run_date", "run_key", "label", "score")


def _accepted(spark: SparkSession, tables: str) -> DataFrame:
    return _parsed(spark, tables).where(F.col("reject").isNull())


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Tie-aware ROC AUC of each saved run's test predictions."""
    return EV.roc_auc(_accepted(spark, tables), RUN)


def rank_sum_auc(spark: SparkSession, tables: str, rank_base: int = 0) -> DataFrame:
    """The project's rank-sum AUC of each saved run, ties ordered by ``pred_id``."""
    return EV.rank_sum_auc(_accepted(spark, tables), RUN, key="pred_id", rank_base=rank_base)


def binned_roc_auc(spark: SparkSession, tables: str, bins: int = 1000) -> DataFrame:
    """ROC AUC of each saved run from at most ``bins`` score bins."""
    return EV.binned_roc_auc(_accepted(spark, tables), RUN, bins=bins)


def hard_prediction_auc(spark: SparkSession, tables: str) -> DataFrame:
    """AUC of each saved run when the score is the predicted class (p1 > p0)."""
    rows = _accepted(spark, tables).where(F.col("p0").isNotNull() & ~F.isnan("p0"))
    rows = rows.withColumn("prediction", F.when(F.col("score") > F.col("p0"), 1.0).otherwise(0.0))
    auc = EV.roc_auc(rows, RUN, score="prediction")
    predicted = rows.groupBy(*RUN).agg(F.sum(F.col("prediction").cast("bigint")).alias("predicted_positive"))
    return auc.join(predicted, RUN).select(*RUN, "positives", "negatives", "predicted_positive", "auc")


def prediction_auc_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rank-sum AUC of each saved run, also written as one ``test auc: <value>`` line per run.

    :func:`current_metrics` then has these values in place of earlier ones of the same runs.
    """
    report = EV.rank_sum_auc(_accepted(spark, tables), RUN, key="pred_id", rank_base=0)
    root = S.job_dir(spark, "prediction_auc_report", tables)
    path = S.new_attempt(root)
    S.write_table(report, f"{path}/table")
    saved = spark.read.parquet(f"{path}/table")
    S.write_text(saved.select(*RUN, PR.metric_line("test auc", F.col("auc")).alias("value")), f"{path}/metrics", RUN)
    S.publish(saved.select(F.concat_ws("/", *RUN)), root, path)
    return saved.select(*RUN, "positives", "negatives", "auc")


def current_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """The latest saved rank-sum AUC of every run: one row for each (run_date, run_key)."""
    current = S.current(spark, S.job_dir(spark, "prediction_auc_report", tables))
    found = spark.createDataFrame([], "run_date date, run_key string, positives bigint, negatives bigint, auc double")
    for (path,) in current.select("path").distinct().collect():
        named = current.where(F.col("path") == path).select("name")
        saved = spark.read.parquet(f"{path}/table").withColumn("name", F.concat_ws("/", *RUN))
        found = found.unionByName(saved.join(named, "name", "left_semi").select(found.columns))
    return found


def score_calibration(spark: SparkSession, tables: str, bands: int = 20) -> DataFrame:
    """Predicted and observed click rate of each saved run in score bands of equal width.

    Band ``b`` starts at ``b / bands``; the last one holds 1 as well.
    """
    starts = F.array(*[F.lit(b / bands) for b in range(1, bands)])
    rows = _accepted(spark, tables).where(F.col("score").between(0.0, 1.0))
    band = F.size(F.filter(starts, lambda s: s <= F.col("score"))).alias("band")
    banded = rows.groupBy(*RUN, band).agg(
        F.count(F.lit(1)).alias("rows"), F.sum((F.col("label") > 0).cast("bigint")).alias("clicks"),
        F.avg("score").alias("mean_score"))
    return banded.withColumn("click_rate", F.col("clicks") / F.col("rows"))
