"""Structured Streaming versions of parsing and counting.

The log table is read as an append-only file stream.  Sinks are written in
``foreachBatch`` into folders keyed by the batch id with overwrite, so a batch
replayed after a restart replaces its own output instead of adding to it; the
query checkpoint in the shared folder makes every input file count once.

Counting jobs count each batch by itself and write its few counts.  The target
is read as their sum per key, so no state has to be loaded and saved for a
batch, a late line adds to its old key, and a replayed batch replaces its own counts.
"""

from __future__ import annotations

import datetime as dt_
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.operators import boosting as B
from ctrforge.operators import encoding as E
from ctrforge.operators import parsing as P
from ctrforge.plans import datasets as D
from ctrforge.plans import training
from ctrforge.plans.features import per_day_feature_counts
from ctrforge.sources import sinks as S
from ctrforge.sources.committed_days import committed_day_stream
from ctrforge.sources.day_directories import day_lines
from ctrforge.sources.models import load_ensemble, save_ensemble

LOG_SCHEMA = "log_id bigint, dt date, source_file string, line string"


def log_stream(spark: SparkSession, tables: str, batch_bytes: int = 2**30) -> DataFrame:
    """The log table's files as an append-only stream (new files are new lines).

    A batch takes as many files as add up to ``batch_bytes``: every batch updates
    all of the state's partitions, so a batch for each small file would mostly do that.
    The pattern finds the table as one file and as a folder of part files, and no other table.
    """
    return (
        spark.readStream.schema(LOG_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{tables.rstrip('/')}/impression_log.parque[t]")
    )


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def parse_stream(spark: SparkSession, tables: str, root: str) -> None:
    """Route parsed good rows to ``root/good`` and error rows to ``root/quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = P.parse_impressions(batch)
        good = parsed.where(F.col("error").isNull()).select("log_id", "dt", "label", "ts", "body")
        bad = parsed.where(F.col("error").isNotNull()).select("log_id", "dt", "line", "error")
        good.write.mode("overwrite").parquet(_batch_path(f"{root}/good", batch_id))
        bad.write.mode("overwrite").parquet(_batch_path(f"{root}/quarantine", batch_id))

    _run(log_stream(spark, tables).writeStream.foreachBatch(write), f"{root}/_checkpoint")


def stream_parse_impressions(spark: SparkSession, tables: str) -> DataFrame:
    """Good rows of a parsing stream once every line has been processed."""
    root = S.job_dir(spark, "stream_parse_impressions", tables)
    parse_stream(spark, tables, root)
    return S.read_if_exists(spark, f"{root}/good", "log_id bigint, dt date, label int, ts timestamp_ntz, body string, batch int").select(
        "log_id", "dt", "label", "ts", "body")


def counted_stream(spark: SparkSession, tables: str, root: str, count: Callable[[DataFrame], DataFrame], keys: list[str],
                   schema: str) -> DataFrame:
    """Sums per key of the counts that ``count`` gives for every batch of log lines."""

    def write(batch: DataFrame, batch_id: int) -> None:
        count(batch).write.mode("overwrite").parquet(_batch_path(f"{root}/updates", batch_id))

    _run(log_stream(spark, tables).writeStream.foreachBatch(write), f"{root}/_checkpoint")
    counts = S.read_if_exists(spark, f"{root}/updates", f"{schema}, batch int")
    return counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts.columns if c not in (*keys, "batch")])


def stream_daily_feature_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-day feature counts kept current as lines stream in, for every day present."""
    root = S.job_dir(spark, "stream_daily_feature_counts", tables)
    schema = "dt date, feature string, occurrences bigint, rows bigint, clicks bigint"
    return counted_stream(
        spark, tables, root, lambda batch: per_day_feature_counts(P.extract_categorical(P.good_impressions(batch))), ["dt", "feature"], schema)


def stream_event_day_ctr(spark: SparkSession, tables: str) -> DataFrame:
    """Impressions, clicks and late rows per event day; late lines update their old day, however late they are."""

    def count(batch: DataFrame) -> DataFrame:
        rows = P.good_impressions(batch).where(F.col("ts").isNotNull())
        return rows.groupBy(F.to_date("ts").alias("event_day")).agg(
            F.count(F.lit(1)).alias("impressions"),
            F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("clicks"),
            F.sum(F.when(F.col("dt") > F.to_date("ts"), 1).otherwise(0)).cast("bigint").alias("late_rows"),
        )

    root = S.job_dir(spark, "stream_event_day_ctr", tables)
    schema = "event_day date, impressions bigint, clicks bigint, late_rows bigint"
    return counted_stream(spark, tables, root, count, ["event_day"], schema)


def stream_committed_days(spark: SparkSession, directory: str) -> DataFrame:
    """Pass on the lines of each day below ``directory/yyyy/MM/dd`` once, after its ``_SUCCESS`` appears.

    A later run, or one after a stop, goes on with the days committed since.
    """
    root = S.job_dir(spark, "stream_committed_days", directory)

    def write(batch: DataFrame, batch_id: int) -> None:
        days = [dt_.datetime.strptime(r["day"], "%Y/%m/%d").date() for r in batch.collect()]
        if days:
            day_lines(spark, directory, days).write.mode("overwrite").parquet(_batch_path(f"{root}/lines", batch_id))

    days = committed_day_stream(spark, S.qualified(spark, directory))
    for _ in range(2):  # after a stop, the first run only ends the batch that was cut off
        _run(days.writeStream.foreachBatch(write), f"{root}/_checkpoint")
    return S.read_if_exists(spark, f"{root}/lines", "line string, dt date, batch int").select("dt", "line")


def stream_score_impressions(spark: SparkSession, tables: str, run_date="2024-04-08", setting_id: int = 1) -> DataFrame:
    """Click probability of every usable log line, scored as it arrives with a saved model.

    The model of ``run_date`` is fitted and saved first, unless an earlier run
    left it; the stream uses the saved model and the vocabulary of its dataset.
    Lines with an error go to ``quarantine``.
    """
    ds = D.mixed_dataset(spark, tables, run_date)
    params = training.booster_setting(spark, tables, setting_id)
    root = S.job_dir(spark, "stream_score_impressions", tables, D.short_key(ds.root, params))
    if not S.finished(spark, root, "nodes"):
        save_ensemble(spark, training.fit_dataset(spark, ds, params), f"{root}/model")
    model, vocabulary = load_ensemble(spark, f"{root}/model"), spark.read.parquet(f"{ds.root}/vocabulary_table")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = P.extract_mixed(P.parse_impressions(batch))
        line = F.when(F.col("error").isNotNull(), F.col("line")).alias("line")
        featured = _batch_path(f"{root}/featured", batch_id)  # lines are parsed once for both outputs
        S.write_table(parsed.select("log_id", "dt", "label", "features", "error", line), featured)
        rows = spark.read.parquet(featured)
        bad = rows.where(F.col("error").isNotNull()).select("log_id", "dt", "line", "error")
        bad.write.mode("overwrite").parquet(_batch_path(f"{root}/quarantine", batch_id))
        good = rows.where(F.col("error").isNull()).select("log_id", "dt", "label", "features")
        scored = B.score(model, E.encode(good, vocabulary))
        scored.select("log_id", "dt", "label", F.element_at("probability", 2).alias("p1")).write.mode("overwrite").parquet(
            _batch_path(f"{root}/scored", batch_id))

    _run(log_stream(spark, tables).writeStream.foreachBatch(write), f"{root}/_checkpoint")
    return S.read_if_exists(spark, f"{root}/scored", "log_id bigint, dt date, label int, p1 double, batch int").drop("batch")
