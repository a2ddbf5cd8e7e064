"""Feature counts, vocabularies, encodings and the reports built on a run date's dataset."""

from __future__ import annotations

import datetime as dt_
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.functions import tokens as T
from ctrforge.operators import encoding as E
from ctrforge.operators import evaluation as EV
from ctrforge.operators import parsing as P
from ctrforge.operators import reports as R
from ctrforge.operators import sampling as SM
from ctrforge.operators import vocabulary as V
from ctrforge.operators.ranking import dense_ids
from ctrforge.plans import datasets as D
from ctrforge.session import read_table, scratch_dir
from ctrforge.sources import logs as L
from ctrforge.sources import sinks as S
from ctrforge.sources.day_tables import DayTables
from ctrforge.functions.stats import wilson_bounds

DEFAULT_RUN_DATE = D.DEFAULT_RUN_DATE
# Allow-list that keeps the numeric click-rate features as well.
NUMERIC_ALLOWED = ("os", "nets", "uctr")
DEFAULT_AS_OF = "2024-04-15 00:00:00"
# Counts of a value on one day that one task spreads over the days after it.
COUNTS_AT_ONCE = 100_000


def _logs(spark, tables):
    return read_table(spark, tables, "impression_log")


def _days(spark, tables):
    return read_table(spark, tables, "log_days")


def train_features(
    spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, mode: str = "categorical",
    allowed: Sequence[str] | None = T.DEFAULT_ALLOWED, train_days: int = 30, test_days: int = 1,
) -> DataFrame:
    """Features of a run date's train rows, error rows left out."""
    split = L.rolling_window_split(_logs(spark, tables), _days(spark, tables), run_date, train_days, test_days)
    parsed = P.good_impressions(split.where(F.col("split") == "train"))
    if mode == "categorical":
        return P.extract_categorical(parsed, allowed)
    if mode == "mixed":
        return P.extract_mixed(parsed, allowed).where(F.col("error").isNull())
    raise ValueError(f"mode must be 'categorical' or 'mixed', not {mode!r}")


def feature_support_counts(
    spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, mode: str = "categorical", threshold: float = 30
) -> DataFrame:
    """Occurrences of each feature in a run date's train rows, kept above ``threshold``."""
    return V.feature_counts(train_features(spark, tables, run_date, mode), threshold)


def weighted_feature_support(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE,
                             threshold: float = 20.0) -> DataFrame:
    """Pre-sampling feature counts estimated from downsampled train rows by summing weights."""
    ds = D.sampled_dataset(spark, tables, run_date)
    kept = ds.featured.where(F.col("split") == "train")
    return V.weighted_feature_counts(kept, threshold)


def build_vocabulary(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, threshold: float = 30) -> DataFrame:
    """A run date's dense 1-based vocabulary, also written as ``feature TAB id TAB support`` text."""
    vocab = V.build_vocabulary(V.feature_counts(train_features(spark, tables, run_date), threshold))
    root = S.new_attempt(S.job_dir(spark, "build_vocabulary", tables, L.as_date(run_date).isoformat()))
    S.write_table(vocab, f"{root}/table")
    saved = spark.read.parquet(f"{root}/table")
    S.write_text(V.vocabulary_lines(saved), f"{root}/text")
    return saved


def per_day_feature_counts(featured: DataFrame) -> DataFrame:
    """``(dt, feature, occurrences, rows, clicks)`` from rows with a string ``features`` array.

    Each row contributes its distinct features with their repeat count, so one
    explode and one aggregation give all three measures.
    """
    per_row = featured.select(
        "dt",
        "label",
        F.explode(
            F.transform(
                F.array_distinct("features"),
                lambda f: F.struct(f.alias("feature"), F.size(F.filter("features", lambda g: g == f)).alias("n")),
            )
        ).alias("f"),
    )
    return per_row.groupBy("dt", F.col("f.feature").alias("feature")).agg(
        F.sum(F.col("f.n")).cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("clicks"),
    )


def counts_of_days(spark: SparkSession, tables: str, markers: dict[dt_.date, str]) -> DataFrame:
    """Feature counts of committed days; only days not counted since their last commit are read."""
    counts = DayTables(spark, S.job_dir(spark, "daily_feature_counts", tables))
    todo = counts.missing(markers)
    if todo:
        logs = _logs(spark, tables).where(F.col("dt").isin(todo))
        featured = P.extract_categorical(P.good_impressions(logs))
        counts.load({"counts": per_day_feature_counts(featured)}, {d: markers[d] for d in todo})
    rows = counts.read("counts", "feature string, occurrences bigint, rows bigint, clicks bigint", markers)
    return rows.select("dt", "feature", "occurrences", "rows", "clicks")


def daily_feature_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences, rows and clicks per committed day and feature, written per day."""
    return counts_of_days(spark, tables, L.commit_markers(_days(spark, tables)))


def complete_run_dates(log_days: DataFrame, end_date, days: int, train_days: int, test_days: int):
    """Split the run dates ``end_date`` and the ``days-1`` before it into complete and skipped ones."""
    end = L.as_date(end_date)
    dates = [end - dt_.timedelta(days=i) for i in range(days)]
    windows = {d: L.Window(d, train_days, test_days) for d in dates}
    span = sorted({x for w in windows.values() for x in w.days()})
    missing = set(L.missing_days(log_days, span))
    complete, skipped = [], {}
    for d in dates:
        gap = [x for x in windows[d].days() if x in missing]
        if gap:
            skipped[d] = gap
        else:
            complete.append(d)
    return complete, skipped


def rolling_vocabularies(
    spark: SparkSession, tables: str, end_date=DEFAULT_RUN_DATE, days: int = 7, train_days: int = 30,
    test_days: int = 1, threshold: float = 30,
) -> DataFrame:
    """Train vocabularies of several consecutive run dates from shared daily counts.

    A daily count row at ``dt`` belongs to the train windows of run dates
    ``dt + test_days .. dt + test_days + train_days - 1``; exploding that range
    (no join) and summing per (run_date, feature) gives every window at once.
    """
    complete, _ = complete_run_dates(_days(spark, tables), end_date, days, train_days, test_days)
    if not complete:
        return spark.createDataFrame([], "run_date date, feature string, feature_id bigint, support bigint")
    window_days = {day for date in complete for day in L.Window(date, train_days, test_days).days()}
    counts = counts_of_days(spark, tables, L.commit_markers(_days(spark, tables), sorted(window_days)))
    spread = counts.select(
        F.explode(
            F.sequence(F.date_add("dt", test_days), F.date_add("dt", test_days + train_days - 1))
        ).alias("run_date"),
        "feature",
        "occurrences",
    ).where(F.col("run_date").isin(complete))
    support = (
        spread.groupBy("run_date", "feature")
        .agg(F.sum("occurrences").alias("support"))
        .where(F.col("support") > F.lit(threshold))
    )
    ties = [F.col("feature").cast("binary").asc()]
    ranked = dense_ids(support, "support", ties, "feature_id", by=["run_date"])
    return ranked.select("run_date", "feature", "feature_id", "support")


def encode_one_hot(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Every parsable row's categorical features as ascending vocabulary ids with value 1."""
    vocab = build_vocabulary(spark, tables, run_date)
    rows = P.extract_categorical(P.good_impressions(_logs(spark, tables)))
    return E.encode(rows.select("log_id", "dt", "label", "features"), vocab)


def encode_mixed(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE,
                 allowed: Sequence[str] = NUMERIC_ALLOWED, threshold: float = 30) -> DataFrame:
    """Every row's mixed features as ids; numeric features carry their number."""
    counts = V.feature_counts(train_features(spark, tables, run_date, "mixed", allowed), threshold)
    root = S.new_attempt(S.job_dir(spark, "encode_mixed", tables, L.as_date(run_date).isoformat()))
    S.write_table(V.build_vocabulary(counts), f"{root}/vocabulary")
    vocab = spark.read.parquet(f"{root}/vocabulary")
    rows = P.extract_mixed(P.good_impressions(_logs(spark, tables)), allowed).where(F.col("error").isNull())
    return E.encode(rows.select("log_id", "dt", "label", "features"), vocab)


def libsvm_text_export(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """LibSVM text lines of a run date's encoded train and test rows (also written per split)."""
    ds = D.mixed_dataset(spark, tables, run_date)
    return ds.rows.select(
        "split", "log_id", E.libsvm_line(F.col("label"), F.col("indices"), F.col("values")).alias("line")
    )


def window_split_summary(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Rows, clicks, featureless rows and vocabulary size per split of a run date."""
    ds = D.mixed_dataset(spark, tables, run_date)
    size = ds.vocabulary.count()
    return ds.rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("clicks"),
        F.sum(F.when(F.size("indices") == 0, 1).otherwise(0)).cast("bigint").alias("featureless_rows"),
        F.lit(size).cast("bigint").alias("vocabulary_size"),
    )


def feature_ctr_report(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, z: float = 1.96) -> DataFrame:
    """Train impressions, clicks, click rate and Wilson bounds of each vocabulary feature."""
    ds = D.mixed_dataset(spark, tables, run_date)
    per_id = (
        ds.train.select("label", F.explode("indices").alias("feature_id"))
        .groupBy("feature_id")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("clicks"),
        )
    )
    joined = ds.vocabulary.join(per_id, "feature_id", "left").fillna(0, ["impressions", "clicks"])
    ctr = F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions"))
    lower, upper = wilson_bounds(ctr, F.col("impressions"), z)
    return joined.select(
        F.col("feature_id").cast("bigint"), "feature", "support", "impressions", "clicks",
        ctr.alias("ctr"), lower.alias("lower"), upper.alias("upper"),
    )


def _categorical_names(features_col: str = "features"):
    """String feature names of a mixed feature array (numeric keys have no '=')."""
    return F.transform(F.col(features_col), lambda f: f["feature"])


def sampled_segment_ctr(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Pre-sampling impressions and click rate per (os, nets), estimated from kept train rows."""
    ds = D.sampled_dataset(spark, tables, run_date)
    kept = R.with_segment(ds.featured.where(F.col("split") == "train"))
    agg = kept.groupBy("os", "nets").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("clicks"),
        F.sum(F.col("weight").cast("decimal(30,15)")).cast("double").alias("est_impressions"),
    )
    return agg.withColumn("est_ctr", F.col("clicks") / F.col("est_impressions"))


def segment_baseline_auc(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, train_days: int = 30) -> DataFrame:
    """AUC of scoring test rows by their (os, nets) segment's train click rate."""
    ds = D.mixed_dataset(spark, tables, run_date, train_days)
    rows = R.with_segment(ds.featured.withColumn("features", _categorical_names()))
    seg = ["os", "nets"]
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    rates = train.groupBy(*seg).agg((F.sum("label") / F.count(F.lit(1))).alias("score"))
    scored = test.join(rates, [test[c].eqNullSafe(rates[c]) for c in seg], "left").select(
        test["label"], F.coalesce(F.col("score"), F.lit(0.0)).alias("score")
    )
    auc = EV.roc_auc(scored, (), "label", "score")
    counts = rows.groupBy().agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("bigint").alias("train_rows"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("bigint").alias("test_rows"),
        F.sum(F.when((F.col("split") == "test") & (F.col("label") == 1), 1).otherwise(0)).cast("bigint").alias("test_clicks"),
    )
    one = F.lit(0).alias("_one")
    return counts.select("*", one).join(auc.select("auc", one), "_one", "left").select(
        F.lit(L.as_date(run_date)).alias("run_date"), "train_rows", "test_rows", "test_clicks", "auc"
    )


def numeric_split_candidates(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, bins: int = 32) -> DataFrame:
    """Approximate quantile thresholds q/B, q = 1..B-1, of each numeric feature's train values."""
    rows = train_features(spark, tables, run_date, "mixed", NUMERIC_ALLOWED)
    occ = V.feature_occurrences(rows.select("features"))
    numeric = occ.where(~F.col("feature").contains("="))
    qs = [q / bins for q in range(1, bins)]
    cuts = numeric.groupBy("feature").agg(F.percentile_approx("value", qs, 10000).alias("t"))
    return cuts.select("feature", F.posexplode("t").alias("q", "threshold")).select(
        "feature", (F.col("q") + 1).cast("int").alias("q"), "threshold"
    )


def event_age_days(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Age in whole days before ``as_of`` of every parsable row with a valid, earlier time."""
    aged = SM.event_age(P.good_impressions(_logs(spark, tables)), as_of)
    return aged.select("log_id", "dt", "label", "ts", "age_days")


def downsample_negatives(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF, seed: int = 42,
                         exponent: float = 0.25) -> DataFrame:
    """Every click and an age-decayed, reproducible share of non-clicks, with inverse weights."""
    aged = SM.event_age(P.good_impressions(_logs(spark, tables)), as_of)
    kept = SM.downsample_negatives(aged, "log_id", seed, exponent)
    return kept.select("log_id", "dt", "label", "age_days", "weight")


def first_outcomes(rows: DataFrame, *keys: str, numbers: bool = True) -> DataFrame:
    """``keys`` and ``t``: the first value of each token category in a row, and a null category once for every row."""
    places = F.transform("tokens", lambda t, i: F.struct(t["category"].alias("category"), i.alias("place"), t["value"].alias("value")))
    is_first = lambda t, i: ~t["category"].eqNullSafe(F.get("sorted", i - 1)["category"]) | (i == 0)
    firsts = F.transform(F.filter("sorted", is_first), lambda t: F.struct(t["category"].alias("category"), t["value"].alias("value")))
    every_row = F.array(F.struct(F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("value")))
    return rows.select(*keys, T.token_outcomes(F.col("body"), numbers).alias("tokens")).select(
        *keys, F.sort_array(places).alias("sorted")).select(*keys, F.explode(F.concat(every_row, firsts)).alias("t"))


def category_drift_report(spark: SparkSession, tables: str, past_days: int = 7) -> DataFrame:
    """How far each token category's values have moved on every committed day from the ``past_days`` before it.

    ``drift`` is the Jensen-Shannon divergence of the two distributions in nats,
    a missing category being one more value.  Rows are counted by day and value
    once; each count then stands for its own day and for the past of later ones.
    """
    committed = L.committed_days(_days(spark, tables)).distinct()
    parsed = P.good_impressions(_logs(spark, tables).join(committed, "dt", "left_semi")).where(~T.has_bad_token(F.col("body")))
    counts = first_outcomes(parsed, "dt", numbers=False).groupBy("dt", "t.category", "t.value").agg(F.count(F.lit(1)).alias("n"))
    path = scratch_dir(spark, "daily_values")
    S.write_table(counts, path)
    counts = spark.read.parquet(path)
    tasks = max(1, math.ceil(counts.count() / COUNTS_AT_ONCE))
    counts = counts.repartition(tasks, "category", "value")  # all days of a value together: spread counts stay in their task
    path = scratch_dir(spark, "drift")
    later = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(past_days))).alias("later"))
    S.write_table(later.groupBy(F.date_add("dt", F.col("later")).alias("dt"), "category", "value").agg(
        F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("now"),
        F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)).alias("past")), path)
    found = spark.read.parquet(path)
    days = found.where("category is null and now > 0 and past > 0").select("dt", F.col("now").alias("rows"), F.col("past").alias("past_rows"))

    def moved(now, past):
        """An outcome's part of the divergence."""
        p, q = now / F.col("rows"), past / F.col("past_rows")
        part = lambda x: F.when(x > 0, x * F.log(2 * x / (p + q))).otherwise(0.0)
        return (part(p) + part(q)) / 2

    per = found.where("category is not null").join(days, "dt").groupBy("dt", "category", "rows", "past_rows").agg(
        F.sum("now").alias("now"), F.sum("past").alias("past"), F.sum(moved(F.col("now"), F.col("past"))).alias("moved"),
        F.sum(F.when(F.col("past") == 0, F.col("now")).otherwise(0)).alias("unseen"))
    missing, past_missing = F.col("rows") - F.col("now"), F.col("past_rows") - F.col("past")
    drift = F.greatest(F.col("moved") + moved(missing, past_missing), F.lit(0.0))
    return per.select(
        "dt", "category", "rows", (missing / F.col("rows")).alias("missing_share"),
        (past_missing / F.col("past_rows")).alias("past_missing_share"), (F.col("unseen") / F.col("rows")).alias("unseen_share"),
        F.least(drift, F.lit(math.log(2))).alias("drift"))


def category_click_information(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE,
                               threshold: int = 30) -> DataFrame:
    """How widely each token category occurs in train rows and how much it tells about clicks.

    A category's outcome in a row is its first feature there; outcomes of at most
    ``threshold`` rows count as no value.  ``information`` is the mutual
    information of outcome and click in nats; ``excess_information`` takes off
    what chance alone gives.
    """
    rows = train_features(spark, tables, run_date, "mixed", None)
    outcomes = first_outcomes(rows, "label")
    path = scratch_dir(spark, "outcomes")
    S.write_table(outcomes.groupBy("t.category", "t.value").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("label").cast("bigint")).alias("clicks")), path)
    counted = spark.read.parquet(path)
    total = counted.where(F.col("category").isNull()).collect()
    n, clicks = (total[0]["rows"], total[0]["clicks"]) if total else (0, 0)

    def told(shown, clicked):
        """Sum of p(v,y) * ln(p(v,y) / (p(v) * p(y))) over both labels y of one outcome v."""
        def term(joint, with_label):
            share = joint.cast("double") * n / (shown.cast("double") * F.lit(float(with_label)))
            return F.when(joint > 0, joint / F.lit(float(n)) * F.log(share)).otherwise(0.0)
        return term(clicked, clicks) + term(shown - clicked, n - clicks)

    kept = F.col("rows") > threshold
    per = counted.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.sum("rows").alias("holding_rows"), F.count(F.lit(1)).alias("distinct_values"),
        F.sum(kept.cast("bigint")).alias("kept_values"),
        F.sum(F.when(kept, told(F.col("rows"), F.col("clicks"))).otherwise(0.0)).alias("_told"),
        (F.lit(n) - F.sum(F.when(kept, F.col("rows")).otherwise(0))).alias("_none"),
        (F.lit(clicks) - F.sum(F.when(kept, F.col("clicks")).otherwise(0))).alias("_none_clicks"),
    )
    none = F.when(F.col("_none") > 0, told(F.col("_none"), F.col("_none_clicks"))).otherwise(0.0)
    k = F.col("kept_values") + (F.col("_none") > 0).cast("int")
    found = per.withColumn("information", F.when(k == 1, 0.0).otherwise(F.col("_told") + none))
    return found.select("category", "holding_rows", "distinct_values", "kept_values", "information",
                        (F.col("information") - (k - 1) / F.lit(2.0 * n)).alias("excess_information"))
