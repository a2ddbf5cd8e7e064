"""Strict support threshold, dense ranking with ties and LibSVM lines."""

import pyspark.sql.functions as F
import pytest

from ctrforge.operators import encoding as E
from ctrforge.operators import ranking
from ctrforge.operators import vocabulary as V
from ctrforge.operators.ranking import dense_ids
from ctrforge.session import scratch_dir


def test_vocabulary_and_lines(spark):
    # Made-up train rows: os=ios 40, nets=wifi 31, os=android 31, nets=4g 30 occurrences.
    rows = [(["os=ios"],)] * 40 + [(["nets=wifi"],)] * 31 + [(["os=android"],)] * 31 + [(["nets=4g"],)] * 30
    train = spark.createDataFrame(rows, "features array<string>")
    vocab = V.build_vocabulary(V.feature_counts(train, 30))
    ids = {r["feature"]: r["feature_id"] for r in vocab.collect()}
    assert ids == {"os=ios": 1, "nets=wifi": 2, "os=android": 3}
    rows = spark.createDataFrame(
        [(1, ["os=android", "nets=wifi"]), (0, ["os=ios", "nets=4g"]), (0, ["nets=4g"]), (1, ["os=ios", "os=ios"])],
        "label int, features array<string>",
    )
    enc = E.encode(rows, vocab)
    lines = [r[0] for r in enc.select(E.libsvm_line(F.col("label"), F.col("indices"), F.col("values"))).collect()]
    assert lines == ["1 2:1.0 3:1.0", "0 1:1.0", "0 ", "1 1:1.0"]


def test_dense_ids_are_one_to_n_per_group(spark):
    data = [(g, f"f{i}", (i * 7) % 13) for g in range(3) for i in range(500)]
    df = spark.createDataFrame(data, "g int, feature string, support long")
    out = dense_ids(df, "support", [F.col("feature").asc()], "id", by=["g"]).collect()
    for g in range(3):
        mine = sorted((r for r in out if r["g"] == g), key=lambda r: r["id"])
        assert [r["id"] for r in mine] == list(range(1, 501))
        expected = sorted((r for r in data if r[0] == g), key=lambda r: (-r[2], r[1]))
        assert [r["feature"] for r in mine] == [r[1] for r in expected]


def test_rows_of_one_value_are_numbered_by_several_tasks(spark, monkeypatch):
    paths = []
    monkeypatch.setattr(ranking, "scratch_dir", lambda s, name: paths.append(scratch_dir(s, name)) or paths[-1])
    tied = spark.range(20_000).select(F.format_string("f%05d", "id").alias("feature"), F.lit(7).alias("support"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = dense_ids(tied, "support", [F.col("feature").asc()]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r["id"], r["feature"]) for r in out) == [(i + 1, f"f{i:05d}") for i in range(20_000)]
    assert spark.read.parquet(paths[0]).groupBy("_range").count().agg(F.max("count")).collect()[0][0] < 10_000


@pytest.mark.parametrize("size", [2, 50_000])
def test_encoding_gives_the_same_rows_at_every_vocabulary_size(spark, size):
    ids = spark.range(1, size - 1).select(F.format_string("z%d", "id").alias("feature"), (F.col("id") + 2).alias("feature_id"))
    vocab = spark.createDataFrame([("a", 2), ("b", 1)], "feature string, feature_id long").union(ids)
    rows = spark.createDataFrame([(1, ["a", "x", "b", "a"]), (2, []), (3, ["x"]), (3, ["x"]), (4, None)], "k int, features array<string>")
    got = sorted((r["k"], r["indices"], r["values"]) for r in E.encode(rows, vocab).collect())
    assert got == [(1, [1, 2], [1.0, 1.0]), (2, [], []), (3, [], []), (3, [], []), (4, [], [])]


def test_first_value_of_a_repeated_numeric_feature_wins_and_names_come_back(spark):
    vocab = spark.createDataFrame([("ctr", 2), ("os=a ", 1)], "feature string, feature_id long")
    rows = spark.createDataFrame(
        [(1, [("ctr", 0.5), ("os=a ", 1.0), ("ctr", 0.1)]), (2, [])], "k int, features array<struct<feature:string,value:double>>")
    coded = E.encode(rows, vocab)
    assert sorted(map(tuple, coded.collect())) == [(1, [1, 2], [1.0, 0.5]), (2, [], [])]
    back = E.decode(coded, vocab, "indices", "values")
    assert sorted(map(tuple, back.collect())) == [(1, ["os=a ", "ctr"], [1.0, 0.5]), (2, [], [])]
    with pytest.raises(Exception, match="lacks id 2"):
        E.decode(coded, vocab.where("feature_id = 1"), "indices", "values").collect()


def test_encoding_needs_no_shuffle_and_equals_the_join(spark, monkeypatch):
    vocab = spark.createDataFrame([("a", 2), ("b", 1), ("x", 3)], "feature string, feature_id long")
    rows = spark.createDataFrame(
        [(1, [("a", 0.5), ("y", 1.0), ("b", 1.0), ("a", 0.7)]), (2, [("x", None), (None, 2.0)]), (3, []), (4, None)],
        "k int, features array<struct<feature:string,value:double>>")
    looked_up = E.encode(rows, vocab)
    assert "Exchange" not in looked_up._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(E, "MOST_LOOKED_UP", 2)
    joined = E.encode(rows, vocab)
    assert "Exchange" in joined._jdf.queryExecution().executedPlan().toString()
    expected = [(1, [1, 2], [1.0, 0.5]), (2, [3], [None]), (3, [], []), (4, [], [])]
    assert sorted(map(tuple, looked_up.collect())) == sorted(map(tuple, joined.collect())) == expected
