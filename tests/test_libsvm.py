"""LibSVM lines: what is readable, sparse and dense rows, widths."""

import datetime as dt

import pytest

from ctrforge.plans import libsvm

DAY = dt.date(2024, 4, 14)
#: Made up; the second part is what a reader must get, or why it rejects the line.
LINES = [
    ("1 1:1.0 3:2.5", (1.0, [0, 2], [1.0, 2.5])), ("+1 2:1e-1  ", (1.0, [1], [0.1])), ("-1 ", (-1.0, [], [])),
    ("0 1:0.0 4:3", (0.0, [3], [3.0])), ("x 1:1", "bad_label"), ("1 0:1.0", "bad_id"), ("1 2:1 2:1", "not_ascending"),
    ("1 3:1 2:1", "not_ascending"), ("1 2:abc", "bad_value"), ("1 2", "bad_id"),
]


@pytest.fixture(scope="module")
def examples(spark, tmp_path_factory):
    rows = [(i, DAY, "train", line) for i, (line, _) in enumerate(LINES)] + [(90, DAY, "test", "1 6:1.0"), (91, dt.date(2024, 4, 13), "train", "1 9:1.0")]
    path = str(tmp_path_factory.mktemp("libsvm"))
    spark.createDataFrame(rows, "example_id bigint, run_date date, split string, line string").write.parquet(f"{path}/libsvm_lines.parquet")
    return path


def test_sparse_rows_share_the_width_of_both_parts(spark, examples):
    found = {r.example_id: (r.label, r.indices, r["values"]) for r in libsvm.read_libsvm(spark, examples, DAY).collect()}
    assert found == {i: right for i, (_, right) in enumerate(LINES) if isinstance(right, tuple)}
    assert {r["size"] for r in libsvm.read_libsvm(spark, examples, DAY).collect()} == {6}
    assert {r.example_id for r in libsvm.read_libsvm(spark, examples, DAY, num_features=2).collect()} == {1, 2}


def test_rejected_lines_keep_their_reason(spark, examples):
    from ctrforge.sources.libsvm import parse_lines

    found = {r.example_id: r.reject for r in parse_lines(spark.read.parquet(f"{examples}/libsvm_lines.parquet")).collect()}
    assert {i: found[i] for i in range(len(LINES))} == {i: right if isinstance(right, str) else None for i, (_, right) in enumerate(LINES)}


def test_dense_rows(spark, examples):
    found = {r.example_id: r.features for r in libsvm.densify_vectors(spark, examples, DAY).collect()}
    assert found == {0: [1.0, 0, 2.5, 0, 0, 0], 1: [0, 0.1, 0, 0, 0, 0], 2: [0] * 6, 3: [0, 0, 0, 3.0, 0, 0]}
    assert libsvm.densify_vectors(spark, examples, dt.date(2020, 1, 1)).collect() == []


def test_widths_of_train_rows_alone(spark, examples):
    found = {r.example_id: (r.label, r.width) for r in libsvm.vector_width_audit(spark, examples, DAY).collect()}
    assert found == {0: (1.0, 4), 1: (1.0, 4), 2: (-1.0, 4), 3: (0.0, 4)}
