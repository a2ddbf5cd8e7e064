"""Training that is killed continues from its last checkpoint in a new application."""

import datetime as dt
import subprocess
import sys
import textwrap

CODE = """
    import os, sys
    from pyspark.sql import SparkSession
    from ctrforge.operators import boosting as B
    from ctrforge.plans import datasets as D, training
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
    ds = D.mixed_dataset(spark, sys.argv[2], "2024-03-03", train_days=2, threshold=1)
    params = B.BoosterParams(num_rounds=5, checkpoint_interval=2)
    taken, grown = B.binned_trees, []

    def counted(trees, cuts):
        tree = trees[0][0][1].tree
        if tree == int(sys.argv[3]):
            os._exit(9)
        grown.append(tree)
        return taken(trees, cuts)

    B.binned_trees = counted
    ens = training.fit_resumably(spark, ds, params)
    print("grown", grown)
    print("scores", sorted((r["log_id"], r["p1"]) for r in training.scored_test(ens, ds).collect()))
"""


def test_killed_training_resumes_with_the_same_model(spark, tmp_path):
    # Made-up log lines of three days.
    start = dt.date(2024, 3, 1)
    rows = [(i, start + dt.timedelta(i % 3), "part", f"{int(i % 7 < 2)}\t2024-03-01_10:00:00\tos&{i % 5}:1\tnets&{i % 4}:1")
            for i in range(300)]
    tables = tmp_path / "tables"
    spark.createDataFrame(rows, "log_id bigint, dt date, source_file string, line string").write.parquet(f"{tables}/impression_log.parquet")
    days = [(start + dt.timedelta(i), dt.datetime(2024, 4, 1), 1) for i in range(3)]
    spark.createDataFrame(days, "dt date, marker_written_at timestamp_ntz, file_count int").write.parquet(f"{tables}/log_days.parquet")

    def run(shared, killed_at):
        return subprocess.run([sys.executable, "-c", textwrap.dedent(CODE), str(tmp_path / shared), str(tables), str(killed_at)],
                              capture_output=True, text=True)

    assert run("killed", 3).returncode != 0
    resumed, whole = run("killed", -1).stdout.splitlines(), run("whole", -1).stdout.splitlines()
    assert "grown [2, 3, 4]" in resumed and "grown [0, 1, 2, 3, 4]" in whole
    scores = [next(x for x in out if x.startswith("scores")) for out in (resumed, whole)]
    assert scores[0] == scores[1]
