"""Score bands of saved predictions, on made-up prediction lines."""

import datetime as dt

import pytest

from ctrforge.plans import evaluation


def test_bands_hold_their_lower_edge_and_the_last_one_holds_one(spark, tmp_path):
    scores = [(0, "0.0"), (1, "0.05"), (0, "0.15"), (1, "0.15"), (0, "0.95"), (1, "1.0"), (1, "1.5"), (0, "NaN")]
    rows = [(i, dt.date(2024, 4, 8), "run", f"[{label}.0,[0.5,{score}]]") for i, (label, score) in enumerate(scores)]
    rows.append((99, dt.date(2024, 4, 8), "run", ""))
    spark.createDataFrame(rows, "pred_id long, run_date date, run_key string, line string").write.parquet(
        f"{tmp_path}/prediction_lines.parquet")
    found = {r["band"]: (r["rows"], r["clicks"], r["mean_score"], r["click_rate"])
             for r in evaluation.score_calibration(spark, str(tmp_path)).collect()}
    assert found == {0: (1, 0, 0.0, 0.0), 1: (1, 1, 0.05, 1.0), 3: (2, 1, 0.15, 0.5), 19: (2, 1, pytest.approx(0.975), 0.5)}
