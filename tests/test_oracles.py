"""Jobs compared with reference SQL run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from ctrforge.plans import evaluation, logs
from ctrforge.sql import load

CASES = [
    ("scan_daily_logs", logs.scan_daily_logs, "scan_daily_logs"),
    ("rolling_window_split", logs.rolling_window_split, "rolling_window_split"),
    ("daily_ctr_wilson", logs.daily_ctr_wilson, "daily_ctr_wilson"),
    ("impression_row_keys", logs.impression_row_keys, "impression_row_keys"),
    ("roc_auc", evaluation.roc_auc, "prediction_roc_auc"),
    ("rank_sum_auc", evaluation.rank_sum_auc, "prediction_rank_sum_auc"),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables, name, job, sql):
    con = duckdb.connect()
    for t in ("impression_log", "log_days", "prediction_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t)}.parquet')")
    expected = _rows(con.execute(load(sql)).fetchall())
    got = _rows(tuple(r) for r in job(spark, tables).collect())
    assert got == expected
