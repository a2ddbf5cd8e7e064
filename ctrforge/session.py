"""Session helpers: the shared work folder and the configuration the jobs expect.

Jobs write vocabularies, datasets, quarantine tables and checkpoints below the
folder the cluster names in ``spark.checkpoint.dir``.  The setting is read from
the session; only a local session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and checkpoints.

    It is the folder named in ``spark.checkpoint.dir`` itself, so that a new
    application finds what an earlier one wrote.  A local session without the
    setting gets a temporary folder (a single machine is the whole cluster
    there); a cluster session without it is an error, since executors cannot
    share local disk.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="ctrforge-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder for one job's outputs."""
    return "/".join([shared_root(spark), "ctrforge", *parts])


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path below the shared folder."""
    return output_dir(spark, "scratch", f"{name}-{uuid.uuid4().hex}")


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
