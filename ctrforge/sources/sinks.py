"""Writers shared by the jobs: Parquet tables and text folders.

A job whose result is read lazily writes to an attempt folder of its own, so a
later or concurrent run never takes files away from it.  An attempt counts as
finished when its last table is.  A job then publishes it under one or more
names, where it replaces what was published before.
"""

from __future__ import annotations

import hashlib
import uuid
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.session import output_dir

_PUBLISHING = Lock()  # two appends to one table at a time would take away each other's files


def qualified(spark: SparkSession, folder: str) -> str:
    """The path with its file system, the same however the folder is named."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder.rstrip("/"))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def input_key(spark: SparkSession, tables_dir: str) -> str:
    """Short stable key of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(qualified(spark, tables_dir).encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, tables_dir: str, *parts: str) -> str:
    """Output folder of one job over one input folder."""
    return output_dir(spark, job, input_key(spark, tables_dir), *parts)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by or []).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def write_text(lines: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a text folder; ``lines`` has one string column plus partition columns."""
    lines.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by or []).text(path)


def new_attempt(root: str) -> str:
    """A folder of its own below ``root`` for one run's output."""
    return f"{root}/attempt-{uuid.uuid4().hex}"


def finished(spark: SparkSession, root: str, last: str) -> list[str]:
    """Folders below ``root``, by name, whose table ``last`` was written to its end."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/*/{last}/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(str(f.getPath().toString()) for f in fs.globStatus(pattern) or [])
    return [name.removesuffix(f"/{last}/_SUCCESS") for name in names]


def publish(names: DataFrame, root: str, path: str) -> None:
    """Make ``path`` the current output below ``root`` for every name in the only column of ``names``."""
    named = names.toDF("name").select("name", F.lit(path).alias("path"), F.current_timestamp().alias("published_at"))
    with _PUBLISHING:
        append_table(named, f"{root}/current")


def current(spark: SparkSession, root: str) -> DataFrame:
    """(name, path) of the current outputs below ``root``, one row for each name."""
    published = read_if_exists(spark, f"{root}/current", "name string, path string, published_at timestamp")
    return published.groupBy("name").agg(F.max_by("path", "published_at").alias("path"))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
