"""Text log lines in day directories ``yyyy/MM/dd``, committed by a ``_SUCCESS`` file."""

from __future__ import annotations

import datetime as dt_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DIGITS = "[0-9]"


def committed_directories(spark: SparkSession, directory: str) -> dict[dt_.date, str]:
    """Days below ``directory`` that have a marker, with the time it was written."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{directory.rstrip('/')}/{_DIGITS * 4}/{_DIGITS * 2}/{_DIGITS * 2}/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for marker in fs.globStatus(pattern) or []:
        year, month, day = marker.getPath().getParent().toString().split("/")[-3:]
        found[dt_.date(int(year), int(month), int(day))] = str(marker.getModificationTime())
    return found


def day_lines(spark: SparkSession, directory: str, days: list[dt_.date]) -> DataFrame:
    """``line, dt`` of every line in the directories of ``days``; ``dt`` is the date in the path."""
    text = spark.read.text([f"{directory.rstrip('/')}/{d:%Y/%m/%d}" for d in days])
    path = F.regexp_extract(F.col("_metadata.file_path"), r"(\d{4}/\d{2}/\d{2})/[^/]+$", 1)
    return text.select(F.col("value").alias("line"), F.to_date(path, "yyyy/MM/dd").alias("dt"))
