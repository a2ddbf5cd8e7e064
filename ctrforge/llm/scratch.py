"""Intermediate tables in the shared folder, where a lost executor does not take them along."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ctrforge.session import scratch_dir


class Scratch:
    """Tables that one run of an operator writes, reads again and may drop."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root = spark, scratch_dir(spark, job)
        self.written: dict[str, str] = {}

    def path(self, name: str) -> str:
        """A new path below this run's own folder."""
        self.written[name] = f"{self.root}/{len(self.written)}-{name}"
        return self.written[name]

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and read it back; this cuts its lineage."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables of this run that nothing reads any more."""
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.written[name])
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
