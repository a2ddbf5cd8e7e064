"""Number rows in order without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ctrforge.session import scratch_dir


def dense_ids(
    df: DataFrame, value: str, ties: list[Column], id_col: str = "id", by: list[str] | None = None,
    descending: bool = True,
) -> DataFrame:
    """Number rows 1..n per group of ``by``, by ``value`` and then ``ties``.

    Rows are range-partitioned on the whole sort key, so rows that share a value
    still spread over tasks.  The ranges are written once, numbered inside
    themselves and shifted by the sizes of the ranges before them.
    """
    spark, keys = df.sparkSession, list(by or [])
    order = [F.col(value).desc() if descending else F.col(value).asc(), *ties]
    path = scratch_dir(spark, "ranges")
    ranges = df.repartitionByRange(*[F.col(k).asc() for k in keys], *order)
    ranges.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    place = F.row_number().over(W.partitionBy(*keys, "_range").orderBy(*order))
    earlier = W.partitionBy(F.lit(0), *keys).orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    shifts = sizes.select(*keys, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_shift"))
    return (
        rows.withColumn("_place", place)
        .join(shifts, [*keys, "_range"])
        .withColumn(id_col, (F.col("_shift") + F.col("_place")).cast("bigint"))
        .drop("_range", "_place", "_shift")
    )
