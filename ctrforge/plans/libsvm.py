"""Jobs over stored LibSVM example lines: reading, width audits and densifying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.operators import encoding as E
from ctrforge.operators import vocabulary as V
from ctrforge.session import read_table
from ctrforge.sources import libsvm as LS
from ctrforge.sources import logs as L
from ctrforge.sources import sinks as S

DEFAULT_RUN_DATE = "2024-04-14"


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "libsvm_lines")


def inferred_width(parsed: DataFrame) -> int:
    """Largest id over readable rows (0 when there are none)."""
    row = parsed.where(F.col("reject").isNull()).agg(F.max(LS.max_id(F.col("ids"))).alias("w")).collect()[0]
    return int(row["w"] or 0)


def read_libsvm(
    spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, split: str = "train", num_features: int | None = None
) -> DataFrame:
    """Readable lines of one dataset date and split as sparse rows of one fixed width.

    The default width is the largest id over readable rows of the date, both
    splits, so train and test vectors always agree.  Rejected lines are
    quarantined with their reason.
    """
    day = L.as_date(run_date)
    parsed = LS.parse_lines(_lines(spark, tables).where(F.col("run_date") == F.lit(day)))
    width = num_features if num_features is not None else inferred_width(parsed)
    rows = LS.to_sparse(parsed.where(F.col("split") == split), width)
    S.write_table(
        rows.where(F.col("reject").isNotNull()).select("example_id", "run_date", "split", "line", "reject"),
        S.job_dir(spark, "read_libsvm", tables, f"{day.isoformat()}_{split}", "quarantine"),
    )
    return rows.where(F.col("reject").isNull()).select("example_id", "label", "indices", "values", "size")


def dataset_width_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Readable and rejected lines, largest id and distinct ids per dataset date and split."""
    parsed = LS.parse_lines(_lines(spark, tables))
    readable = F.col("reject").isNull()
    per_row = parsed.select(
        "run_date", "split", readable.alias("ok"), F.when(readable, F.col("ids")).alias("ids")
    )
    counts = per_row.groupBy("run_date", "split").agg(
        F.sum(F.col("ok").cast("bigint")).alias("readable_rows"),
        F.sum((~F.col("ok")).cast("bigint")).alias("rejected_rows"),
        F.max(F.when(F.col("ok"), LS.max_id(F.col("ids")))).cast("int").alias("max_id"),
    )
    distinct = (
        per_row.where("ok")
        .select("run_date", "split", F.explode("ids").alias("id"))
        .groupBy("run_date", "split")
        .agg(F.countDistinct("id").cast("int").alias("distinct_ids"))
    )
    return (
        counts.join(distinct, ["run_date", "split"], "left")
        .fillna(0, ["distinct_ids"])
        .select("run_date", "split", "readable_rows", "rejected_rows", "max_id", "distinct_ids")
    )


def vector_width_audit(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Label and inferred vector width of each readable train example of a date.

    The width is inferred from that date's train rows alone, which is how a
    mismatch with the test width arises.  Also written as ``label TAB width`` text.
    """
    day = L.as_date(run_date)
    parsed = LS.parse_lines(
        _lines(spark, tables).where((F.col("run_date") == F.lit(day)) & (F.col("split") == "train"))
    )
    width = inferred_width(parsed)
    rows = parsed.where(F.col("reject").isNull()).select(
        "example_id", "label", F.lit(width).cast("int").alias("width")
    )
    S.write_text(
        rows.select(F.concat_ws("\t", F.col("label").cast("string"), F.col("width").cast("string")).alias("value")),
        S.job_dir(spark, "vector_width_audit", tables, day.isoformat()),
    )
    return rows


def densify_vectors(spark: SparkSession, tables: str, run_date=DEFAULT_RUN_DATE, split: str = "train") -> DataFrame:
    """Sparse train examples of a date as dense arrays, zeros for absent entries."""
    rows = read_libsvm(spark, tables, run_date, split)
    width = rows.select("size").limit(1).collect()
    size = int(width[0]["size"]) if width else 0
    return rows.select("example_id", "label", LS.dense_array(F.col("indices"), F.col("values"), size).alias("features"))


def decode_saved_dataset(spark: SparkSession, vocabulary: str, examples: str) -> DataFrame:
    """Saved LibSVM text with the names of its features.

    ``vocabulary`` is a text folder of ``feature TAB id TAB support`` lines;
    ``examples`` holds text folders ``split=train`` and ``split=test``.  An
    unreadable line, or an id that the vocabulary lacks, fails the job.
    """
    names = V.read_vocabulary_lines(spark.read.option("lineSep", "\n").text(vocabulary), "double")
    lines = spark.read.schema("line string, split string").option("lineSep", "\n").text(examples)
    parsed = LS.parse_lines(lines)
    readable = F.when(F.col("reject").isNull(), F.col("label").cast("int")).otherwise(
        F.raise_error(F.concat("reject", F.lit(": "), "line")).cast("int"))
    return E.decode(parsed.select("split", readable.alias("label"), "ids", "vals"), names)
