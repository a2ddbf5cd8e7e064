"""A training corpus from raw documents, in five stages.

Each stage is a function of (spark, docs, tables_dir).  Its result is written
and read again before the next stage, so every stage works on all documents
that the stages before it kept.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.llm.exact_copies import exact_copy_groups
from ctrforge.llm.near_duplicates import near_duplicate_groups
from ctrforge.llm.packing import packed_sequences
from ctrforge.llm.quality_rules import fails, quality_ledger
from ctrforge.llm.queries import DEFAULT_KEY
from ctrforge.llm.scratch import Scratch
from ctrforge.llm.surrogates import with_surrogates
from ctrforge.session import read_table


def apart(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns in ``own``, where no operator's result can replace them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("own"))


def whole(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that :func:`apart` made."""
    return found.select(*[F.col("text") if c == "text" else F.col("own").getField(c).alias(c) for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality policy rejects."""
    return whole(quality_ledger(apart(docs)).where(~fails("base") & ~fails("v1")), docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return whole(exact_copy_groups(apart(docs)).where("kept"), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group.

    Rows are told apart by a number of their own, as doc_id can be null or repeated.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))
    numbered = Scratch(spark, "near-copies").table(numbered, "numbered")  # the numbers are fixed once written
    groups = near_duplicate_groups(numbered.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    first = numbered.select("row", order.alias("order")).join(groups, "row").groupBy("component_id").agg(F.min("order").alias("first"))
    return numbered.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return whole(with_surrogates(apart(docs), DEFAULT_KEY), docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training windows."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, scratch = read_table(spark, tables_dir, "documents"), Scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = scratch.table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
