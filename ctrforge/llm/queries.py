"""Jobs over a folder of tables: each applies one operator to all ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.llm import language
from ctrforge.llm.alignment import with_link_counts
from ctrforge.llm.codec import encoded_texts
from ctrforge.llm.exact_copies import exact_copy_groups
from ctrforge.llm.near_duplicates import near_duplicate_groups
from ctrforge.llm.packing import packed_sequences
from ctrforge.llm.prefix_counts import with_prefix_counts
from ctrforge.llm.quality_rules import fails, quality_ledger
from ctrforge.llm.repeated_lines import without_repeated_lines
from ctrforge.llm.scratch import Scratch
from ctrforge.llm.sharding import assign_shards
from ctrforge.llm.surrogates import shared_surrogates, with_surrogates
from ctrforge.llm.training_order import write_training_order
from ctrforge.session import read_table

TOKEN_LIMIT = 2048
#: Key of the surrogates where the caller names none.
DEFAULT_KEY = "surrogates"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables, "documents"), shingle=4, max_bits=4)


def training_order_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write the documents' tokens in shuffled training order; one row for each sequence."""
    path = Scratch(spark, "training-shards").path("shards")
    return write_training_order(read_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"), path)


def document_token_counts(spark: SparkSession, tables: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and exact tokens of every document, and whether it is over a limit."""
    counted = with_prefix_counts(read_table(spark, tables, "documents").select("doc_id", "text"), _tokenizer("word_bpe_49k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in the training windows."""
    pieces = packed_sequences(read_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, tables: str, policy: str = "v1") -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_ledger(read_table(spark, tables, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails("base").alias("base_failed"), (~fails("base") & ~fails(policy)).alias("kept"), "failures",
    )


def document_shards(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """Shard and place of every document, with shards of near-equal bytes."""
    return assign_shards(read_table(spark, tables, "documents").select("doc_id", "text"), shards).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copy_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The document to keep for each text, for every document."""
    found = exact_copy_groups(read_table(spark, tables, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return found.select("doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256"))


def document_encodings(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    found = encoded_texts(read_table(spark, tables, "documents").select("doc_id", "text"), _tokenizer("byte_bpe_50k.json"))
    return found.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def documents_with_surrogates(spark: SparkSession, tables: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Every document with its personal data replaced; fails if two values got the same surrogate."""
    found = with_surrogates(read_table(spark, tables, "documents").select("doc_id", "text"), key)
    found = Scratch(spark, "surrogates").table(found, "documents")
    if shared := shared_surrogates(found).take(1):
        raise ValueError(f"a surrogate of kind {shared[0]['kind']} stands for {shared[0]['values']} values")
    return found


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the training."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of every document, how many of them many others share, and a digest of what stays."""
    kept = without_repeated_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of every document align under two vocabularies, and how usual their links are."""
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = with_link_counts(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"), groups)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
