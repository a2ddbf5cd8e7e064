"""Token sequences in shuffled training order, in shards of fixed-size records.

Sequences are numbered, and a keyed Feistel permutation with cycle-walking
gives each number its place in the whole training order.  A place needs no
sort of the data and no memory of other places.  Each shard is one file of
equally long records in order, so a reader can start at any place by a seek.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrforge.llm.bpe import word_encoder
from ctrforge.llm.scratch import Scratch

#: Tokens in a sequence, sequences in a shard file, and the id after each document and in padding.
SEQUENCE_TOKENS, SHARD_SEQUENCES, END_ID = 2048, 4096, 49407
ROUNDS = 6


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The place of each number below ``total``; different numbers get different places.

    Rounds work on two halves of as few bits as ``total`` needs.  A result that
    is not below ``total`` is permuted again until it is.
    """
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    found = numbers.astype("u8")
    out = np.arange(len(found))
    while len(out):
        left, right = found[out] >> half, found[out] & low
        for turn in range(ROUNDS):
            mixed = right + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) & (1 << 64) - 1)
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) & low)
        found[out] = left << half | right
        out = out[found[out] >= total]
    return found.astype("i8")


def token_sequences(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """Cut the joined tokens of ``docs`` (doc_id, text) into sequences.

    Every document ends with ``END_ID``.  Documents follow each other within a
    task, so only a task's last sequence can be shorter.  Returns doc_ids (of
    the documents in the sequence, in order) and ids (unsigned 16-bit).
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), array("H", [END_ID]).tobytes()
        owners: list[tuple[int | None, int]] = []  # documents begun but not written out, with the bytes they still have
        held = b""

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal held, owners
            rows, at, size = [], 0, 2 * length
            while len(held) - at >= size or last and at < len(held):
                names, room = [], min(size, len(held) - at)
                rows.append((names, held[at : at + room]))
                at += room
                while room:
                    doc, left = owners[0]
                    names.append(doc)
                    owners = owners[1:] if left <= room else [(doc, left - room), *owners[1:]]
                    room -= min(left, room)
            held = held[at:]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.list_(pa.int64())), pa.array([r[1] for r in rows], pa.binary())], names=["doc_ids", "ids"]
            )

        for part in parts:
            for at in range(0, part.num_rows, 500):
                rows = part.slice(at, 500)
                encoded = [ids + end for ids in encoder.encode(rows.column(1).to_pylist())]
                owners += zip(rows.column(0).to_pylist(), map(len, encoded))
                held += b"".join(encoded)
                yield cut(False)
        yield cut(True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_ids array<long>, ids binary")


def write_training_order(
    docs: DataFrame, tokenizer: str, path: str, key: int = 1, length: int = SEQUENCE_TOKENS, shard: int = SHARD_SEQUENCES
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text), shuffle the sequences and write them to ``path``.

    ``path/shard=K`` holds one file with the records of slots K * ``shard`` and
    following: ``length`` little-endian unsigned 16-bit ids, padded with
    ``END_ID``, and a line feed.  Returns one row for each sequence: slot,
    shard, record (its place in the file), n_tokens, doc_ids and ids_crc32 (of
    the ids without padding).  A null text counts as empty, repeated rows are
    all written, and an empty table gives no shard.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "training-order")
    staged = scratch.path("sequences")
    token_sequences(docs, tokenizer, length).write.option("compression", "zstd").parquet(staged)
    rows = spark.read.schema("doc_ids array<long>, ids binary").parquet(staged)
    rows = rows.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = rows.groupBy("file").agg(F.count("*").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    total = rows.count()

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), total, key))

    # one row for each file, so at most one for each task that wrote
    placed = rows.join(F.broadcast(files), "file").withColumn("slot", slot(F.col("first") + F.col("row")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / shard).cast("int"))
    padding = F.lit(array("H", [END_ID] * length).tobytes())
    record = F.substring(F.concat("ids", padding), 1, 2 * length).cast("string")
    ordered = placed.select("shard", "slot", record.alias("value")).repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.select("shard", "value").write.partitionBy("shard").option("lineSep", "\n").text(path)
    return placed.select(
        "slot", "shard", (F.col("slot") % shard).alias("record"), (F.octet_length("ids") / 2).cast("long").alias("n_tokens"),
        "doc_ids", F.crc32("ids").alias("ids_crc32"),
    )


def read_training_order(spark: SparkSession, path: str, start: int = 0, length: int = SEQUENCE_TOKENS, shard: int = SHARD_SEQUENCES) -> DataFrame:
    """(slot, ids) from ``start`` on; files before that slot are not read."""
    files = spark.read.format("binaryFile").load(path).where(F.col("shard") >= start // shard).select("shard", "content")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for number, content in zip(part.column(0).to_pylist(), part.column(1)):
                records = np.frombuffer(content.as_buffer(), "u1").reshape(-1, 2 * length + 1)[:, :-1]
                first = max(0, start - number * shard)
                slots = number * shard + np.arange(first, len(records))
                yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array([r.tobytes() for r in records[first:]], pa.binary())], names=["slot", "ids"])

    return files.mapInArrow(run, "slot long, ids binary")
