"""Packing of documents into training windows with their lexical neighbours.

A window begins with a seed document and is filled with the unused documents
that score best for it under BM25, all tokens of the seed being the query.

The inverted index is sharded by content.  Centres learned from a bounded sample
tell which documents resemble each other: documents are ordered by their nearest
centre, then by their second nearest, and so on, and each run of ``shard_docs``
documents in this order has an index of its own.  So one exchange brings a seed
and its neighbours together, and the work grows with the number of documents.
A topic that outgrows a shard fills several.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.llm.bpe import vocabulary, word_encoder
from ctrforge.llm.scratch import Scratch

WINDOW_TOKENS, END_ID = 4096, 2
#: Documents of one index.  A seed is compared with all of them; with as many as the corpus has, with every document.
SHARD_DOCS = 8192
#: A shard of long documents ends earlier, beyond this size of their tokens.
SHARD_BYTES = 1 << 26
#: How full a task's shard is on average, so that most tasks need only one.
FULL = 0.8
#: Documents that the centres are learned from, at most about; centres; and numbers in a document's vector.
SAMPLE_DOCS, CENTRES, WIDTH = 8192, 256, 256
#: Nearest centres in a document's place in the order.
NEAREST = 4
K1, B = 1.2, 0.75

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(row, doc_id, ids, terms) of every row; ids are unsigned 16-bit and end with ``END_ID``.

    One more row for each task has no ``row`` but counts: how many of its
    documents hold each of ``tokens``, then the documents and all their ids.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, row = word_encoder(tokenizer), array("H", [END_ID]).tobytes(), TaskContext.get().partitionId() << 28
        size = vocabulary(tokenizer).size
        counts = np.zeros(size + 2, "i8")
        none, names = pa.nulls, ["row", "doc_id", "ids", "terms", "tokens", "counts"]
        for part in parts:
            for at in range(0, part.num_rows, 500):
                rows = part.slice(at, 500)
                ids = [i + end for i in encoder.encode(rows.column(1).to_pylist())]
                held = []
                for own in ids:
                    distinct, times = np.unique(np.frombuffer(own, "u2"), return_counts=True)
                    counts[distinct] += 1
                    held.append(np.concatenate([distinct, np.minimum(times, 65535).astype("u2")]).tobytes())
                counts[size:] += len(ids), sum(map(len, ids)) // 2
                numbers, n = pa.array(range(row, row + len(ids)), pa.int64()), len(ids)
                row += n
                columns = [numbers, rows.column(0), pa.array(ids, pa.binary()), pa.array(held, pa.binary()), none(n, pa.list_(pa.int64())), none(n, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=names)
        held = np.flatnonzero(counts)
        told = [pa.array([x], pa.list_(pa.int64())) for x in (held, counts[held])]
        yield pa.RecordBatch.from_arrays([none(1, pa.int64()), none(1, pa.int64()), none(1, pa.binary()), none(1, pa.binary()), *told], names=names)

    schema = "row long, doc_id long, ids binary, terms binary, tokens array<long>, counts array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


class Statistics(NamedTuple):
    """The BM25 weight of each token, the mean number of tokens of a document, and the number of documents."""

    weight: np.ndarray
    mean: float
    docs: int


def token_statistics(tokens: DataFrame, size: int) -> Statistics:
    counts = np.zeros(size + 2, dtype="f8")
    told = tokens.where("row is null").select(F.explode(F.arrays_zip("tokens", "counts")).alias("of"))
    for row in told.groupBy("of.tokens").agg(F.sum("of.counts").alias("n")).collect():
        counts[row.tokens] = row.n  # one row for each token of the vocabulary at most
    docs = counts[size]
    return Statistics(np.log1p((docs - counts[:size] + 0.5) / (counts[:size] + 0.5)), max(counts[size + 1] / max(docs, 1), 1), int(docs))


def held_tokens(terms: bytes) -> np.ndarray:
    """The distinct tokens of a document and, in a second row, how often it has each (65,535 times at most)."""
    return np.frombuffer(terms, "u2").reshape(2, -1)


def vectors(documents: list[bytes], weight: np.ndarray) -> np.ndarray:
    """A short vector for each document, given its terms: the tokens' weights, each added to or taken from one of its numbers."""
    draw = np.random.default_rng(7)
    place, sign = draw.integers(WIDTH, size=len(weight)), draw.choice([-1.0, 1.0], size=len(weight)) * weight
    found = np.zeros((len(documents), WIDTH))
    for row, terms in zip(found, documents):
        held, times = held_tokens(terms)
        row += np.bincount(place[held], sign[held] * times / (times + K1), minlength=WIDTH)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


class Order:
    """Where documents stand so that similar ones are close."""

    def __init__(self, seen: np.ndarray):
        some = min(CENTRES, -(-len(seen) // 32))
        self.centres = seen[np.random.default_rng(7).permutation(len(seen))[:some]]
        for _ in range(8 if some else 0):
            nearest = (seen @ self.centres.T).argmax(axis=1)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, nearest, seen)
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            self.centres = np.where(size > 0, sums / np.maximum(size, 1e-9), self.centres)
        for at in range(1, some):  # alike centres get close numbers
            rest = self.centres[at:] @ self.centres[at - 1]
            self.centres[[at, at + rest.argmax()]] = self.centres[[at + rest.argmax(), at]]
        self.sample = np.sort(self.keys(seen))

    def keys(self, seen: np.ndarray) -> np.ndarray:
        """The numbers of each vector's nearest centres, the nearest in front, as one number."""
        close = seen @ self.centres.T
        close = np.pad(close, ((0, 0), (0, max(0, NEAREST - close.shape[1]))), constant_values=-2)
        top = np.argsort(-close, axis=1, kind="stable")[:, :NEAREST]
        return top @ (CENTRES ** np.arange(NEAREST)[::-1])

    def tasks(self, keys: np.ndarray, rows: np.ndarray, tasks: int) -> np.ndarray:
        """The task of each key, in the same order, with near-equal numbers of documents.  A common key has several."""
        first, last = np.searchsorted(self.sample, keys), np.searchsorted(self.sample, keys, side="right")
        ends = np.concatenate([[-1], self.sample, [CENTRES**NEAREST]])
        inside = (keys - ends[first]) / np.maximum(ends[first + 1] - ends[first], 1)
        spread = (rows * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)) * 2.0**-53
        place = np.where(last > first, first + (last - first) * spread, first + inside - 0.5)
        return np.clip(place / max(len(self.sample), 1) * tasks, 0, tasks - 1).astype("i4")


class Index:
    """BM25 scores of some documents for any query."""

    def __init__(self, held: list[np.ndarray], size: np.ndarray, statistics: Statistics):
        weight, n = statistics.weight, len(held)
        tokens, times = np.concatenate(held, axis=1)
        times = times.astype("f4")
        docs = np.repeat(np.arange(n), [h.shape[1] for h in held])
        scores = (weight[tokens] * times * (K1 + 1) / (times + K1 * (1 - B + B * size[docs] / statistics.mean))).astype("f4")
        often = np.bincount(tokens, minlength=len(weight))
        common = np.flatnonzero(often > n // 8)  # these have a score for every document
        self.place = np.full(len(weight), -1)
        self.place[common] = np.arange(len(common))
        self.common = np.zeros((len(common), n), dtype="f4")
        at = self.place[tokens]
        self.common[at[at >= 0], docs[at >= 0]] = scores[at >= 0]
        tokens, docs, scores = tokens[at < 0], docs[at < 0], scores[at < 0]
        order = np.argsort(tokens, kind="stable")
        self.docs, self.scores, self.n = docs[order], scores[order], n
        self.begin = np.searchsorted(tokens[order], np.arange(len(weight) + 1))

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """The score of each document for a query of distinct tokens."""
        at = self.place[tokens]
        asked = np.zeros(len(self.common), dtype="f4")
        asked[at[at >= 0]] = 1
        tokens = tokens[at < 0].astype("i8")
        begin, size = self.begin[tokens], self.begin[tokens + 1] - self.begin[tokens]
        entry = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        return asked @ self.common + np.bincount(self.docs[entry], self.scores[entry], minlength=self.n)


def filled_windows(size: np.ndarray, terms: list[bytes], window: int, statistics: Statistics) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces of one shard: document, start, length, seed document and offset in its window.

    ``size`` has the numbers of tokens of its documents.
    Of each document only what its own full windows leave is placed.  The last
    window can have room left.
    """
    left, held = size % window, [held_tokens(t) for t in terms]
    while len(free := np.flatnonzero(left)):
        index, unused = Index([held[d] for d in free], size[free], statistics), len(free)
        for seed in free.tolist():
            if unused < len(free) // 2:
                break  # an index of the others is faster
            if not left[seed]:
                continue
            offset = int(left[seed])
            yield seed, int(size[seed]) - offset, offset, seed, 0
            left[seed], unused = 0, unused - 1
            if offset == window or not unused:
                continue
            scores = np.where(left[free] > 0, index.find(held[seed][0]), -np.inf)
            best = np.argpartition(-scores, min(32, len(free) - 1))[:32]
            best = best[np.lexsort((best, -scores[best]))]
            if left[free[best]].sum() < window - offset:
                best = np.argsort(-scores, kind="stable")
            for doc in free[best].tolist():
                length = min(int(left[doc]), window - offset)
                if length:
                    yield doc, int(size[doc] - left[doc]), length, seed, offset
                    left[doc] -= length
                    offset += length
                    unused -= not left[doc]
                if offset == window:
                    break


def packed_sequences(docs: DataFrame, tokenizer: str, window: int = WINDOW_TOKENS, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """Pack the tokens of every row of ``docs`` (doc_id, text) into windows.

    Returns the pieces: doc_id, start (tokens of the document before the
    piece), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset in the sequence.  Every token is in one piece.  A
    null or empty text has only its ``END_ID``.  Repeated rows are packed one by
    one; other columns are ignored.  Only the last sequence of a shard can have
    room left.

    A seed's neighbours come from its shard of ``shard_docs`` documents.  A
    larger one finds more of them for more work; one that holds the whole corpus
    finds all.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    staged = scratch.path("tokens")
    found = encoded(docs, tokenizer)
    found.write.option("compression", "zstd").parquet(staged)
    staged = docs.sparkSession.read.schema(found.schema).parquet(staged)
    statistics = token_statistics(staged, vocabulary(tokenizer).size)
    tokens = staged.where("row is not null").select("row", "doc_id", "ids", "terms")
    share = min(1.0, SAMPLE_DOCS / max(statistics.docs, 1))
    chosen = F.xxhash64("row").bitwiseAND((1 << 40) - 1) < int(share * (1 << 40))
    weight = docs.sparkSession.sparkContext.broadcast(statistics.weight)

    def seen(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = pa.array([*vectors(part.column(1).to_pylist(), weight.value)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column(0), rows], names=["row", "vector"])

    sample = tokens.where(chosen).select("row", "terms").mapInArrow(seen, "row long, vector array<double>").orderBy("row").collect()
    order = Order(np.array([r.vector for r in sample]).reshape(-1, WIDTH))
    tasks = -int(-statistics.docs // (FULL * shard_docs)) or 1
    shared = docs.sparkSession.sparkContext.broadcast((order, statistics))  # as large as the vocabulary and the sample allow

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keys = shared.value[0].keys(vectors(part.column(3).to_pylist(), shared.value[1].weight))
            task = shared.value[0].tasks(keys, part.column(0).to_numpy().astype("u8"), tasks)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(keys, pa.int64()), pa.array(task, pa.int32())], names=["row", "doc_id", "ids", "terms", "key", "task"])

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3

        def told(shard: list[tuple[int, int | None, bytes, bytes]]) -> Iterator[pa.RecordBatch]:
            """The pieces of a shard.  A document's own full windows count from 0, the one that it seeds comes last."""
            documents = [s[2] for s in shard]
            size = np.array([len(d) // 2 for d in documents], "i8")
            own = ((d, i * window, window, (shard[d][0] << 17) + i, 0) for d, ids in enumerate(documents) for i in range(len(ids) // 2 // window))
            mixed = ((d, start, length, (shard[seed][0] << 17) + (1 << 17) - 1, at) for d, start, length, seed, at in filled_windows(size, [s[3] for s in shard], window, shared.value[1]))
            for pieces in (own, mixed):
                while some := [*islice(pieces, 1000)]:
                    rows = [(shard[d][1], start, length, np.frombuffer(documents[d], "u2")[start : start + length].astype("<u4").tobytes(),
                             len(documents[d]) // 2, sequence, at) for d, start, length, sequence, at in some]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        shard: list[tuple[int, int | None, bytes, bytes]] = []
        held = 0
        for part in parts:
            for row in zip(*(part.column(i).to_pylist() for i in range(4))):
                shard.append(row)
                held += len(row[2])
                if len(shard) == shard_docs or held > SHARD_BYTES:
                    yield from told(shard)
                    shard, held = [], 0
        yield from told(shard)

    placed = tokens.mapInArrow(place, "row long, doc_id long, ids binary, terms binary, key long, task int")
    placed = placed.repartitionById(tasks, "task").sortWithinPartitions("key", "row").select("row", "doc_id", "ids", "terms")
    return placed.mapInArrow(pack, PIECE)
