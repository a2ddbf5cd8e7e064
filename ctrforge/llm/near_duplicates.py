"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits.  If two of them differ in at most ``max_bits`` bits,
then they differ in at most half of these in their upper half, or in fewer than
the rest in their lower half.  Every distinct fingerprint is therefore filed
under all values near each of its halves.  Two fingerprints within reach meet
under at least one value, where their full distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.llm.components import connected_components
from ctrforge.llm.scratch import Scratch
from ctrforge.llm.words import word_blocks


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the lower-cased word shingles of a text; 0 if it has no word."""
    from xxhash import xxh64_intdigest

    set_in, total, words = np.zeros(64, dtype="i8"), 0, []

    def count(words: list[bytes], n: int) -> None:
        line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
        starts = [0, *(ends[: n - 1] + 1).tolist()]
        parts = [line[a:b] for a, b in zip(starts, ends[-n:].tolist())]
        hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(42)), dtype="<u8", count=n)
        for at in range(0, n, 65_536):
            block = hashes[at : at + 65_536].view("u1").reshape(-1, 8)
            set_in[:] += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype="i8")

    for words in word_blocks((text or "").encode().lower(), overlap=shingle - 1):
        if len(words) >= shingle:
            count(words, len(words) - shingle + 1)
            total += len(words) - shingle + 1
    if not total and words:
        count(words, 1)
        total = 1
    return int.from_bytes(np.packbits(2 * set_in > total, bitorder="little").tobytes(), "little") if total else 0


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, bits long) of every row of ``docs`` (doc_id, text)."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in part.column(1)), "u8", part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view("i8"))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def near_values(max_bits: int) -> list[int]:
    """Changes to a fingerprint that give the keys it is filed under, with the half in bit 32.

    Two fingerprints both filed under all changes of r bits meet if their
    halves differ in up to 2r bits.
    """
    upper = max_bits // 2
    found = []
    for half, reach in enumerate((upper, max_bits - upper - 1)):
        for n in range((reach + 1) // 2 + 1 if reach >= 0 else 0):
            found += [half << 32 | sum(1 << b for b in bits) for bits in combinations(range(32), n)]
    return found


def _linked(keys: np.ndarray, bits: np.ndarray, ids: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs of ids that connect all fingerprints in reach of each other under the same key.

    Rows are sorted by key.  A run of rows in which each is near the next hangs
    together and needs no further look; any other is searched from each row to
    those not reached yet.
    """
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[new, len(keys)])
    near = np.r_[np.bitwise_count(bits[1:] ^ bits[:-1]) <= max_bits, False]
    near[new[1:] - 1] = False
    chained = np.add.reduceat(near, new, dtype="i8") == sizes - 1
    first = np.repeat(new, sizes)
    whole = np.repeat(chained & (sizes > 1), sizes)
    whole[new] = False
    pairs = [np.stack([ids[first[whole]], ids[whole]], axis=1)]
    for at, size in zip(new[~chained].tolist(), sizes[~chained].tolist()):
        if size == 2:
            continue
        rest, edge = np.arange(at + 1, at + size), [at]
        while len(rest):
            if not edge:
                edge, rest = [rest[0]], rest[1:]
            here = edge.pop()
            close = np.bitwise_count(bits[rest] ^ bits[here]) <= max_bits
            if close.any():
                pairs.append(np.stack([np.full(close.sum(), ids[here]), ids[rest[close]]], axis=1))
                edge += rest[close].tolist()
                rest = rest[~close]
    return np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect near fingerprints, of ``distinct`` (bits, id)."""
    changes = F.explode(F.array(*[F.lit(c) for c in near_values(max_bits)]))
    half = F.when(F.col("change") >= 1 << 32, F.col("bits").bitwiseAND(0xFFFFFFFF)).otherwise(F.shiftrightunsigned("bits", 32))
    filed = distinct.select("bits", "id", changes.alias("change")).select(half.bitwiseXOR(F.col("change")).alias("key"), "bits", "id")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, "i8")] * 3
        for part in _with_end(parts):
            if part is not None:
                rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, part.columns)]
                cut = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0  # the last key may go on
            else:
                rows, cut = held, len(held[0])
            held = [r[cut:] for r in rows]
            if cut:
                found = _linked(rows[0][:cut], rows[1][:cut].view("u8"), rows[2][:cut], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return filed.repartition("key").sortWithinPartitions("key", "bits").mapInArrow(run, "a long, b long")


def _with_end(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from parts
    yield None


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose fingerprints are linked.

    Returns one row for each input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable over links of at most
    ``max_bits`` bits.  A null or blank text has the fingerprint zero, which is
    linked like any other.  Repeated rows are all returned.  Rows without a
    doc_id get the component of their fingerprint but never name one.  Other
    columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    prints = scratch.table(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("id"))
    distinct = scratch.table(distinct, "distinct")
    edges = links(distinct.where("id is not null"), max_bits)
    groups = connected_components(edges, scratch)
    named = distinct.join(groups, F.col("id") == F.col("node"), "left")
    named = named.select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
