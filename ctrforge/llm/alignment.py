"""Alignment of two tokenizations of the same text, and how often tokens meet.

A byte-level vocabulary (A) and a piece vocabulary (B) read the same text.  Both
libraries tell where tokens lie: these spans are exact where every character is
one byte.  Around longer characters several tokens share a character, and there
the decoded bytes of the tokens tell where each one ends.  Where an A and a B
token end together, the text falls into groups.

No token of either vocabulary crosses the gap before a word, so texts are cut
there and each distinct piece is aligned once in a task.  New pieces are read
in long runs, one call for each.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.llm.bpe import Remembered, TrieCodec, batches, byte_symbols
from ctrforge.llm.scratch import Scratch

#: Links whose counts are looked up together.
BLOCK_LINKS = 1_000_000
#: Pieces that the vocabularies read in one call.
RUN_PIECES = 300
SPACE = "▁"
#: Punctuation that no token joins to the letter before it.
ENDINGS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class Aligner:
    """Aligned tokens of whole texts under two vocabularies."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel part
        self.a = Tokenizer.from_file(byte_level)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        symbols = byte_symbols()
        self.a_bytes = {i: bytes(symbols.get(c, 0) for c in t) for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.b = SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        if any(SPACE in n.lstrip(SPACE) for n in names):
            raise ValueError("a piece crosses the gap before a word")
        if any(x in ENDINGS and n[:at].isalpha() for n in (n.lstrip(SPACE) for n in names) for at, x in enumerate(n) if at):
            raise ValueError("a piece joins a word and punctuation")
        if max(len(self.b_bytes), *self.a_bytes) > 1 << 16:
            raise ValueError("ids of more than 16 bits")
        #: Each id with what can follow it: the next token, the B side, the next group, the next piece.
        self.names = np.array([[f"{i}{mark}" for i in range(1 + max(len(self.b_bytes), *self.a_bytes))] for mark in ",|;\n"], object)
        self.known = Remembered(4_500_000)

    def _ends(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and byte ends of a text's tokens, under A and then under B.  The text begins with a space.

        Nothing comes of a vocabulary that changes the text's bytes.
        """
        plain, data = text.isascii(), text.encode()
        found = self.a.encode(text, add_special_tokens=False)
        spans = self.b.encode(text[1:], return_type="proto").pieces
        for ids, raw, ends in (
            (found.ids, self.a_bytes, [end for _, end in found.offsets] if plain else None),
            ([s.id for s in spans], self.b_bytes, [s.end + 1 for s in spans] if plain else None),
        ):
            parts = [raw[i] for i in ids]
            if b"".join(parts) == data:
                yield np.array(ids), np.array(ends) if ends else np.cumsum([*map(len, parts)])

    def _align_run(self, pieces: list[str]) -> dict[str, tuple[str, bytes, int]]:
        """Align pieces that can follow each other as one text.  Where its bytes change, the run is halved."""
        read = [*self._ends("".join(pieces))]
        if len(read) < 2:
            half = len(pieces) // 2
            return self._align_run(pieces[:half]) | self._align_run(pieces[half:]) if half else {pieces[0]: ("", b"", 0)}
        (a, a_ends), (b, b_ends) = read
        piece_ends = np.cumsum([len(p.encode()) for p in pieces])
        ends = np.union1d(a_ends, b_ends)  # one link lies between two neighbours of these
        i, j = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        links = (a[i] << 16 | b[j]).astype("<u4").tobytes()
        group_ends = ends[(a_ends[i] == ends) & (b_ends[j] == ends)]
        a_group, b_group = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)
        a_mark = np.where(group_ends[a_group] == a_ends, 1, 0)
        b_mark = np.where(group_ends[b_group] == b_ends, 2, 0) + np.isin(b_ends, piece_ends)
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        groups = "".join(np.concatenate([self.names[a_mark, a], self.names[b_mark, b]])[order]).split("\n")
        n_a, n_b = (np.diff(np.searchsorted(x, piece_ends, side="right"), prepend=0) for x in (a_ends, b_ends))
        to = (4 * np.searchsorted(ends, piece_ends, side="right")).tolist()
        own = (links[x:y] for x, y in zip([0, *to], to))
        return dict(zip(pieces, zip(groups, own, (n_a | n_b << 32).tolist())))

    def _align(self, pieces: Iterable[str]) -> dict[str, tuple[str, bytes, int]]:
        """Groups, links and the numbers of tokens (A in the lower 32 bits) of each piece; no groups if its bytes change."""
        known: dict[str, tuple[str, bytes, int]] = {}
        parted, single = {}, set()
        for piece in pieces:
            word = piece.rstrip(ENDINGS)
            if len(word) < len(piece) and word[-1:].isalpha():
                parted[piece] = word, piece[len(word) :]
                if word not in self.known:
                    single.add(word)
            else:
                single.add(piece)
        runs: dict[bool, list[str]] = {True: [], False: []}
        for piece in single:
            if piece[-1].isspace():  # would run into the next piece
                known |= self._align_run([piece])
            else:
                runs[piece.isascii()].append(piece)
        for run in runs.values():
            for at in range(0, len(run), RUN_PIECES):
                known |= self._align_run(run[at : at + RUN_PIECES])
        for ending in {ending for _, ending in parted.values()}:
            known[ending] = self._align_run([" a", ending])[ending]
        for piece, (word, ending) in parted.items():
            (groups, links, n), (more, more_links, more_n) = known.get(word) or self.known[word], known[ending]
            known[piece] = (f"{groups};{more}", links + more_links, n + more_n) if groups and more else ("", b"", 0)
        return known

    def align(self, texts: list[str | None]) -> list[tuple[str, bytes, int]]:
        """Groups, links and numbers of tokens of whole texts; nothing for those that a vocabulary changes."""
        found: list[list] = [[] for _ in texts]
        for batch in batches((" " + t if t else "" for t in texts), TrieCodec.CUT):
            cut = [TrieCodec.cut(part) if part else [] for _, part in batch]
            self.known.learn(set().union(*cut), self._align)
            for (at, _), pieces in zip(batch, cut):
                if pieces:
                    groups, links, counts = zip(*map(self.known.__getitem__, pieces))
                    found[at].append((";".join(groups), b"".join(links), sum(counts), all(groups)))
        whole = [parts if all(p[3] for p in parts) else [] for parts in found]
        return [(";".join(p[0] for p in parts), b"".join(p[1] for p in parts), sum(p[2] for p in parts)) for parts in whole]


@lru_cache(maxsize=2)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner that all tasks of a Python worker share."""
    return Aligner(byte_level, pieces)


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Align the tokens of each text of ``docs`` (doc_id, text) under two vocabularies.

    A space is put before each text.  Returns for every row doc_id, n_a, n_b, n_groups,
    ``groups`` (``a1,a2|b1;a3|b2,b3``: the ids of each group) and ``links``:
    little-endian unsigned 32-bit numbers ``a << 16 | b`` for each A and B token
    that share a byte.  Special tokens in a text are plain text.  Null and empty
    texts, and those whose bytes a vocabulary changes, have no tokens.
    Repeated rows are all returned; other columns are ignored.

    Rows come in blocks of about ``block_links`` links, numbered in ``block``.
    One more row ends each block.  It has no counts, but the block's distinct
    ``pairs`` and how many ``times`` each occurs.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, block, held = aligner(byte_level, pieces), TaskContext.get().partitionId() << 32, []
        names = ["block", "doc_id", "n_a", "n_b", "n_groups", "groups", "links", "pairs", "times"]
        kinds = [pa.int64()] * 5 + [pa.string(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        made = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        def ended() -> pa.RecordBatch:
            pairs, times = np.unique(np.frombuffer(b"".join(held), "<u4").astype("i8"), return_counts=True)
            held.clear()
            return made([(block, None, None, None, None, None, None, pairs, times)])

        for part in parts:
            for at in range(0, part.num_rows, 200):
                rows = part.slice(at, 200)
                found = source.align(rows.column(1).to_pylist())
                yield made([(block, d, n & 0xFFFFFFFF, n >> 32, g.count(";") + bool(g), g, x, None, None) for d, (g, x, n) in zip(rows.column(0).to_pylist(), found)])
                held += [x for _, x, _ in found]
                if sum(map(len, held)) >= 4 * block_links:
                    yield ended()
                    block += 1
        if held:
            yield ended()

    schema = "block long, doc_id long, n_a long, n_b long, n_groups long, groups string, links binary, pairs array<long>, times array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(block, pair, n, best) for each pair of ids in each block of ``aligned``.

    ``n`` is how often the whole corpus links the pair, ``best`` whether no
    other A token is linked more often to the same B token.
    """
    zipped = F.explode(F.arrays_zip("pairs", "times")).alias("of")
    asked = aligned.where("pairs is not null").select("block", zipped).select("block", "of.*").toDF("block", "pair", "times")
    counts = asked.groupBy("pair").agg(F.sum("times").alias("n")).withColumn("b", F.col("pair").bitwiseAND(0xFFFF))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))  # one row for each id of B at most
    counts = counts.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    return asked.select("block", "pair").join(counts, "pair")


def with_link_counts(docs: DataFrame, byte_level: str, pieces: str, *derived) -> DataFrame:
    """Align all texts and weigh their links by how often the corpus has them.

    Returns for every row doc_id, n_a, n_b, n_groups, the ``derived`` columns, which may
    use those of :func:`aligned_tokens`, n_links, n_best (links whose B token is
    linked to no other A token more often) and count_sum (the corpus counts of
    all links).  Only these columns and the links are stored.  Counts travel to
    blocks of documents, not to single links.
    """
    scratch = Scratch(docs.sparkSession, "alignment")
    aligned = aligned_tokens(docs, byte_level, pieces)
    path = scratch.path("aligned")
    stored = aligned.select("block", "doc_id", "n_a", "n_b", "n_groups", "links", "pairs", "times", *derived)
    stored.write.option("compression", "zstd").parquet(path)
    stored = docs.sparkSession.read.schema(stored.schema).parquet(path)
    own = stored.where("pairs is null").drop("pairs", "times")
    schema = own.drop("block", "links").withColumns({c: F.lit(0).cast("long") for c in ("n_links", "n_best", "count_sum")}).schema

    def weigh(rows: pa.Table, counts: pa.Table) -> pa.Table:
        pairs, n, best = (counts.column(c).to_numpy() for c in ("pair", "n", "best"))
        order = np.argsort(pairs)
        found = []
        for links in rows.column("links"):
            links = order[np.searchsorted(pairs, np.frombuffer(links.as_buffer(), "<u4"), sorter=order)]
            found.append((len(links), int(best[links].sum()), int(n[links].sum())))
        result = rows.drop_columns(["block", "links"])
        for name, values in zip(("n_links", "n_best", "count_sum"), zip(*found)):
            result = result.append_column(name, pa.array(values, pa.int64()))
        return result

    return own.groupBy("block").cogroup(link_counts(stored).groupBy("block")).applyInArrow(weigh, schema)
