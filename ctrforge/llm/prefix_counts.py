"""Exact token counts of every prefix of a text, from one pass over it.

A dynamic programme over each distinct word finds how many tokens each of its
prefixes takes when the text ends there: the count at the start of the last
token plus one.  White space always separates tokens, so a text's counts are
those of its words, put one after another.  They are stored as one signed byte
for each character, the difference to the count before it.  Truncation and
budget questions are then answered from the stored bytes alone.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.llm.bpe import SPACES, Remembered, WordSplitter, batches, vocabulary

CONTRACTIONS = {"'re", "'ve", "'ll"}


class PrefixCounter:
    """Counts of all prefixes under a vocabulary with word ends."""

    def __init__(self, path: str):
        self.source = vocabulary(path)
        self.split = WordSplitter(self.source)
        self.states = self.source.states()
        self.pieces = Remembered()
        self.counts = [0]

    def _word_steps(self, word: str) -> bytes:
        """For each character of a word, how it changes the count of a text that ends after it."""
        raw, states, counts = word.encode(), self.states, self.counts
        del counts[states.move_to(raw) + 1 :]
        for end in range(len(counts), len(raw) + 1):
            within = end < len(raw) and raw[end] & 0xC0 == 0x80
            counts.append(counts[-1] if within else states.count[states.closing(end)[1]] + 1)
        steps = bytes([b - a & 255 for a, b in pairwise(counts)])
        if len(raw) > len(word):
            ends = [end for end in range(len(raw)) if end + 1 == len(raw) or raw[end + 1] & 0xC0 != 0x80]
            return bytes(steps[end] for end in ends)
        if word in CONTRACTIONS:  # as long as its last letter is missing, it is read as two words
            return bytes([1, 1, counts[-1] - 2 & 255])
        return steps

    def _ordinary_counts(self, text: str) -> tuple[list[int], int, str]:
        """Counts of the prefixes of a text without special tokens; the count before its last word, and that word.

        The text is cut into groups of characters that are normalised on their
        own.  Prefixes that end between groups are read from the normalised
        text's words, those that end inside one are encoded from two words before.
        """
        normal, groups = self.source.library.normalizer.normalize_str, []
        for char in text:
            last = groups[-1][-1] if groups else ""
            if last and (unicodedata.combining(char) or last.isspace() and char.isspace() or not unicodedata.is_normalized("NFC", normal(groups[-1]) + char)):
                groups[-1] += char
            else:
                groups.append(char)
        seen = "".join(map(normal, groups))
        steps, starts = np.zeros(len(seen) + 1, dtype="i8"), [0]
        for _, (a, b) in self.source.library.pre_tokenizer.pre_tokenize_str(seen):
            steps[a + 1 : b + 1] = np.frombuffer(self._word_steps(seen[a:b]), "i1")
            starts.append(a)
        sums, counts, at = np.cumsum(steps).tolist(), [], 0
        for group in groups:
            if len(group) > 1:
                begin = starts[max(0, bisect_left(starts, at) - 2)]  # an apostrophe may join the word
                counts += [sums[begin] + len(self.source.encode(seen[begin:at] + group[:n])) for n in range(1, len(group))]
            at += len(normal(group))
            counts.append(sums[at])
        return counts, sums[starts[-1]], seen[starts[-1] :]

    def _rewritten_counts(self, piece: str) -> list[int]:
        """Counts of all prefixes of a piece that holds special tokens or changes its length when normalised."""
        counts, at = [0], 0
        while at < len(piece):
            special = min(((place, -len(s), s) for s in self.source.special if (place := piece.find(s, at)) >= 0), default=None)
            end, base = special[0] if special else len(piece), counts[-1]
            ordinary, before, word = self._ordinary_counts(piece[at:end])
            counts += [base + n for n in ordinary]
            at = end
            if special:
                whole = counts[-1] + 1
                counts += [base + before + len(self.source.encode(word + special[2][:n])) for n in range(1, len(special[2]))] + [whole]
                at += len(special[2])
        return counts

    def _piece_steps(self, pieces: set[str]) -> dict[str, bytes]:
        split = {p: self.split(p) for p in pieces}
        steps = {w: self._word_steps(w) for w in sorted({w for words in split.values() if words for w in words})}
        found = {}
        for piece, words in split.items():
            if words is None:
                found[piece] = bytes([b - a & 255 for a, b in pairwise(self._rewritten_counts(piece))])
            else:
                found[piece] = b"".join([steps[w] for w in words])
        return found

    def steps(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's signed one-byte steps, one for each character; a null has none."""
        found: list[list[bytes]] = [[] for _ in texts]
        for batch in batches(texts, SPACES):
            cut = []
            for _, part in batch:
                for space in "\n\t\r\v\f":
                    part = part.replace(space, " ")
                cut.append(part.split(" "))
            self.pieces.learn(set().union(*cut), self._piece_steps)
            for (at, _), pieces in zip(batch, cut):
                found[at].append(b"\0".join(map(self.pieces.__getitem__, pieces)))
        return (b"".join(parts) for parts in found)


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter that all tasks of a Python worker share."""
    return PrefixCounter(path)


def tokens_before(steps: bytes, chars: int) -> int:
    """Tokens of a text's first ``chars`` characters."""
    return int(np.frombuffer(steps, "i1", min(chars, len(steps))).sum(dtype="i8"))


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, "i1"), dtype="i8") <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def with_prefix_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``prefix_steps`` and ``n_tokens`` to every row.

    ``tokenizer`` is the path of a vocabulary file with word ends.  Special
    tokens are counted as the tokenizer library counts them by default.  A null
    or empty text has no steps and zero tokens.  Columns of these two names are
    replaced; rows are never dropped, merged or reordered.
    """
    docs = docs.drop("prefix_steps", "n_tokens")

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for part in parts:
            for at in range(0, part.num_rows, 1000):
                rows = part.slice(at, 1000)
                steps = list(counter.steps(rows.column(text).to_pylist()))
                totals = [tokens_before(s, len(s)) for s in steps]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(steps, pa.binary()), pa.array(totals, pa.int64())],
                    names=[*rows.schema.names, "prefix_steps", "n_tokens"],
                )

    schema = docs.withColumns({"prefix_steps": F.lit(None).cast("binary"), "n_tokens": F.lit(0).cast("long")}).schema
    return docs.mapInArrow(count, schema)
