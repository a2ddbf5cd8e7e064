"""Groups of words that differ by one character, found with an FM-index of the vocabulary.

If two words differ by one character, then one half of the first stands
unchanged at its end of the second.  So a search matches that half exactly and
extends it across the other half with one error.  Words are searched from both
ends, each with an index for its direction.

The vocabulary is cut into ranges of words sorted from that end, and each range
gets an index of its own.  A search goes to the ranges that hold words with its
exact half.  These lie side by side, so most searches visit one index only.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.llm.scratch import Scratch

LEAST_CHARS, LEAST_TIMES = 5, 3
#: Words of one index.
INDEX_WORDS = 20_000
#: Searches that advance together.
TOGETHER = 5_000
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000

#: For each Latin-1 character: itself in a word, with A-Z in lower case; else a space.
LETTERS = bytes(ord(chr(c).lower()) if chr(c).isascii() and chr(c).isalpha() else c if c >= 0xC0 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of Latin letters in Latin-1, A-Z in lower case.  Other characters part them."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, least_chars: int = LEAST_CHARS, least_times: int = LEAST_TIMES) -> DataFrame:
    """(word, n): the words of all texts of ``docs`` (text) with enough characters and occurrences."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def told() -> pa.RecordBatch:
            kept = [w for w in counts if len(w) >= least_chars]
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in kept], pa.string()), pa.array([counts[w] for w in kept], pa.int64())], names=["word", "n"])

        for part in parts:
            for text in part.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > COUNTED_WORDS:
                    yield told()
                    counts.clear()
        yield told()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


def _joined(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each with a 0 behind it, and where each word begins."""
    return np.frombuffer("".join(w + "\0" for w in words).encode("utf-32-le"), "<u4"), np.cumsum([0, *(len(w) + 1 for w in words)])


class BackwardIndex:
    """FM-index of distinct words.  A search reads its word from the end."""

    def __init__(self, words: list[str]):
        text, begin = _joined(words)
        self.symbols, text = np.unique(text, return_inverse=True)
        self.size, n = len(words), len(text)
        at = np.arange(n)
        word = np.searchsorted(begin, at, side="right") - 1
        end = begin[word + 1] - 1
        rank, step = text + 1, 1
        while step <= (end - at).max():  # each round sorts by twice as many characters
            after = np.where(at + step <= end, rank[np.minimum(at + step, n - 1)], 0)
            rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1] + 1
            step *= 2
        order = np.argsort(rank, kind="stable")
        before = np.where(order == begin[word[order]], 0, text[order - 1])
        self.places = np.sort(before * np.int64(n) + at)  # by symbol and then by rank
        self.before, self.word, self.n = before, word[order], n

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that begin with a symbol and go on with those of the given ranks."""
        return np.searchsorted(self.places, symbol * self.n + low), np.searchsorted(self.places, symbol * self.n + high)

    def longer(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Extend each range by every symbol that stands before one of its suffixes: range, symbol and new ranks."""
        all_symbols = len(self.symbols)
        narrow = np.flatnonzero(high - low < all_symbols)
        size = (high - low)[narrow]
        at = np.arange(size.sum()) + np.repeat(low[narrow] - np.cumsum(size) + size, size)
        wide = np.flatnonzero(high - low >= all_symbols)
        pairs = np.unique(np.repeat(narrow, size) * all_symbols + self.before[at])
        pairs = np.concatenate([pairs, (wide[:, None] * all_symbols + np.arange(all_symbols)).ravel()])
        of, symbol = np.divmod(pairs[pairs % all_symbols > 0], all_symbols)
        first, last = self.extend(low[of], high[of], symbol)
        real = last > first
        return of[real], symbol[real], first[real], last[real]

    def near(self, asked: list[str], odd: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number in ``asked``, number of a word) that differ by one character.

        The last ``(length + odd) // 2`` characters are matched exactly, the
        others with one error.
        """
        text, begin = _joined(asked)
        code = np.searchsorted(self.symbols, text)
        code[self.symbols[np.minimum(code, len(self.symbols) - 1)] != text] = len(self.symbols)  # in no word
        one_less = np.array([[0], [0], [0], [1]])

        def read(states: np.ndarray) -> np.ndarray:
            """Go on by the next character of each asked word."""
            low, high = self.extend(states[0], states[1], code[begin[states[2]] + states[3] - 1])
            return np.stack([low, high, states[2], states[3] - 1])[:, high > low]

        # A state: the ranks of the suffixes read so far (from, to), the asked word, its characters left.
        # All states advance together, so that long words take no more steps than they have characters.
        length = np.diff(begin) - 1
        rest = length - (length + odd) // 2
        states = np.stack([np.zeros_like(length), np.full_like(length, self.size), np.arange(len(asked)), length])
        half = []
        while states.size:
            ready = states[3] == rest[states[2]]
            half.append(states[:, ready])
            states = read(states[:, ~ready])
        exact, changed, found = np.concatenate(half, axis=1), states, []
        while exact.size or changed.size:
            done = changed[3] == 0
            first, last = self.extend(changed[0, done], changed[1, done], 0)
            whole = last > first
            found.append(np.stack([changed[2, done][whole], self.word[self.places[first[whole]]]]))
            more = exact[:, exact[3] > 0]
            state, symbol, first, last = self.longer(exact[0], exact[1])
            longer = np.stack([first, last, exact[2, state], exact[3, state]])
            other = longer[3] > 0
            other[other] = symbol[other] != code[begin[longer[2, other]] + longer[3, other] - 1]
            # the asked word has one more, the found word has one more, or they differ here
            changed = np.concatenate([read(changed[:, ~done]), more - one_less, longer, longer[:, other] - one_less], axis=1)
            exact = read(more)
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), "i8")
        return pairs[0], pairs[1]


def _near_from(vocabulary: DataFrame, size: int, backward: bool, scratch: Scratch, index_words: int) -> DataFrame:
    """(word, near, near_n) for words whose second half (``backward``) or first half is unchanged in the near word."""
    name = "ends" if backward else "begins"
    turned = F.reverse("word") if backward else F.col("word")
    ranges = vocabulary.select(turned.alias("key"), "n").repartitionByRange(max(1, -(-size // index_words)), "key")
    ranges = scratch.table(ranges.select("key", "n", F.spark_partition_id().alias("range")), name)
    borders = ranges.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("range").collect()
    number, first, last = ([b[i] for b in borders] for i in range(3))  # one for each index
    odd = 0 if backward else 1

    def send(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            to, rows = [], []
            for row, key in enumerate(part.column(0).to_pylist()):
                half = key[: (len(key) + odd) // 2]
                found = number[bisect_left(last, half) : bisect_right(first, half + chr(0x10FFFF))]
                to += found
                rows += [row] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), part.column(0).take(pa.array(rows, pa.int32()))], names=["range", "key"])

    def search(words: pa.Table, asked: pa.Table) -> pa.Table:
        # the index reads words from their end, which is where the keys begin
        words, n, asked = [w[::-1] for w in words["key"].to_pylist()], words["n"].to_numpy(), [w[::-1] for w in asked["key"].to_pylist()]
        index, found = BackwardIndex(words) if words else None, []
        for at in range(0, len(asked) if words else 0, TOGETHER):
            query, near = index.near(asked[at : at + TOGETHER], odd)
            found.append((query + at, near))
        query, near = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, "i8"),) * 2
        turn = slice(None) if backward else slice(None, None, -1)
        columns = [pa.array([w[turn] for w in own], pa.string()).take(pa.array(at)) for own, at in ((asked, query), (words, near))]
        return pa.table([*columns, pa.array(n[near], pa.int64())], names=["word", "near", "near_n"])

    asked = ranges.select("key").mapInArrow(send, "range int, key string")
    return ranges.groupBy("range").cogroup(asked.groupBy("range")).applyInArrow(search, "word string, near string, near_n long")


def spelling_groups(vocabulary: DataFrame, times: float = 2, index_words: int = INDEX_WORDS) -> DataFrame:
    """Find the usual spelling of each word of ``vocabulary`` (word, n), whose words are distinct.

    Two words are near if one inserted, deleted or replaced character turns one
    into the other.  Returns for every word: word, n, n_near (its near words),
    form and form_n (the near word with the largest n, the first in code-point
    order on a tie, if that n is at least ``times`` the word's own; else null)
    and root (the last word reached from form to form, or the word itself).
    ``times`` is over 1, so that forms never lead back.  Rows without a word
    are ignored, as are other columns; an empty table gives an empty result.
    """
    scratch = Scratch(vocabulary.sparkSession, "spelling")
    words = scratch.table(vocabulary.where("word <> ''").select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    size = words.count()
    near = _near_from(words, size, True, scratch, index_words).union(_near_from(words, size, False, scratch, index_words))
    near = near.repartition("word").dropDuplicates(["word", "near"])  # both halves of a pair can be unchanged
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= times * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n"),
    )
    forms = scratch.table(forms, "forms")
    to, turn, changed = forms.where("form is not null").select("word", F.col("form").alias("root")), 0, True
    while changed:  # each round doubles the number of forms that are followed
        on = to.select(F.col("word").alias("root"), F.col("root").alias("next"))
        to = to.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        to = scratch.table(to, f"roots-{turn}")
        changed, to, turn = not to.where("moved").isEmpty(), to.select("word", "root"), turn + 1
    return forms.join(to, "word", "left").withColumn("root", F.coalesce("root", "word"))
