"""Language identification by known words, backing off to character n-grams.

A known word counts with its log frequency in each language.  An unseen word is
scored by its longest character n-grams that are known, from ``LONGEST`` letters
down to one.  The model is counted by Spark from labelled texts and cut to a
fixed number of words and n-grams, which bounds what is broadcast.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrforge.llm.bpe import SPACES, Remembered, batches
from ctrforge.llm.scratch import Scratch

LONGEST = 4
#: Labelled rows of each language that the model is counted from, about.
TRAINING_ROWS = 5_000
#: Most frequent words, and most frequent n-grams of each length, that each language has in the model.
MODEL_WORDS, MODEL_GRAMS = 15_000, 5_000

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def _grams(word: str, n: int) -> list[str]:
    edged = f" {word} " if n > 1 else word
    return [edged[i : i + n] for i in range(len(edged) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language of words (length 0) and of n-grams by their length."""

    languages: list[str]
    tables: list[dict[str, np.ndarray]]
    pieces: Remembered = field(default_factory=Remembered)

    def _word(self, word: str) -> np.ndarray:
        if (known := self.tables[0].get(word)) is not None:
            return known
        for n in range(LONGEST, 0, -1):
            if found := [s for g in _grams(word, n) if (s := self.tables[n].get(g)) is not None]:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))

    def _score_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        found = {}
        for piece in pieces:
            words = [w for w in LETTERS.findall(piece.lower()) if any(map(str.isalpha, w))]  # a fraction sign is no letter
            found[piece] = np.sum([self._word(w) for w in words], axis=0).tobytes() if words else b""
        return found

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability."""
        totals, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), dtype=bool)
        for batch in batches(texts, SPACES):
            if not self.languages:
                break
            cut = [part.split() for _, part in batch]
            self.pieces.learn(set().union(*cut), self._score_pieces)
            for (at, _), pieces in zip(batch, cut):
                if rows := b"".join(map(self.pieces.__getitem__, pieces)):
                    totals[at] += np.frombuffer(rows).reshape(-1, len(self.languages)).sum(axis=0)
                    letters[at] = True
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        odds = np.exp(totals - totals.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        shares = odds[np.arange(len(texts)), best] / odds.sum(axis=1)
        return [(self.languages[b], float(s)) if known else (UNKNOWN, 0.0) for b, s, known in zip(best, shares, letters)]


def train(labelled: DataFrame, rows: int = TRAINING_ROWS, words: int = MODEL_WORDS, grams: int = MODEL_GRAMS) -> LanguageModel:
    """Count a model from ``labelled`` (text, lang); rows lacking either are left out.

    A language with more than ``rows`` labelled rows is sampled by a hash of the
    text, to about that number; one with fewer keeps them all.  The model holds
    the ``words`` most frequent words of each language and, for each length, its
    ``grams`` most frequent n-grams.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    share = labelled.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(float(rows)) / F.count("*")).alias("share"))
    drawn = F.xxhash64("text", F.lit(7)).bitwiseAND((1 << 40) - 1) < F.col("share") * (1 << 40)
    labelled = labelled.join(F.broadcast(share), "lang").where(drawn).select("lang", "text")

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found: dict[tuple[str, str, int], int] = Counter()
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                for piece in batches([text], SPACES):
                    for word, n in Counter(LETTERS.findall(piece[0][1].lower())).items():
                        found[lang, word, 0] += n
            for (lang, word, _), n in list(found.items()):
                for size in range(1, LONGEST + 1):
                    for gram in _grams(word, size):
                        found[lang, gram, size] += n
            langs, items, sizes = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(items, pa.string()), pa.array(sizes, pa.int32()), pa.array(found.values(), pa.int64())],
                names=["lang", "item", "size", "n"],
            )

    counts = labelled.mapInArrow(count, "lang string, item string, size int, n long")
    counts = Scratch(labelled.sparkSession, "language").table(counts.groupBy("size", "item", "lang").agg(F.sum("n").alias("n")), "counts")
    totals = counts.groupBy("size", "lang").agg(F.sum("n").alias("n")).collect()
    by_item = counts.groupBy("size", "item").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
    rank = F.row_number().over(Window.partitionBy("size", "lang").orderBy(F.desc("n"), "item"))
    often = counts.withColumn("rank", rank).where(F.col("rank") <= F.when(F.col("size") == 0, words).otherwise(grams))
    chosen = by_item.join(often.select("size", "item").distinct(), ["size", "item"], "left_semi").collect()
    languages = sorted({r.lang for r in totals})
    tables: list[dict[str, np.ndarray]] = []
    for size in range(LONGEST + 1):
        sums = np.array([sum(r.n for r in totals if (r.size, r.lang) == (size, lang)) for lang in languages], dtype=float)
        top = [r for r in chosen if r.size == size]
        floor = len(top) + 1
        tables.append({r.item: np.log([(r.by.get(lang, 0) + 0.1) for lang in languages]) - np.log(sums + 0.1 * floor) for r in top})
    return LanguageModel(languages, tables)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row, judging by the text alone.

    A text that is null or has no letters gets ``und`` and 0.  Columns with
    these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, 1000):
                rows = part.slice(at, 1000)
                found = shared.value.predict(rows.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    names=[*rows.schema.names, "lang_pred", "score"],
                )

    return docs.mapInArrow(run, docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)
