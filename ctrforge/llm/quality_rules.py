"""Quality rules of documents as a ledger of failure bits.

Every document is measured once and every rule is evaluated once; the outcome
is one bit of ``failures`` for each rule.  A policy is a mask of the rules that
count, so a new policy or the effect of leaving a rule out needs only bitwise
operations on the ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrforge.llm.words import word_blocks

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals", "n_unspaced")

#: First and last characters of scripts that put no spaces between words: Thai to Burmese, Khmer, Tai, kana and Han.
UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x1AAF), (0x3000, 0x312F), (0x31F0, 0x31FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF01, 0xFF9F), (0x20000, 0x3FFFF))

#: Rules by name; a rule's bit is its place here.  New rules go to the end.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "5 * n_symbols > n_words",
    "long_or_short_words": "n_words > 0 and 2 * n_unspaced <= word_chars and (word_chars < 2 * n_words or word_chars > 20 * n_words)",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "n_letters >= 40 and 2 * n_capitals > n_letters",
}

#: Versions of the policy: the rules for which a document is rejected.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def repeated_window_words(ids: np.ndarray) -> int:
    """Words that lie in a window of five words found at least twice."""
    n = len(ids) - WINDOW + 1
    if n < 2:
        return 0
    mixed = np.zeros(n, dtype="u8")
    for i in range(WINDOW):  # equal windows have equal sums
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n].astype("u8") + np.uint64(1)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    at = np.sort(order[np.r_[same, False] | np.r_[False, same]])
    _, which, times = np.unique(ids[at[:, None] + np.arange(WINDOW)], axis=0, return_inverse=True, return_counts=True)
    twice = at[times[which.ravel()] > 1]
    covered = np.zeros(len(ids) + 1, dtype="i8")
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + WINDOW, -1) if len(twice) and twice[-1] + WINDOW <= len(ids) else None
    return int((np.cumsum(covered[:-1]) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``; zeros for a null."""
    text = text or ""
    number: dict[bytes, int] = {}
    ids = [number.setdefault(w, len(number)) for words in word_blocks(text.encode()) for w in words]
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    seen, again, lines = set(), 0, 0
    for line in text.split("\n"):
        if line.strip(" \t\v\f\r"):
            lines += 1
            again += line in seen
            seen.add(line)
    letters = capitals = 0
    upper, lower = text.upper(), text.lower()
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    high = codes[codes >= UNSPACED[0][0]]
    unspaced = sum(int(((high >= a) & (high <= b)).sum()) for a, b in UNSPACED) if len(high) else 0
    if len(upper) == len(lower) == len(text):
        a, (b, c) = codes, (np.frombuffer(t.encode("utf-32-le"), "<u4") for t in (upper, lower))
        cased = b != c
        letters, capitals = int(cased.sum()), int((cased & (a == b)).sum())
    else:
        letters, capitals = sum(c.isalpha() for c in text), sum(c.isupper() for c in text)
    return (
        len(ids), len(text) - spaces, sum(map(text.count, SYMBOLS)), lines, again,
        repeated_window_words(np.array(ids, dtype="i8")), letters, capitals, unspaced,
    )


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failures``, a bit for each rule that a row fails.

    A null or blank text has no words and fails ``few_words``.  Columns with
    these names are replaced; all rows and other columns stay as they are.
    """
    docs = docs.drop(*MEASURES, "failures")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.array([measure(t.as_py()) for t in part.column(text)], dtype="i8").reshape(-1, len(MEASURES))
            arrays = [*part.columns, *(pa.array(found[:, i]) for i in range(len(MEASURES)))]
            yield pa.RecordBatch.from_arrays(arrays, names=[*part.schema.names, *MEASURES])

    measured = docs.mapInArrow(run, docs.withColumns({m: F.lit(0).cast("long") for m in MEASURES}).schema)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def fails(policy: str) -> Column:
    """Whether a ledger row is rejected by a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def rule_effects(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: (rule, failed, rejected_alone).

    ``rejected_alone`` counts the documents that the policy would keep without
    the rule.  The ledger is first reduced to one count for each combination
    of failure bits.
    """
    chosen = mask(POLICIES[policy])
    combined = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(chosen)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[policy]]))
    return (
        combined.select("bits", "n", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_alone"),
        )
    )
