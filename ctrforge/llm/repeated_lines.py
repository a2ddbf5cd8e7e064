"""Dropping the lines that many documents share, such as menus and notices.

Every long line is reduced to a 128-bit hash of its key.  The hashes are
partitioned by range and sorted by document, the largest first, so that a task
streams the documents of one line after another: the first keeps the line, the
others lose it.  A very common line spans several tasks; these exchange a few
rows about the lines at their borders.  What returns to a document is a
compressed bitmap of the lines to keep, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrforge.llm.scratch import Scratch

WHITE = b" \t\n\v\f\r"
LEAST_CHARS, LEAST_DOCUMENTS = 40, 5

LINE = ["high", "low", "doc", "version"]
LINE_SCHEMA = "high long, low long, doc long, version long, places array<int>"


def _named(docs: DataFrame) -> DataFrame:
    """Add what tells documents apart: ``doc``, the doc_id with nulls as the smallest, and ``version``, a hash of the text."""
    least = F.lit(-(1 << 63))
    return docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), least), "version": F.xxhash64("text")})


def line_hashes(docs: DataFrame, least_chars: int) -> DataFrame:
    """One row for each long line key of a document: its hash (high, low), the document and its ``places``."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for part in parts:
            digests, owner, places, sizes = [], [], [], []
            for row, text in enumerate(part.column(2)):
                found: dict[bytes, list[int]] = {}
                for at, line in enumerate((text.as_py() or "").encode().lower().split(b"\n")):
                    line = line.strip(WHITE)
                    if len(line) >= least_chars and (len(line) >= 4 * least_chars or len(line.decode()) >= least_chars):
                        found.setdefault(xxh3_128_digest(line), []).append(at)
                digests += found
                owner += [row] * len(found)
                sizes += map(len, found.values())
                places += [at for own in found.values() for at in own]
            high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(places, pa.int32()))
            doc, version = part.column(0).take(pa.array(owner, pa.int32())), part.column(1).take(pa.array(owner, pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low), doc, version, lists], names=[*LINE, "places"])

    return _named(docs).select("doc", "version", "text").mapInArrow(run, LINE_SCHEMA)


def _stream(parts: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Rows that lose their line, from rows sorted by line and then by document, the largest first.

    The first and the last line of a task may go on in its neighbours.  Their
    undecided rows, fewer than ``2 * least``, are returned with ``n``: in the
    first row of a line how many documents here have it, else 0.
    """

    def told(rows: pa.RecordBatch, n: list[int | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(n, pa.int64())], names=[*rows.schema.names, "n"])

    held, passed, at_border = None, 0, True  # rows of the line that goes on; how many more were told already
    for part in parts:
        if not part.num_rows:
            continue
        rows = part if held is None else pa.concat_batches([held, part])
        columns = np.stack([rows.column(i).to_numpy() for i in range(4)])
        differs = columns[:, 1:] != columns[:, :-1]
        rows = rows.filter(pa.array(np.r_[True, differs.any(axis=0)]))  # a repeated document counts once
        new = np.r_[True, differs[:2].any(axis=0)][np.r_[True, differs.any(axis=0)]]
        begin = np.flatnonzero(new)
        length = np.diff(np.r_[begin, len(new)])
        size = length.copy()
        size[0] += passed
        lost = rows.filter(pa.array(np.repeat(size >= least, length) & ~new))
        yield told(lost, [None] * lost.num_rows)
        open_ = lambda line: rows.slice(begin[line], 1 if size[line] >= least else length[line])
        if at_border and len(begin) > 1:
            first, at_border = open_(0), False
            yield told(first, [int(size[0])] + [0] * (first.num_rows - 1))
        held = open_(len(begin) - 1)
        passed = int(size[-1]) - held.num_rows
    if held is not None:
        yield told(held, [passed + held.num_rows] + [0] * (held.num_rows - 1))


def keep_bitmaps(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """(doc, version, keep) of the documents that lose lines, one row each.

    ``keep`` is a zlib-compressed bitmap, first line in the lowest bit of the
    first byte; lines behind its end are kept.
    """
    scratch = Scratch(docs.sparkSession, "repeated-lines")
    lines = scratch.table(line_hashes(docs, least_chars), "hashes")  # sampled for the ranges, then read
    order = ["high", "low", F.desc("doc"), F.desc("version")]
    ranges = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    found = ranges.mapInArrow(lambda parts: _stream(parts, least_documents), f"{LINE_SCHEMA}, n long")
    found = scratch.table(found, "lost")
    border = found.where("n is not null")
    last = border.groupBy("high", "low").agg(F.sum("n").alias("all"), F.max(F.struct("doc", "version")).alias("top"))
    late = border.join(last, ["high", "low"]).where((F.col("all") >= least_documents) & (F.struct("doc", "version") < F.col("top")))
    lost = found.where("n is null").select("doc", "version", "places").union(late.select("doc", "version", "places"))
    lost = lost.groupBy("doc", "version").agg(F.flatten(F.collect_list("places")).alias("places"))

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keep = []
            for places in part.column(2):
                places = places.values.to_numpy()
                bits = np.ones(places.max() // 8 * 8 + 8, dtype="u1")
                bits[places] = 0
                keep.append(zlib.compress(np.packbits(bits, bitorder="little").tobytes()))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(keep, pa.binary())], names=["doc", "version", "keep"])

    return lost.mapInArrow(pack, "doc long, version long, keep binary")


def kept_lines(text: str | None, keep: bytes | None) -> tuple[str, int, int]:
    """The text that a bitmap leaves, how many lines there were and how many went."""
    lines = (text or "").split("\n")
    if keep is None:
        return text or "", len(lines), 0
    lost = np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(keep), "u1"), bitorder="little") == 0)
    for at in reversed(lost.tolist()):
        del lines[at]
    return "\n".join(lines), len(lines) + len(lost), len(lost)


def without_repeated_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Drop long lines found in many documents, except in the document with the largest doc_id.

    Lines are compared without ASCII white space at their ends and with A-Z in
    lower case.  Those of at least ``least_chars`` characters in at least
    ``least_documents`` documents go.  Returns every row with its columns, its
    ``text`` shortened, and n_lines (before) and n_dropped; columns with these
    two names are replaced.  A null text becomes an empty one, which is one
    line.  Rows that repeat both doc_id and text count as one document and are
    all returned; rows that repeat only the doc_id are documents of their own,
    one of which keeps the line.  A null doc_id is smaller than any other.
    """
    own = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    row = _named(docs.select("doc_id", "text", F.struct(*own).alias("own"))).drop("doc_id")
    # the bitmaps are few beside the texts: hashed, they spare a sort of the texts
    joined = row.join(keep_bitmaps(docs, least_documents, least_chars).hint("shuffle_hash"), ["doc", "version"], "left")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [kept_lines(t.as_py(), k.as_py()) for t, k in zip(part.column(1), part.column(2))]
            texts, before, lost = zip(*found) if found else ((), (), ())
            columns = [part.column(0), pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(lost, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["own", "text", "n_lines", "n_dropped"])

    joined = joined.select("own", "text", "keep")
    schema = joined.drop("keep").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    kept = [F.col("text") if c == "text" else F.col("own").getField(c).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.mapInArrow(run, schema).select(*kept, "n_lines", "n_dropped")


#: The same result in SQL, for comparison.
REPEATED_LINES_SQL = """
WITH line AS (
    SELECT doc_id,
           unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM line
), shared AS (
    SELECT key, max(doc_id) AS last FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (WHERE doc_id < last) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE last IS NULL OR doc_id = last), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""
