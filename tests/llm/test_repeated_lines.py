"""Lines that many documents share, against SQL and a plain count."""

import os
import random
from collections import defaultdict

import duckdb

from ctrforge.llm.queries import documents_without_repeated_lines
from ctrforge.llm.repeated_lines import REPEATED_LINES_SQL, without_repeated_lines

WHITE = " \t\n\v\f\r"


def plain(rows, documents, chars):
    """Texts without shared lines, of (doc_id, text) rows with distinct doc_ids."""
    fold = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[fold(line)].add(doc)
    goes = lambda doc, key: len(key) >= chars and len(holders[key]) >= documents and doc < max(holders[key])
    return {doc: "\n".join(x for x in (text or "").split("\n") if not goes(doc, fold(x))) for doc, text in rows}


def test_equals_sql(spark, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(tables, 'documents.parquet')}')")
    found = sorted(map(tuple, documents_without_repeated_lines(spark, tables).collect()))
    assert found == sorted(con.execute(REPEATED_LINES_SQL).fetchall())
    assert any(row[2] for row in found)


def test_common_lines_span_tasks(spark):
    random.seed(3)
    lines = ["Every page has this menu", "ÄÖÜ äöü éèê", "abcdefgh", " every page HAS this menu\t", "", "short", "rare one here", "x" * 9]
    rows = [(i, "\n".join(random.choices(lines, [40, 5, 9, 9, 5, 9, 0.5, 9], k=random.randint(1, 12)))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    for documents, chars in ((5, 8), (2, 9), (150, 8), (401, 1)):
        found = without_repeated_lines(docs, documents, chars).collect()
        assert {r.doc_id: r.text for r in found} == plain(rows, documents, chars)
        assert all(r.n_lines - r.n_dropped == len(r.text.split("\n")) or not r.text for r in found)


def test_odd_rows(spark, odd, empty):
    found = without_repeated_lines(odd.withColumnRenamed("size", "n_lines"), 2, 1)
    assert found.columns == ["doc_id", "text", "lang", "n_lines", "n_dropped"]
    kept = {r.doc_id: r.text for r in found.collect()}
    assert found.count() == odd.count()
    assert kept[0] == "" and kept[10] == "" and kept[11] == "same text here"
    assert without_repeated_lines(empty).collect() == []


def test_documents_without_an_id(spark):
    line = "a line that all of these documents have"
    rows = [(None, f"{i}\n{line}") for i in range(6)] + [(4, line), (4, f"{line}\nmore")]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 5, 10).collect()
    assert [r.doc_id for r in found if line in r.text] == [4]
