"""Exact and near copies against comparisons of all pairs."""

import os
import random
from collections import Counter, defaultdict

import duckdb
from xxhash import xxh64_intdigest

from ctrforge.llm.components import connected_components
from ctrforge.llm.exact_copies import EXACT_COPIES_SQL, exact_copy_groups
from ctrforge.llm.near_duplicates import fingerprint, links, near_duplicate_groups
from ctrforge.llm.queries import exact_copy_documents
from ctrforge.llm.scratch import Scratch


def groups_of(nodes, pairs):
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_texts(odd, prose):
    for r in odd.collect() + prose.limit(40).collect():
        assert fingerprint(r.text, 4) == plain_fingerprint(r.text)


def test_near_duplicates_equal_a_search_of_all_pairs(spark, odd, prose, empty):
    docs = prose.select("doc_id", "text").union(odd.selectExpr("doc_id + 1000000", "text"))
    rows = near_duplicate_groups(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert len(rows) == docs.count()
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = groups_of(prints, near)
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert near_duplicate_groups(empty).count() == 0


def test_links_connect_large_groups_of_close_fingerprints(spark):
    draw, bits = random.Random(1), set()
    for _ in range(12):
        centre = draw.getrandbits(64)
        bits |= {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(60)}
    bits = sorted(bits)
    signed = [(b - (1 << 64) if b >> 63 else b, i) for i, b in enumerate(bits)]
    found = links(spark.createDataFrame(signed, "bits long, id long"), 4).collect()
    near = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 4]
    assert groups_of(range(len(bits)), [(r.a, r.b) for r in found]) == groups_of(range(len(bits)), near)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 301), (301, 300), (302, 301)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "test")).collect()
    nodes = {n for e in edges for n in e} - {200}
    assert sorted((r.node, r.component) for r in found) == sorted(groups_of(nodes, [e for e in edges if e[0] != e[1]]).items())


def test_exact_copies_by_rounds(spark, odd, empty):
    same = "p" * 300
    texts = [same, same, same + "a", same + "b", same[:-1] + "q", "p" * 70, None, "", "é", "e", same + "a"] + ["hot"] * 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = exact_copy_groups(docs, first_bytes=2, growth=3).collect()
    by_text = defaultdict(list)
    for i, t in enumerate(texts):
        by_text[t or ""].append(i)
    assert len(rows) == len(texts)
    for r in rows:
        own = by_text[r.text or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
    kept = Counter(r.text or "" for r in exact_copy_groups(odd).where("kept").collect())
    assert kept == Counter({r.text or "" for r in odd.collect()})  # of the repeated row, too, one stays
    assert exact_copy_groups(empty).count() == 0


def test_exact_copies_equal_sql(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
    assert sorted(map(tuple, exact_copy_documents(spark, tables).collect())) == sorted(con.execute(EXACT_COPIES_SQL).fetchall())
