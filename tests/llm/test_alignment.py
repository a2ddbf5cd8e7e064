"""Aligned tokens and their counts against every pair of whole-text tokens."""

import hashlib
import os
from collections import Counter

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ctrforge.llm.alignment import Aligner, with_link_counts
from ctrforge.llm.queries import aligned_documents


def token_bytes(text, a, b):
    """(id, bytes) of the tokens of whole texts, by the libraries alone."""
    direct = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 172 or 174 <= c]
    symbol = {chr(c): c for c in direct} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in direct)}
    left = [(i, bytes(symbol[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    whole = (" " + text).encode()
    same = b"".join(x for _, x in left) == b"".join(x for _, x in right) == whole
    return (left, right) if same else ([], [])


def plain(rows, byte_level, pieces):
    """The expected rows of (doc_id, text) rows."""
    a, b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
    a.encode_special_tokens = True
    found, counts = [], Counter()
    for doc, text in rows:
        left, right = token_bytes(text, a, b) if text else ([], [])
        links, groups, at_b, begin_b, open_a, open_b, end_a = [], [], 0, 0, [], [], 0
        for i, raw in left:
            begin_a, end_a = end_a, end_a + len(raw)
            open_a.append(str(i))
            while at_b < len(right):
                end_b = begin_b + len(right[at_b][1])
                links.append((i, right[at_b][0]))
                if end_b > end_a:
                    break
                open_b.append(str(right[at_b][0]))
                at_b, begin_b = at_b + 1, end_b
                if end_b == end_a:
                    groups.append(f"{','.join(open_a)}|{','.join(open_b)}")
                    open_a, open_b = [], []
                    break
        counts.update(links)
        found.append((doc, len(left), len(right), groups, links))
    most = Counter()
    for (_, right), n in counts.items():
        most[right] = max(most[right], n)
    return [
        (doc, n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc, n_a, n_b, groups, links in found
    ]


def _files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_documents_equal_whole_texts(spark, prose):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(r.doc_id, r.text) for r in prose.select("doc_id", "text").collect()]
    assert sorted(map(tuple, aligned_documents(spark, tables).collect())) == sorted(plain(rows, *_files()))


def test_odd_rows(spark, odd, empty):
    #: Made up: a piece mark that a vocabulary reads as a space, split characters, strings of special tokens.
    texts = ["a▁b and more", "日本𠮷 é 𠮷𠮷", " <s> <0x41> <|endoftext|> ", " x　 y\x85z \x1c q", "  two  spaces ", "\n", "\x00"]
    rows = odd.select("doc_id", "text", "lang").union(spark.createDataFrame([(90 + i, t, None) for i, t in enumerate(texts)], "a long, b string, c string"))
    found = with_link_counts(rows, *_files(), F.col("groups"), F.lit(None).cast("int").alias("none")).drop("none")
    found = [(r.doc_id, r.n_a, r.n_b, r.groups.count(";") + bool(r.groups), r.n_links, r.n_best, r.count_sum,
              hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "") for r in found.collect()]
    assert sorted(found) == sorted(plain([(r.doc_id, r.text) for r in rows.collect()], *_files()))
    assert with_link_counts(empty, *_files()).collect() == []


def test_long_texts_in_blocks(monkeypatch):
    import ctrforge.llm.alignment as alignment

    texts = ["word and 𠮷 more  words, " * 40, None, "x" * 300]
    whole = Aligner(*_files()).align(texts)
    monkeypatch.setattr(alignment, "batches", lambda texts, cut, known=alignment.batches: known(texts, cut, size=50))
    assert Aligner(*_files()).align(texts) == whole
