"""Token operators against the tokenizer library."""

import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from ctrforge.llm.bpe import vocabulary
from ctrforge.llm.codec import encoded_texts
from ctrforge.llm.packing import Statistics, filled_windows, packed_sequences
from ctrforge.llm.prefix_counts import longest_prefix, prefix_counter, tokens_before, with_prefix_counts
from ctrforge.llm.training_order import permuted, read_training_order, write_training_order


library = lru_cache(Tokenizer.from_file)


def ids_of(path, text):
    return library(path).encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_the_library_and_decodes_to_the_text(odd, prose, byte_vocabulary):
    whole = library(byte_vocabulary)
    for docs in (odd, prose):
        rows = encoded_texts(docs, byte_vocabulary).collect()
        assert len(rows) == docs.count()
        for r in rows:
            ids = np.frombuffer(r.ids, "<u4").tolist()
            assert ids == whole.encode(r.text or "", add_special_tokens=False).ids
            assert r.decoded == whole.decode(ids, skip_special_tokens=False) == (r.text or "")


def test_trie_states_equal_the_library_on_random_words(byte_vocabulary):
    draw, source = random.Random(3), vocabulary(byte_vocabulary)
    states = source.states()
    words = {"".join(draw.choice(a) for _ in range(draw.randint(1, 30))) for a in ("ab", "aab", "inging", "théé", "=-") for _ in range(200)}
    for word in sorted(words, key=str.encode):
        if len(source.library.pre_tokenizer.pre_tokenize_str(word)) == 1:
            states.move_to(word.encode())
            assert states.ids() == source.encode(word)


def test_counts_of_all_prefixes(odd, word_vocabulary):
    library = Tokenizer.from_file(word_vocabulary)
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for r in with_prefix_counts(odd, word_vocabulary).collect():
        assert r.n_tokens == count(r.text or "")
    text = "It's we're THEY'LL !!'s a-b 12345 Éa straße\n\nnew line, 日本 end."
    (steps,) = prefix_counter(word_vocabulary).steps([text])
    counts = [count(text[:n]) for n in range(len(text) + 1)]
    assert [tokens_before(steps, n) for n in range(len(text) + 1)] == counts
    for budget in range(counts[-1] + 2):
        assert longest_prefix(steps, budget) == max(n for n, c in enumerate(counts) if c <= budget)


def test_counts_of_prefixes_that_are_rewritten(word_vocabulary):
    library = Tokenizer.from_file(word_vocabulary)
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for text in (
        "cafe\u0301", "un cafe\u0301s!", "日本語のテキスト" * 12 + "か\u3099" + "ひらがな" * 12, "a!<|endoftext|>b<|endoftext|>", "<|endof",
        "İstanbul", "x\u0302\u0301y", "\u1112\u1161\u11ab글", "全角\u3000空白", "it's<|startoftext|>we're", "'re\u0302", "e\u0301<|endoftext|>\u0301e",
    ):
        (steps,) = prefix_counter(word_vocabulary).steps([text])
        assert [tokens_before(steps, n) for n in range(len(text) + 1)] == [count(text[:n]) for n in range(len(text) + 1)], text


@pytest.mark.parametrize("window", [64, 4096])
def test_packing_keeps_every_token_once_and_leaves_no_gap(odd, prose, word_vocabulary, window):
    docs = prose.select("doc_id", "text").union(odd.where("doc_id <> 3").selectExpr("doc_id + 1000000", "text"))
    texts = {r.doc_id: ids_of(word_vocabulary, r.text) + [2] for r in docs.collect()}
    pieces = packed_sequences(docs, word_vocabulary, window).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_doc.keys() == texts.keys()
    for doc, own in by_doc.items():
        joined = b"".join(p.ids for p in sorted(own, key=lambda p: p.start))
        assert np.frombuffer(joined, "<u4").tolist() == texts[doc]
        assert {p.doc_tokens for p in own} == {len(texts[doc])}
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at and p.length * 4 == len(p.ids)
            at += p.length
        assert at <= window
    unfilled = [s for s in by_sequence.values() if sum(p.length for p in s) < window]
    assert len(unfilled) <= 1


@pytest.mark.parametrize("shard_docs", [4096, 40])
def test_windows_hold_neighbours_from_the_whole_corpus(spark, word_vocabulary, shard_docs):
    draw = random.Random(5)
    topics = [
        "river water boat fish bridge stream lake", "music song piano voice dance concert band", "bread milk cheese sugar butter meat salt",
        "court judge law trial crime police prison", "doctor nurse health blood heart pain drug", "school teacher student class book exam lesson",
    ]
    texts = [(t, " ".join(draw.choices(words.split(), k=15))) for t, words in enumerate(topics) for _ in range(40)]
    draw.shuffle(texts)
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string").repartition(4)
    by_sequence, places, sizes = defaultdict(Counter), defaultdict(list), {}
    for p in packed_sequences(docs, word_vocabulary, 160, shard_docs).collect():
        by_sequence[p.sequence_id][texts[p.doc_id][0]] += p.length
        places["sequence", p.sequence_id].append((p.offset, p.length))
        places["document", p.doc_id].append((p.start, p.length))
        sizes[p.doc_id] = p.doc_tokens
    for own in places.values():  # no gap and no token twice
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
    assert all(sum(n for _, n in places["document", doc]) == size for doc, size in sizes.items()) and len(sizes) == len(texts)
    assert sum(sum(c.values()) < 160 for c in by_sequence.values()) <= 2 * len(texts) // shard_docs + 1  # one for each shard
    main = sum(max(c.values()) for c in by_sequence.values())
    assert main >= 0.9 * sum(sum(c.values()) for c in by_sequence.values())


def test_windows_are_filled_by_plain_bm25():
    draw = np.random.default_rng(8)
    documents = [(draw.zipf(1.3, draw.integers(1, 90)) % 300).astype("u2") for _ in range(150)]
    holding = np.bincount(np.concatenate([np.unique(d) for d in documents]), minlength=300)
    statistics = Statistics(np.log1p((150 - holding + 0.5) / (holding + 0.5)), float(np.mean([*map(len, documents)])), 150)
    terms = [np.stack(np.unique(d, return_counts=True)).astype("u2").tobytes() for d in documents]
    pieces = [*filled_windows(np.array([*map(len, documents)]), terms, 256, statistics)]
    left = [len(d) for d in documents]
    assert pieces[0][:3] == (0, 0, left[0])
    for doc, start, length, seed, offset in pieces:
        assert start == len(documents[doc]) - left[doc]
        if offset:
            norm = lambda d: 1.2 * (0.25 + 0.75 * len(documents[d]) / statistics.mean)
            times = lambda d, t: (documents[d] == t).sum()
            score = lambda d: sum(statistics.weight[t] * times(d, t) * 2.2 / (times(d, t) + norm(d)) for t in np.unique(documents[seed]))
            assert score(doc) >= max(score(d) for d in range(150) if left[d]) - 1e-3
        left[doc] -= length
    assert not any(left)


def test_packing_of_repeated_rows_and_of_none(odd, empty, word_vocabulary):
    twice = packed_sequences(odd, word_vocabulary).where("doc_id = 3").collect()
    assert len(twice) == 2 and len({(p.sequence_id, p.offset) for p in twice}) == 2
    assert packed_sequences(empty, word_vocabulary).count() == 0


def test_permutation_gives_each_number_its_own_place():
    for total in (1, 2, 3, 100, 4097):
        places = permuted(np.arange(total), total, key=5)
        assert sorted(places.tolist()) == list(range(total))
    assert permuted(np.arange(4097), 4097, 5).tolist() != permuted(np.arange(4097), 4097, 6).tolist()


def test_training_order_can_be_read_from_any_place(spark, odd, empty, word_vocabulary, tmp_path):
    path = f"file://{tmp_path}/shards"
    index = write_training_order(odd, word_vocabulary, path, length=32, shard=20).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    read = {r.slot: r.ids for r in read_training_order(spark, path, length=32, shard=20).collect()}
    assert read.keys() == {r.slot for r in index}
    for r in index:
        assert r.slot == r.shard * 20 + r.record and zlib.crc32(read[r.slot][: 2 * r.n_tokens]) == r.ids_crc32
    resumed = {r.slot: r.ids for r in read_training_order(spark, path, start=33, length=32, shard=20).collect()}
    assert resumed == {s: i for s, i in read.items() if s >= 33}
    tokens = sum(len(ids_of(word_vocabulary, r.text)) + 1 for r in odd.collect())
    assert sum(r.n_tokens for r in index) == tokens
    assert {d for r in index for d in r.doc_ids} == {r.doc_id for r in odd.collect()}
    assert write_training_order(empty, word_vocabulary, f"file://{tmp_path}/none").count() == 0
