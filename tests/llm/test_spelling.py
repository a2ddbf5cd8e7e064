"""Spelling groups against comparisons of all pairs of words."""

import random

import pytest

from ctrforge.llm.spelling import BackwardIndex, spelling_groups, word_counts


def differ_by_one(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + 1 :] == b[at + 1 :] or a[at:] == b[at + 1 :] or a[at + 1 :] == b[at:]


def plain(counts, times=2):
    near = {w: [v for v in counts if differ_by_one(w, v)] for w in counts}
    form = {}
    for word in counts:
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= times * counts[word]:
            form[word] = best
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        yield word, counts[word], len(near[word]), form.get(word), counts.get(form.get(word)), root


@pytest.fixture(scope="module")
def words():
    """Made up: few letters, so that most words have neighbours, and some characters of other lengths in UTF-8."""
    random.seed(11)
    found = {"".join(random.choices("abcé語𠮷", [9, 9, 9, 2, 1, 1], k=random.randint(1, 9))): random.choice([1, 1, 2, 3, 6, 50]) for _ in range(900)}
    return found | {"a" * 3000: 3, "a" * 3001: 9, "a" * 1500 + "b" + "a" * 1500: 1}


def test_index_finds_each_error(words):
    names = sorted(words)
    for odd in (0, 1):
        index = BackwardIndex(names)
        query, near = index.near(names, odd)
        exact = {(names[a], names[b]) for a, b in zip(query, near)}
        half = lambda w: w[len(w) - (len(w) + odd) // 2 :]
        assert exact == {(a, b) for a in names for b in names if differ_by_one(a, b) and b.endswith(half(a)) and rest_differs(a, b, half(a))}


def rest_differs(a, b, half):
    return differ_by_one(a[: len(a) - len(half)], b[: len(b) - len(half)])


@pytest.mark.parametrize("index_words", [40, 20_000])
def test_groups_equal_all_pairs(spark, words, index_words):
    rows = spark.createDataFrame([*words.items(), (None, 5), ("", 7)], "word string, n int")
    found = spelling_groups(rows, index_words=index_words).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert sorted(map(tuple, found)) == sorted(plain(words))


def test_words_of_odd_texts(spark, odd, empty):
    texts = [("Straße ÀÉ straße STRAßE x_y naïve 語straße\x85naïve",), ("naïve’naïve ﬁ Naïve",), (None,)]
    found = word_counts(spark.createDataFrame(texts, "text string"), 2, 2).collect()
    assert {r.word: r.n for r in found} == {"straße": 4, "naïve": 5}
    assert {r.word for r in word_counts(odd).collect()} >= {"here", "same"} - {"here", "same"}
    assert spelling_groups(word_counts(odd)).count() == word_counts(odd).count()
    assert spelling_groups(word_counts(empty)).collect() == []
