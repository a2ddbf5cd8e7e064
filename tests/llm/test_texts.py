"""Quality rules, shards, surrogates and languages."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ctrforge.llm import language, sharding
from ctrforge.llm.quality_rules import POLICIES, RULES, fails, measure, quality_ledger, rule_effects
from ctrforge.llm.surrogates import GIVEN_NAMES, Surrogates, luhn, shared_surrogates, with_surrogates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered |= set(range(i, i + 5))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_counts(odd, prose):
    for r in odd.collect() + prose.collect():
        m = measure(r.text)
        assert (m[0], m[1], m[2], m[4], m[5]) == plain_measures(r.text)


def test_policies_and_rule_effects_read_the_same_bits(odd, prose, empty):
    docs = prose.select("doc_id", "text").union(odd.select("doc_id", "text"))
    ledger = quality_ledger(docs).cache()
    assert ledger.count() == docs.count()
    failed = [[name for i, name in enumerate(RULES) if r.failures >> i & 1] for r in ledger.collect()]
    assert ledger.where(fails("base")).count() == sum(bool(set(f) & set(POLICIES["base"])) for f in failed)
    for r in rule_effects(ledger, "v1").collect():
        assert r.failed == sum(r.rule in f for f in failed) and r.rejected_alone == sum(f == [r.rule] for f in failed)
    assert quality_ledger(empty).count() == 0


def test_word_lengths_count_only_where_spaces_part_words(spark):
    clean = ["\n".join(f"{n}番目の文章には単語の間に空白がないので一行がとても長く見えます。" for n in range(12)), "\n".join(f"ข้อความภาษาไทยไม่มีช่องว่างระหว่างคำในประโยค{n}" for n in range(12))]
    junk = " ".join(f"{n}" + "x" * 40 for n in range(12))
    docs = spark.createDataFrame(list(enumerate([*clean, junk])), "doc_id long, text string")
    assert [r.failures for r in quality_ledger(docs).orderBy("doc_id").collect()] == [0, 0, 1 << list(RULES).index("long_or_short_words")]


def test_shards_are_even_and_slots_have_no_gap(odd, prose, empty):
    docs = prose.select("doc_id", "text").union(odd.select("doc_id", "text")).withColumn("shard", F.lit("own"))
    rows = sharding.assign_shards(docs, shards=6).collect()
    assert len(rows) == docs.count()
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    assert sharding.assign_shards(empty).count() == 0


def test_overfull_ranges_are_divided(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 10)
    monkeypatch.setattr(sharding, "RANGES_PER_SHARD", 1)
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    slots = defaultdict(list)
    for r in sharding.assign_shards(docs, shards=4).collect():
        slots[r.shard].append(r.slot)
    assert len(slots) == 4 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.3 * min(map(len, slots.values()))


#: Made up for the test: none of these belongs to a person.
PRIVATE = (
    'Frau Anna Berg (anna.b7@mail3.example.com, +1 (743) 555-3824) wrote. Anna Berg has 4111 1111 1111 1111 and '
    '227.5.221.1, token = "681c09b8e90e7e8c9575180f595f646cf2969054", again 227.5.221.1. Order 9213 or 1234567890123456.'
)


def test_surrogates_keep_form_and_identity(spark, odd, empty):
    (row,) = with_surrogates(spark.createDataFrame([(1, PRIVATE)], "doc_id long, text string"), "key").collect()
    for private in ("Anna", "Berg", "anna.b7", "555-3824", "4111 1111", "227.5.221.1", "681c09b8"):
        assert private not in row.text
    parts = defaultdict(list)
    for e in row.replaced:
        parts[e.kind].append(row.text[e.start : e.start + e.length])
    assert parts["ip"][0] == parts["ip"][1] and re.fullmatch(r"\d{3}\.\d\.\d{3}\.\d", parts["ip"][0])
    assert parts["name"][:2] == parts["name"][2:] and parts["name"][0] in GIVEN_NAMES["latin", "f"]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", parts["phone"][0])
    assert luhn(parts["card"][0].replace(" ", "")) % 10 == 0 and re.fullmatch("[0-9a-f]{40}", parts["secret"][0])
    assert parts["email"][0].endswith(".example.com") and "Order 9213 or 1234567890123456." in row.text
    assert [r.text for r in with_surrogates(odd, "key").collect()] == [r.text for r in odd.collect()]
    assert with_surrogates(empty, "key").count() == 0


def test_common_forms_of_personal_data_are_found():
    find = Surrogates("key").find
    # made up for the test: none of these belongs to a person
    for text in (
        "(743) 555-3824", "743-555-3824", "01 23 45 67 89", "+33 1 23 45 67 89", "+1 743 555 3824", "030 1234567",
        "3782 822463 10005", "2223003122003222", "5555 5555 5555 4444",
    ):
        assert [(a, b) for a, b, _ in find(f"Say {text} now.")] == [(4, 4 + len(text))], text
    for text, names in {
        "Then Maria Lopez came": ["Maria", "Lopez"], "ask Dr. Weber": ["Weber"], "Frau Prof. Dr. Anna Berg": ["Anna", "Berg"],
        "John Smith met Juan Garcia": ["John", "Smith", "Juan", "Garcia"], "Anna Berg und Uwe. Anna Berg ist da": ["Anna", "Berg"] * 2,
    }.items():
        assert [text[a:b] for a, b, _ in find(text)] == names
    for text in (
        "in 2023-555-38241", "ISBN 978-3-16-148410-0", "on 01 23 45", "3782 822463 10006", "2120003122003222", "v0.12.345",
        "at Sofia Airport", "Maria came", "Maria était là", "the Dr said", "in San Diego County", "weil Anna Kuchen mag. Der Kuchen ist gut",
        "weil Anna Kuchen mag", "with Maria Cake and the cake",
    ):
        assert not find(f"Say {text} now."), text


def test_surrogates_are_distinct_and_never_the_value_itself():
    found = Surrogates("key")
    for kind, values in {
        "ip": [f"10.0.{a}.{b}" for a in range(10) for b in range(10)], "family": [a + b + c for a in "BDKL" for b in "aeio" for c in "nrst"],
        "phone": [f"+1 (555) 010-00{n:02}" for n in range(100)], "f": ["Anna", "Alice", "Emma", "Nilla"],
    }.items():
        new = [found.replaced(kind, v) for v in values]
        assert len(set(new)) == len(values) and not any(a == b for a, b in zip(new, values))


def test_shared_surrogates_are_told(spark):
    # made up for the test: none of these belongs to a person
    texts = [f"Mr {a}{b}l called +1 743 555 {n:04}" for n, (a, b) in enumerate((a, b) for a in "BDPKT" for b in "aeiou")]
    found = with_surrogates(spark.createDataFrame([*enumerate(texts + texts[:5])], "doc_id long, text string"), "key")
    assert shared_surrogates(found).count() == 0
    same = found.withColumn("text", F.regexp_replace("text", r"\+1 .*$", "+1 743 555 0000"))
    assert [(r.kind, r["values"]) for r in shared_surrogates(same).collect()] == [("phone", 25)]


def test_one_value_has_one_surrogate_however_it_is_written():
    # made up for the test: none of these belongs to a person
    found = Surrogates("key")
    digits = lambda v: re.sub(r"\D", "", found.replaced("phone", v))[-9:]
    assert len({digits(v) for v in ("+1 743 555 3824", "+1 (743) 555-3824", "+17435553824", "(743) 555-3824")}) == 1
    assert len({digits(v) for v in ("+33 1 23 45 67 89", "+33123456789", "01 23 45 67 89")}) == 1
    assert len({found.replaced(kind, "Paul") for kind in ("m", "f", "family")}) == 1
    names = ["Adam", "Emma", *(a + b + c + "l" for a in "BDPKT" for b in "aeiou" for c in "aeiou")]
    assert len({found.replaced("family", n) for n in names}) == len(names)
    for text in ("Mr Παπαδόπουλος", "Mr محمد", "Mr 李明", "Mr 김철수"):
        new, places = found.rewrite(text)
        assert places and new != text and len(new) == len(text)


@pytest.fixture(scope="module")
def model(prose):
    return language.train(prose.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2))


def test_languages_of_held_out_documents(prose, odd, empty, model):
    held_out = prose.where((F.crc32(F.col("doc_id").cast("string")) % 4 == 2) & F.col("lang").isNotNull())
    rows = language.with_language(held_out, model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.9 * len(rows)
    found = {r.doc_id: r for r in language.with_language(odd, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.with_language(empty, model).count() == 0


def test_small_languages_stay_in_the_model(spark):
    rows = [(f"the river and the {'abcdefgh'[i % 8]}{'klmnop'[i % 6]}a stone{'xyz'[i % 3]} {i}", "large") for i in range(3000)]
    rows += [(f"vuqqi wujju {i}", "small") for i in range(3)]
    small = language.train(spark.createDataFrame(rows, "text string, lang string"), rows=30, words=5, grams=20)
    assert [p[0] for p in small.predict(["wujju vuqqi", "the river"])] == ["small", "large"]


def test_unseen_words_back_off_to_shorter_pieces(spark):
    rows = [("abc abd abe", "x"), ("zyx zyw zyv", "y")] * 5
    small = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert [p[0] for p in small.predict(["abq", "qqzy", "zyq abz abe", "...", "½ ²", "½ab"])] == ["x", "y", "x", "und", "und", "x"]
    nothing = language.train(spark.createDataFrame([], "text string, lang string"))
    assert nothing.predict(["abc"]) == [("und", 0.0)]
