"""Surrogates for personal data: keyed, of the same form, and never shared.

A detected value is read as a number over the characters its form allows (a
digit for a digit, a vowel for a vowel, ...).  The key puts all values of that
form in a secret cyclic order and each value is replaced by the next one.  So a
value always gets the same surrogate, in every document and on every executor,
two values never get the same one, and no value stays as it is.  Given names
come from a list for their script and gender; other names keep their pattern
and move past results that are on a list.

A capital letter alone makes no surname.  After a title, names are certain.
After a listed given name, the text itself has to speak for a surname: see
:meth:`Surrogates.people`.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Given names by script and gender, used as surrogates for each other.
GIVEN_NAMES = {
    ("latin", "f"): (
        "Alice Amanda Amélie Andrea Angela Anna Anne Barbara Birgit Camille Carla Carmen Catherine Claire Clara Claudia Elena Elizabeth "
        "Emily Emma Eva Greta Hanna Heike Helen Ines Isabel Jennifer Jessica Julia Karen Karin Katharina Laura Linda Lisa Lucia Margaret "
        "Maria Marie Marta Mary Michelle Monika Nancy Nathalie Nicole Nora Patricia Paula Petra Pilar Sabine Sandra Sarah Sofia Sophie "
        "Stephanie Susan Susanne Ursula"
    ).split(),
    ("latin", "m"): (
        "Adam Albert Alejandro Andreas Andrew Antonio Bruno Carlos Charles Christian Daniel David Diego Edward Emil Felix Fernando Francisco "
        "George Hans Hugo Jacques James Javier Jean John Jonas Jorge Joseph José Juan Jürgen Kevin Klaus Leo Louis Lucas Luis Manuel Marco Martin "
        "Matthew Michael Miguel Nicolas Oscar Pablo Patrick Paul Pedro Peter Philippe Pierre Richard Robert Simon Stefan Steven Thomas "
        "Uwe Wolfgang"
    ).split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга Софья Юлия".split(),
    ("cyrillic", "m"): "Андрей Борис Виктор Иван Максим Никита Олег Павел Роман Юрий".split(),
}
TITLES = {
    "f": "Mrs Ms Miss Frau Madame Mme Señora г-жа".split(),
    "m": "Mr Herr Herrn Monsieur Señor Sir г-н".split(),
    "": "Dr Prof Doctor Professor Doktor Docteur Professeur Doctora Profesor Profesora".split(),
}
#: Words after a given name that make it a place or an institution.
PLACES = set("Street Road Avenue Square Station Airport University College School Church Hospital Island River Bay Beach Park Bridge Day County City Town Lake".split())
#: A name after one of these is that of a place.
BEFORE_PLACES = re.compile(r"(?<!\w)(?:San|Santa|Santo|Saint|St\.?|Port|Fort|Lake|Mount|Cape|Los|Las|Rio) [^\W\d_]+")
#: Words before a noun: a capitalised word that follows one somewhere in the text is no surname.
ARTICLES = "the a an this every der die das den dem des ein eine einen einem einer eines le la les un une des du el los las una al del".split()
#: Words that show a German text, where every noun has a capital.
GERMAN = re.compile(r"(?<!\w)(?:und|der|das|ist|nicht|ein|eine|mit|weil)(?!\w)")
#: Characters that can stand for each other.
ALPHABETS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àâéèêëîïôùûáíóú", "äöü",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
]
#: Country codes of phone numbers.
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
RESERVED = ("example.com", "example.org", "example.net")

EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]*\w@\w[\w-]*(?:\.\w[\w-]*)+")
NUMBER = re.compile(
    r"(?P<phone>\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
    r"|\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<![\w.+-])(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])[2-9]\d\d[ .-]\d{4}(?![\w-]|\.\d)"  # North America
    r"|(?<![\w.+-])0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})(?![\w-]|[ .]\d)"  # France
    r"|(?<![\w.+-])0[1-9]\d{1,3}[ /-]\d{5,8}(?![\w-]|\.\d))"  # Germany
    r"|(?<![\d.])(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?![\d]|\.\d)"
    r"|(?<!\d)(?P<card>\d{4}(?:[ -]?\d{4}){3}(?:[ -]?\d{3})?|3\d{3}[ -]?\d{6}[ -]?\d{4,5})(?!\d)"
    r"|(?<!\d)(?P<ssn>\d{3}-\d{2}-\d{4})(?!\d)"
)
#: Issuer ranges by the number of digits.
CARD = re.compile(r"(?:[3-6]\d{3}|222[1-9]|22[3-9]\d|2[3-6]\d\d|27[01]\d|2720)\d{12}|3[47]\d{13}|3(?:0[0-5]|[689]\d)\d{11}|[56]\d{18}")
SECRET = re.compile(r"[=:]\s{0,3}[\"']?([\w+/-]{16,}=*)")
SECRET_NAME = re.compile(r"(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)[\"']?\s{0,3}$", re.I)
_TITLE = "(?:" + "|".join(t for titles in TITLES.values() for t in titles) + ")"
_NAME = rf"(?!{_TITLE}(?!\w))([^\W\d_a-zа-я][^\W\d_]+)"
PERSON = re.compile(rf"(?<!\w)({_TITLE})\.? (?:{_TITLE}\.? )*{_NAME}(?: {_NAME})?")
LISTED = [n for names in GIVEN_NAMES.values() for n in names]


@lru_cache(maxsize=10_000)
def alphabet(char: str) -> str:
    """The characters that can stand for a lower-case one: a list above, or letters near it in its script."""
    if found := next((a for a in ALPHABETS if char in a), None):
        return found
    fits = lambda c: c.isalpha() and c.lower() == c and len(c.upper()) == 1 and c.upper().lower() == c
    begin = ord(char) & ~63
    near = "".join(c for c in map(chr, range(begin, begin + 64)) if fits(c) and not any(c in a for a in ALPHABETS))
    return near if char in near else char


class Surrogates:
    """Replaces values under one key."""

    def __init__(self, key: str):
        self.key = blake2b(key.encode(), digest_size=32).digest()
        self.gender = {t: g for g, titles in TITLES.items() for t in titles}
        self.listed = {n.lower() for names in GIVEN_NAMES.values() for n in names}
        self.replaced = lru_cache(maxsize=100_000)(self._replaced)

    def _rounds(self, form: str, value: int, bits: int, turns: range) -> int:
        left, right = value >> bits, value & (1 << bits) - 1
        if turns.step < 0:
            left, right = right, left
        for turn in turns:
            seed = b"%d|%d|%s" % (turn, right, form.encode())
            mixed = int.from_bytes(blake2b(seed, key=self.key, digest_size=(bits + 7) // 8).digest(), "little")
            left, right = right, left ^ (mixed & (1 << bits) - 1)
        if turns.step < 0:
            left, right = right, left
        return left << bits | right

    def next(self, form: str, value: int, total: int) -> int:
        """The value after ``value`` in the secret cyclic order of 0 to ``total`` - 1."""
        bits = max(1, (total.bit_length() + 1) // 2)

        def walk(value: int, turns: range) -> int:
            value = self._rounds(form, value, bits, turns)
            while value >= total:
                value = self._rounds(form, value, bits, turns)
            return value

        return walk((walk(value, range(6)) + 1) % total, range(5, -1, -1))

    def characters(self, kind: str, text: str, hexadecimal: bool = False) -> str:
        """Another text of the same form; capitals stay capitals and other characters stay."""
        lower = text.lower()
        if len(lower) != len(text):
            lower = text
        sets = ["0123456789abcdef"] * len(lower) if hexadecimal else [*map(alphabet, lower)]
        value, total = 0, 1
        for char, allowed in zip(lower, sets):
            value, total = value * len(allowed) + allowed.index(char), total * len(allowed)
        if total == 1:
            return text
        found, out = self.next(f"{kind}|{'|'.join(sets)}", value, total), []
        for allowed in reversed(sets):
            found, at = divmod(found, len(allowed))
            out.append(allowed[at])
        capital = text.isupper()
        return "".join(c.upper() if capital or t.isupper() else c for c, t in zip(reversed(out), text))

    def _ip(self, value: str) -> str:
        ranges = [((0, 10), (10, 90), (100, 156))[len(part) - 1] for part in value.split(".")]
        number, total = 0, 1
        for part, (low, n) in zip(value.split("."), ranges):
            number, total = number * n + int(part) - low, total * n
        number, out = self.next(f"ip|{ranges}", number, total), []
        for low, n in reversed(ranges):
            number, at = divmod(number, n)
            out.append(str(low + at))
        return ".".join(reversed(out))

    def _card(self, value: str) -> str:
        digits = value.replace(" ", "").replace("-", "")
        kept = {"2": 4, "3": 2}.get(digits[0], 1)  # the issuer's range
        body = digits[:kept] + self.characters("card", digits[kept:-1])
        found = iter(body + str(-luhn(body + "0") % 10))
        return "".join(next(found) if c.isdigit() else c for c in value)

    def _phone(self, value: str) -> str:
        """Only the digits after country code and trunk prefix count, however they are written."""
        digits = re.sub(r"[^\d+]", "", value)
        country = COUNTRY.match(digits)
        if country:
            kept = len(country[0]) - 1
            kept += digits[kept + 1] == "0"  # as in +44 (0)20
        else:
            kept = int(digits[0] == "0" or len(digits) == 11 and digits[0] == "1")
        digits = digits.lstrip("+")
        found = iter(digits[:kept] + self.characters("phone", digits[kept:]))
        return "".join(next(found) if c.isdigit() else c for c in value)

    def _name(self, value: str) -> str:
        """One surrogate for a name, whether it is a given or a family name."""
        for names in GIVEN_NAMES.values():
            lower = [n.lower() for n in names]
            if value.lower() in lower:
                found = names[self.next(f"given|{names[0]}", lower.index(value.lower()), len(names))]
                return found.upper() if value.isupper() else found
        last = value[-1] if value[-1].lower() != value[-1].upper() else ""  # it often tells the gender
        other = lambda name: self.characters("name", name[: len(name) - len(last)]) + last
        found = other(value)
        while found.lower() in self.listed:  # listed names only stand for each other
            found = other(found)
        return found

    def _email(self, value: str) -> str:
        name, _, domain = value.rpartition("@")
        kept = next((r for r in RESERVED if domain.lower().endswith("." + r) or domain.lower() == r), "")
        own = domain[: len(domain) - len(kept)]
        return self.characters("email", f"{name}@{own}") + (domain[len(own) :] if kept else ".example")

    def _replaced(self, kind: str, value: str) -> str:
        if kind in ("ip", "card", "email"):
            return getattr(self, f"_{kind}")(value)
        if kind == "secret":
            plain = re.compile("[0-9a-f]+|[0-9A-F]+").fullmatch
            found = self.characters(kind, value, hexadecimal=plain(value) is not None)
            while plain(found) and not plain(value):  # those belong to hexadecimal values
                found = self.characters(kind, found)
            return found
        if kind == "phone":
            return self._phone(value)
        if kind in ("f", "m", "", "family"):
            return self._name(value)
        return self.characters(kind, value)

    def people(self, text: str) -> dict[str, str]:
        """The names in a text, each with the gender of a title before it or ``family``.

        A capitalised word after a listed given name is a surname unless the
        text also has it in lower case or after an article, it names a place, or
        the given name itself follows a capitalised word ("San Diego County").
        In German, where nouns have capitals, the two have to occur together
        more than once.
        """
        people: dict[str, str] = {}
        if any(title in text for title in self.gender):
            for m in PERSON.finditer(text):
                if m[3]:
                    people.setdefault(m[2], self.gender[m[1]])
                people.setdefault(m[3] or m[2], "family")
        given = [name for name in LISTED if name + " " in text]
        if not given:
            return people
        pairs = re.findall(rf"(?<!\w)(?<!-)({'|'.join(given)}) ([^\W\d_a-zа-я][^\W\d_]+)(?!\w)", BEFORE_PLACES.sub("", text))
        least = 2 if GERMAN.search(text) else 1
        for (name, surname), times in Counter(pairs).items():
            if times < least or not surname[0].isupper() or surname in PLACES:
                continue
            noun = re.compile(rf"(?<!\w)(?:(?:{'|'.join(ARTICLES)}) {surname}|(?-i:{surname.lower()}))(?!\w)", re.I)
            if not noun.search(text):
                people.setdefault(name, "")
                people.setdefault(surname, "family")
        return people

    def find(self, text: str) -> list[tuple[int, int, str]]:
        """(begin, end, kind) of the personal data in a text, in order and without overlap."""
        found = [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)] if "@" in text else []
        for m in NUMBER.finditer(text):
            if m.lastgroup == "ip" and any(int(p) > 255 or str(int(p)) != p for p in m[0].split(".")):
                continue
            if m.lastgroup == "card" and (not CARD.fullmatch(digits := re.sub(r"\D", "", m[0])) or luhn(digits) % 10):
                continue
            found.append((m.start(), m.end(), m.lastgroup))
        for m in SECRET.finditer(text):
            if SECRET_NAME.search(text, max(0, m.start() - 20), m.start()):
                found.append((m.start(1), m.end(1), "secret"))
        people = self.people(text)
        if people:  # later mentions without a title belong to the same person
            names = re.compile(r"(?<!\w)(?:" + "|".join(sorted(map(re.escape, people), reverse=True)) + r")(?!\w)")
            found += [(m.start(), m.end(), people[m[0]]) for m in names.finditer(text)]
        clear, end = [], 0
        for entity in sorted(found):
            if entity[0] >= end:
                clear.append(entity)
                end = entity[1]
        return clear

    def rewrite(self, text: str | None) -> tuple[str | None, list[dict]]:
        """The text with surrogates, and where they stand in it."""
        if not text:
            return text, []
        out, at, size, places = [], 0, 0, []
        for begin, end, kind in self.find(text):
            new = self.replaced(kind, text[begin:end])
            if new == text[begin:end]:  # no letter or digit that could change
                continue
            out += [text[at:begin], new]
            size += begin - at
            mark = int.from_bytes(blake2b(text[begin:end].encode(), key=self.key, digest_size=8).digest(), "little", signed=True)
            places.append({"kind": "name" if kind in ("f", "m", "", "family") else kind, "start": size, "length": len(new), "mark": mark})
            size, at = size + len(new), end
        return "".join(out) + text[at:], places


def luhn(digits: str) -> int:
    """Luhn's sum, which is a multiple of ten for valid card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])


@lru_cache(maxsize=4)
def _surrogates(key: str) -> Surrogates:
    return Surrogates(key)


def with_surrogates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in the column ``text`` and add ``replaced``.

    Finds e-mail and IPv4 addresses, phone, card and social security numbers,
    secrets after a name such as "token =", names after a title, and listed given
    names before a surname.  Phone numbers without a country code are found in
    the North American, French and German forms.
    ``replaced`` lists kind, start and length of each surrogate in the new
    text, and ``mark``, a keyed digest that tells values apart without showing
    them.  A null text stays null with an empty list.  All rows and other
    columns stay; a column named replaced is overwritten.
    """
    docs = docs.drop("replaced")
    place = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32()), ("mark", pa.int64())])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _surrogates(key)
        for part in parts:
            for at in range(0, part.num_rows, 1000):
                rows = part.slice(at, 1000)
                new = [found.rewrite(t.as_py()) for t in rows.column(text)]
                columns = [pa.array([n[0] for n in new], pa.string()) if name == text else column for name, column in zip(rows.schema.names, rows.columns)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([n[1] for n in new], pa.list_(place))], names=[*rows.schema.names, "replaced"])

    schema = docs.withColumn("replaced", F.lit(None).cast("array<struct<kind:string,start:int,length:int,mark:bigint>>")).schema
    return docs.mapInArrow(run, schema)


def shared_surrogates(found: DataFrame, text: str = "text") -> DataFrame:
    """Surrogates in a result of :func:`with_surrogates` that stand for more than one value: (kind, surrogate, values).

    The result is empty if all values stayed distinct.
    """
    each = found.select(text, F.explode("replaced").alias("of"))
    surrogate = F.substring(F.col(text), F.col("of.start") + 1, F.col("of.length"))
    pairs = each.select("of.kind", surrogate.alias("surrogate"), "of.mark").distinct()
    return pairs.groupBy("kind", "surrogate").agg(F.count("*").alias("values")).where("values > 1")
