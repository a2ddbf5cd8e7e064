"""Byte-pair encoding from the last-token states of shared prefixes.

The greedy merges of byte-pair encoding have a useful property: cut an encoding
after any token and what stands before the cut is the encoding of its own
bytes.  So the encoding of a prefix is fully described by its last token and by
the state where that token starts.  :class:`PrefixStates` keeps these states
for the path from the root of a word trie to the current node.  Visiting words
in byte order is a depth-first traversal of that trie: a word reuses the states
of the prefix it shares with the word before and only adds its own bytes.

Vocabularies are read from tokenizer ``.json`` files; the models are never
trained here.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Characters whose lower case and composed form are the same in every Unicode version.
PLAIN = r"!-~À-ÖØ-öø-ÿ"
LETTER = r"A-Za-zÀ-ÖØ-öø-ÿ"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, and its byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenEnds:
    """Finds which token ends a prefix, by the last bytes of the prefix."""

    TAIL = 5

    def __init__(self, tokens: dict[bytes, int]):
        self.tokens = tokens
        self.known: dict[bytes, tuple] = {}
        self.longer: dict[bytes, set[int]] = {}
        for raw in tokens:
            if len(raw) > self.TAIL:
                self.longer.setdefault(raw[-self.TAIL :], set()).add(len(raw))

    def _options(self, tail: bytes) -> tuple:
        """Lengths of longer tokens with this tail, and the tokens inside the tail."""
        inside = [(n, self.tokens[tail[-n:]]) for n in range(len(tail), 0, -1) if tail[-n:] in self.tokens]
        if len(self.known) > 500_000:
            self.known.clear()
        self.known[tail] = found = (sorted(self.longer.get(tail, ()), reverse=True), inside)
        return found

    def find(self, states: PrefixStates, end: int) -> tuple[int, int]:
        """The one token that fits the state at its start, and that start."""
        word, last, kept = states.word, states.last, states.kept.get
        tail = word[end - self.TAIL if end > self.TAIL else 0 : end]
        longer, inside = self.known.get(tail) or self._options(tail)
        for size in longer:
            if size <= end and (token := self.tokens.get(word[end - size : end])) is not None:
                start = end - size
                if not start or states.stays(last[start], token):
                    return token, start
        for size, token in inside:
            if size == end:
                return token, 0
            keeps = kept(last[end - size] << 17 | token)
            if keeps or keeps is None and states.stays(last[end - size], token):
                return token, end - size
        raise ValueError("the vocabulary lacks a byte")


class PrefixStates:
    """Last-token states of the prefixes of one word after another.

    ``inner`` and ``final`` map byte strings to token ids: tokens inside a word
    and tokens that end it.  They are the same map for vocabularies without an
    end-of-word suffix.
    """

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str = ""):
        symbols = byte_symbols()
        raw = lambda s: bytes(symbols[c] for c in s)
        ends = (lambda s: s.endswith(suffix)) if suffix else (lambda s: False)
        self.inner = {raw(s): i for s, i in vocab.items() if not ends(s)}
        self.final = {raw(s[: -len(suffix)]): i for s, i in vocab.items() if ends(s)} if suffix else self.inner
        self.inner_ends, self.final_ends = TokenEnds(self.inner), TokenEnds(self.final)
        self.rank, self.born = {}, {}
        parts = {}
        for at, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.rank[a, b] = at
            if whole not in self.born:
                self.born[whole], parts[whole] = at, (a, b)
        self.parts = parts
        self.kept: dict[int, bool] = {}
        self.word, self.last, self.count, self.begin = b"", [-1], [0], [0]

    def _edge(self, token: int, side: int) -> list[int]:
        """The pieces that stood at one edge of a token while it was merged, smallest first."""
        edge = [token]
        while edge[-1] in self.parts:
            edge.append(self.parts[edge[-1]][side])
        return edge[::-1]

    def stays(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two neighbouring tokens alone.

        Both tokens grow merge by merge, lowest rank first and leftmost on a
        tie.  The border falls if the two pieces that touch it merge before
        either of them grows.
        """
        if (known := self.kept.get(left << 17 | right)) is not None:
            return known
        a, b, i, j, never = self._edge(left, 1), self._edge(right, 0), 0, 0, 1 << 60
        while True:
            grows_left = self.born[a[i + 1]] if i + 1 < len(a) else never
            grows_right = self.born[b[j + 1]] if j + 1 < len(b) else never
            across = self.rank.get((a[i], b[j]), never)
            if across < grows_left and across <= grows_right:
                answer = False
                break
            if grows_left == grows_right == never:
                answer = True
                break
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1
        if len(self.kept) > 1_000_000:
            self.kept.clear()
        self.kept[left << 17 | right] = answer
        return answer

    def move_to(self, word: bytes) -> int:
        """Go to a word's node; return how many bytes it shares with the word before."""
        before, last, count, begin = self.word, self.last, self.count, self.begin
        shared, most = 0, min(len(before), len(word))
        while shared < most and before[shared] == word[shared]:
            shared += 1
        del last[shared + 1 :], count[shared + 1 :], begin[shared + 1 :]
        self.word, find = word, self.inner_ends.find
        for end in range(shared + 1, len(word) + 1):
            token, start = find(self, end)
            last.append(token)
            begin.append(start)
            count.append(count[start] + 1)
        return shared

    def closing(self, end: int) -> tuple[int, int]:
        """Token that ends the word ``self.word[:end]``, and where that token starts."""
        if self.final is self.inner:
            return self.last[end], self.begin[end]
        return self.final_ends.find(self, end)

    def ids(self) -> list[int]:
        """Token ids of the current word."""
        if not self.word:
            return []
        token, at = self.closing(len(self.word))
        found = [token]
        while at:
            found.append(self.last[at])
            at = self.begin[at]
        return found[::-1]


class Vocabulary:
    """A tokenizer file: the library's tokenizer for rare text, our states for the rest."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.vocab, self.merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.suffix = spec["model"].get("end_of_word_suffix") or ""
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.size = 1 + max([*self.vocab.values(), *(t["id"] for t in spec["added_tokens"])])
        self.added = {t["id"]: t["content"] for t in spec["added_tokens"]}

    def states(self) -> PrefixStates:
        return PrefixStates(self.vocab, self.merges, self.suffix)

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a file, loaded once in each process."""
    return Vocabulary(path)


def batches(texts: Iterable[str | None], cut: re.Pattern, size: int = 1 << 22) -> Iterator[list[tuple[int, str]]]:
    """Lists of (position of the text, part of it) that hold about ``size`` characters each.

    Longer texts are divided where ``cut`` matches, so that no list grows with
    the length of a text.  A null counts as an empty text.
    """
    held, chars = [], 0
    for at, text in enumerate(texts):
        text, begin = text or "", 0
        while len(text) - begin > size and (found := cut.search(text, begin + size)):
            yield [*held, (at, text[begin : found.start()])]
            held, chars, begin = [], 0, found.start()
        held.append((at, text[begin:] if begin else text))
        chars += len(text) - begin
        if chars >= size:
            yield held
            held, chars = [], 0
    if held:
        yield held


class Remembered(dict):
    """What is known of pieces of text.  It is emptied when it holds over ``most`` characters."""

    def __init__(self, most: int = 12_000_000):
        self.most, self.chars = most, 0

    def learn(self, pieces: set[str], find) -> None:
        """Add ``find(new pieces)`` for those not known yet."""
        new = pieces - self.keys()
        if self.chars > self.most:
            self.clear()
            new, self.chars = pieces, 0
        self.update(find(new))
        self.chars += sum(map(len, new))


class Asked(dict):
    """What ``find`` gives for pieces of text, kept once asked for.  It is emptied when it holds over ``most`` bytes."""

    def __init__(self, find, most: int = 12_000_000):
        self.find, self.most, self.size = find, most, 0

    def __missing__(self, piece: bytes) -> bytes:
        if self.size > self.most:
            self.clear()
            self.size = 0
        self[piece] = found = self.find(piece)
        self.size += len(piece)
        return found


class TrieCodec:
    """Byte-level encoding and decoding of whole texts, one trie traversal per batch.

    Texts are cut before each single space between two words, where no token
    crosses.  The distinct pieces not seen before are split into words, the
    distinct words are visited in trie order, and each text is then put
    together from the remembered pieces.
    """

    WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[0-9]+| ?[^\s{LETTER}0-9]+|\s+(?!\S)|\s+")
    SIMPLE = re.compile(rf"[ \t\n\r{PLAIN}]*")
    GAP = re.compile(r"\s | \s|^ | $")
    CUT = re.compile(r"(?<=\S)(?= \S)")

    def __init__(self, path: str):
        self.source = vocabulary(path)
        self.states = self.source.states()
        self.pieces = Remembered()
        self.bytes_of = [b""] * self.source.size
        for raw, token in self.states.inner.items():
            self.bytes_of[token] = raw
        for token, text in self.source.added.items():
            self.bytes_of[token] = text.encode()

    @classmethod
    def cut(cls, text: str) -> list[str]:
        """The pieces of a text."""
        if cls.GAP.search(text, 1):
            return cls.CUT.split(text)
        first, *rest = text.split(" ")
        rest = list(map(" ".__add__, rest))
        return [first, *rest] if first else rest or [""]

    def _words(self, piece: str) -> list[str] | None:
        """The piece's words; None if it holds a special token's string."""
        if any(s in piece for s in self.source.special):
            return None
        if self.SIMPLE.fullmatch(piece):
            return self.WORDS.findall(piece)
        return [piece[a:b] for _, (a, b) in self.source.library.pre_tokenizer.pre_tokenize_str(piece)]

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        split = {p: self._words(p) for p in pieces}
        encoded = {}
        for word in sorted({w.encode() for words in split.values() if words for w in words}):
            self.states.move_to(word)
            encoded[word] = np.array(self.states.ids(), dtype="<u4").tobytes()
        return {
            p: np.array(self.source.encode(p), dtype="<u4").tobytes() if words is None
            else b"".join([encoded[w.encode()] for w in words])
            for p, words in split.items()
        }

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null has none."""
        found: list[list[bytes]] = [[] for _ in texts]
        for batch in batches(texts, self.CUT):
            cut = [self.cut(part) for _, part in batch]
            self.pieces.learn(set().union(*cut), self._encode_pieces)
            for (at, _), pieces in zip(batch, cut):
                found[at].append(b"".join(map(self.pieces.__getitem__, pieces)))
        return [b"".join(parts) for parts in found]

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


SPACES = re.compile(r"[ \t\n\r\v\f]")


class WordSplitter:
    """How a lower-casing vocabulary with word ends splits a piece of text without white space."""

    WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[0-9]|[^{LETTER}0-9]+")
    SIMPLE = re.compile(f"[{PLAIN}]*")

    def __init__(self, source: Vocabulary):
        self.source = source
        self.special = re.compile("|".join(map(re.escape, source.special)) or "(?!)")

    def __call__(self, piece: str) -> list[str] | None:
        """The words as the vocabulary sees them, character for character.

        None if it reads a special token or changes the number of characters.
        """
        if self.special.search(piece):
            return None
        if self.SIMPLE.fullmatch(piece):
            return self.WORDS.findall(piece.lower())
        seen = self.source.library.normalizer.normalize_str(piece)
        if len(seen) != len(piece) or not unicodedata.is_normalized("NFC", piece) or any(c.isspace() for c in seen):
            return None
        words = self.source.library.pre_tokenizer.pre_tokenize_str(seen)
        words = [seen[a:b] for _, (a, b) in words]
        return words if sum(map(len, words)) == len(piece) else None


class WordEncoder:
    """Ids of whole texts under a vocabulary with word ends, each distinct piece encoded once.

    The byte 0xFF, which UTF-8 never uses, stands for the end of a word, so the
    vocabulary becomes plain ranks of byte strings.
    """

    END = b"\xff"

    def __init__(self, path: str):
        import tiktoken

        self.source = vocabulary(path)
        self.split = WordSplitter(self.source)
        states = self.source.states()
        ranks = states.inner | {raw + self.END: token for raw, token in states.final.items()}
        self.ranks = tiktoken.Encoding("words", pat_str=".", mergeable_ranks=ranks, special_tokens={})
        self.pieces = Asked(self._encode_piece)

    def _encode_piece(self, piece: bytes) -> bytes:
        text, encode = piece.decode(), self.ranks._encode_single_piece
        words = self.split(text)
        ids = self.source.encode(text) if words is None else [i for w in words for i in encode(w.encode() + self.END)]
        return array("H", ids).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as unsigned 16-bit integers; a null has none."""
        found: list[list[bytes]] = [[] for _ in texts]
        for batch in batches(texts, SPACES):
            for at, part in batch:
                found[at].append(b"".join(map(self.pieces.__getitem__, part.encode().split())))
        return [b"".join(parts) for parts in found]


@lru_cache(maxsize=2)
def trie_codec(path: str) -> TrieCodec:
    """The codec that all tasks of a Python worker share."""
    return TrieCodec(path)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share."""
    return WordEncoder(path)
