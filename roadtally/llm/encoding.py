"""Encoding of whole texts with a public tokenizer file, inside Spark tasks."""

from __future__ import annotations

import os
import re
import threading
from array import array
from string import printable

import numpy as np

_PROBES = ("a b", "It's\none  two", "x 12 y, z.")
_SPECIAL = b"<|"
# Letters that form words together; any other character stands in a word of its own kind.
_LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PART = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")
_KNOWN = re.compile(f"[!-~{_LETTERS}]+")
# Marks set apart from the word they close, and what may stand before one in UTF-8:
# an ASCII letter or digit (a), or a letter from À to ÿ, which is the byte C3 (L) and another (u).
_CLOSING = b".,;:!?"
_KIND = bytearray(b"#" * 128 + b"u" * 64 + b"#" * 64)
for _c in b"0123456789abcdefghijklmnopqrstuvwxyz":
    _KIND[_c] = ord("a")
for _c in _CLOSING:
    _KIND[_c] = ord(".")
_KIND[0x20], _KIND[0xC3], _KIND[0x97], _KIND[0xB7] = b" L##"  # the last two: × and ÷
_KIND = bytes(_KIND)
KEPT_SECONDS = 45
_ENCODERS: dict[int, "TextEncoder"] = {}
_expiry: threading.Timer | None = None


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer file, small enough to travel with a task."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class _Words(dict):
    """Ids of words, each encoded when it is first looked up.

    Two generations of at most ``limit`` words are held.
    """

    def __init__(self, encode, limit: int):
        super().__init__({b"": b""})
        self._encode, self._limit, self._old = encode, limit, {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self._old.get(word)
        if ids is None:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def renew(self) -> None:
        """Forget the words that have not been met since the last time, if there are many."""
        if len(self) > self._limit:
            self._old = dict(self)
            self.clear()
            self[b""] = b""


class TextEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    A tokenizer that treats white space only as a separator encodes every word
    the same wherever it stands. Words are then encoded once and looked up
    afterwards; other tokenizers encode each text as a whole. If the tokenizer
    also cuts words into runs of letters, single digits and runs of marks and
    folds case, which is tried out, new words are put together from such parts,
    and closing marks and capitals don't make new words.
    """

    def __init__(self, definition: str, cache_words: int = 350_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenize = self._tokenizer.model.tokenize
        self._by_word = all(
            self._ids(p) == b"".join(map(self._ids, p.split())) for p in _PROBES)
        self._words = _Words(self._word, cache_words)
        self._in_parts = self._by_word and self._parts_agree()

    def _ids(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _parts_agree(self) -> bool:
        """Whether parts give the tokenizer's own ids, for all pairs of ASCII characters."""
        before = self._tokenizer.pre_tokenizer
        if before is None:
            return False
        shown = {c: before.pre_tokenize_str(c) for c in _LETTERS}
        self._shown = str.maketrans({c: "".join(p for p, _ in parts) for c, parts in shown.items()})
        signs = [c for c in printable if not c.isspace()]
        words = [f"{a}{x}{y}{b}" for x in signs for y in signs for a, b in (("a", "é"), ("", ""))]
        found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return all(self._from_parts(w.encode().lower().decode()) == array("I", e.ids).tobytes()
                   for w, e in zip(words, found, strict=True))

    def _from_parts(self, word: str) -> bytes:
        return b"".join([array("I", [t.id for t in self._tokenize(p.translate(self._shown))]).tobytes()
                         for p in _PART.findall(word)])

    def _word(self, word: bytes) -> bytes:
        if self._in_parts and _SPECIAL not in word:
            folded = word.lower()
            text = folded.decode()
            if folded.isalpha():
                return array("I", [t.id for t in self._tokenize(text)]).tobytes()
            if _KNOWN.fullmatch(text):
                return self._from_parts(text)
        return self._ids(word.decode())

    def _split(self, text: str) -> list[bytes]:
        """The text cut at spaces, capitals folded and closing marks set apart
        where that leaves the ids as they are."""
        data = text.encode().replace(b"\n", b" ")
        if self._in_parts and _SPECIAL not in data:
            data = data.lower()  # of bytes: only A-Z are folded
            kinds = data.translate(_KIND)
            if (b"#. " not in kinds and b".. " not in kinds and b"L. " not in kinds
                    and kinds.count(b"u. ") == kinds.count(b"Lu. ")):
                for c in _CLOSING:
                    data = data.replace(b"%c " % c, b" %c " % c)
        return data.split(b" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without added special tokens."""
        if not self._by_word:
            found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(e.ids, dtype="<u4").tobytes() for e in found]
        self._words.renew()
        find = self._words.__getitem__
        return [b"".join(map(find, self._split(t))) for t in texts]


def largest_id(definition: str) -> int:
    """The largest id that a tokenizer gives."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values(), default=0)


def encoder(definition: str) -> TextEncoder:
    """The worker process's encoder for a tokenizer definition.

    Successive tasks share it. Once none has asked for it for a while it is given
    up, so that its lookup takes no memory from the stages that follow.
    """
    global _expiry
    key = hash(definition)
    if _expiry:
        _expiry.cancel()
    found = _ENCODERS.get(key) or TextEncoder(definition)
    _ENCODERS.clear()
    _ENCODERS[key] = found
    _expiry = threading.Timer(KEPT_SECONDS, _ENCODERS.clear)
    _expiry.daemon = True
    _expiry.start()
    return found
