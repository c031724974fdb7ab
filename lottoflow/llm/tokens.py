"""Fast encoding of long texts with a ``tokenizers`` file.

Pre-tokenizers of byte-pair vocabularies never join the two sides of a single space between
two other characters, so a text may be cut before each such space and the pieces encoded
one by one. Corpora repeat most of their words: each worker remembers the ids of the pieces
it has met. A new piece is split into words, numbers and marks as the pre-tokenizer would,
and only those that are new themselves go to the library's merge model. Pieces with rare
characters are left to the library as a whole.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from itertools import islice

import numpy as np

from lottoflow.llm.bpe import byte_letters
from lottoflow.llm.worker import hold

_ASCII_SPACES = "\t\r\v\f\x1c\x1d\x1e\x1f"
_OTHER_SPACES = "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
_SAFE_CUT = re.compile(r"(?<=[^\s\u180e]) (?=[^\s\u180e])")
# How the two kinds of vocabularies split a piece. Other characters are rare and not split here.
_SHORTENED, _LETTERS, _MARKS = "'(?:s|t|re|ve|m|ll|d)", r"[^\W\d_]+", r"(?:[^\w\s\u180e]|_)+"
_LOWER_PARTS = re.compile(rf"{_SHORTENED}|{_LETTERS}|[0-9]|{_MARKS}|\n")
_BYTE_PARTS = re.compile(rf"{_SHORTENED}| ?{_LETTERS}| ?[0-9]+| ?{_MARKS}|\n+(?!\S)|\n")


def cut_pieces(text: str) -> list[str]:
    """Cut ``text`` at single spaces between other characters; ``" ".join`` restores it."""
    spaces = _ASCII_SPACES if text.isascii() else _ASCII_SPACES + _OTHER_SPACES
    if "  " in text or " \n" in text or "\n " in text or any(c in text for c in spaces):
        return _SAFE_CUT.split(text)
    return text.split(" ")


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering up to ``limit`` pieces."""

    def __init__(self, path: str, limit: int = 600_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._limit = limit
        # The ids of a space and the piece. No piece starts with a space, so a key that does
        # stands for what follows it alone.
        self._known: dict[str, bytes] = {}
        spec = json.loads(self._tokenizer.to_str())
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        split = spec["pre_tokenizer"] or {}
        self._lower = steps == ["NFC", "Replace", "Lowercase"]
        by_bytes = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        self._plain = self._lower or (by_bytes and spec["normalizer"] is None)
        self._split = (_LOWER_PARTS if self._lower else _BYTE_PARTS).findall
        self._special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self._letters = {b: c for c, b in byte_letters().items()}
        self._space, self._break = self._letters[32], self._letters[10]
        self._ids = [i.to_bytes(4, "little") for i in range(1 + max(self._tokenizer.get_vocab().values()))]

    def _library(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _parts(self, text: str) -> list[str] | None:
        """The words, numbers and marks of ``text``; None if it needs the library's own rules."""
        if not self._plain or self._special.search(text):
            return None
        whole = text.isascii()
        if self._lower:
            if "Σ" in text:  # Python alone has another small letter for it at the end of words
                return None
            text = (text if whole else unicodedata.normalize("NFC", text)).lower()
        parts = self._split(text)
        if len("".join(parts)) != len(text):
            return None
        if not (whole or text.isalpha()):
            words = [p.removeprefix(" ") for p in parts]
            if max(text) > "\uffff" or any(w[0].isalnum() and not (w.isalpha() or w.isascii()) for w in words):
                return None
        return parts

    def _part(self, part: str, key: str) -> bytes:
        """The ids of one word, number or run of marks, kept under ``key``."""
        if self._lower and part == "\n":
            return b""
        if part.isascii():
            text = part.replace(" ", self._space).replace("\n", self._break)
        else:
            text = "".join(map(self._letters.__getitem__, part.encode()))
        ids = b"".join([self._ids[t.id] for t in self._model.tokenize(text)])
        self._remember(key, ids)
        return ids

    def _remember(self, key: str, ids: bytes) -> None:
        if len(key) <= 64:
            if len(self._known) >= self._limit:  # the pieces met first are mostly the frequent ones
                self._known = dict(islice(self._known.items(), self._limit // 2))
            self._known[key] = ids

    def _text(self, text: str) -> bytes:
        """The ids of a text that is not looked up as a whole."""
        parts = self._parts(text)
        if parts is None:
            return self._library(text)
        keys = parts if self._lower else [p[1:] if p[0] == " " else " " + p for p in parts]
        known = self._known.get
        return b"".join([known(k) or self._part(p, k) for p, k in zip(parts, keys)])

    def _piece(self, piece: str) -> bytes:
        """The ids of a space and ``piece``."""
        ids = self._known.get(piece)
        if ids is None:
            if self._plain and piece.isalpha() and piece.isascii() and not self._special.search(piece):
                word = piece.lower() if self._lower else piece
                ids = self._known.get(word) or self._part(word if self._lower else " " + word, word)
                if word == piece:
                    return ids
            else:
                ids = self._text(piece if self._lower else " " + piece)
            self._remember(piece, ids)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, without special tokens around it."""
        first, *rest = cut_pieces(text)
        ids = list(map(self._known.get, rest))
        if None in ids:
            for k in [k for k, found in enumerate(ids) if found is None]:
                ids[k] = self._piece(rest[k])
        return b"".join([self._text(first), *ids]) if first else b"".join(ids)


def piece_encoder(path: str) -> PieceEncoder:
    """The worker's own encoder for the vocabulary file ``path``."""
    return hold(("pieces", path), lambda: PieceEncoder(path))
