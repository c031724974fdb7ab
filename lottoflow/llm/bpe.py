"""Exact byte-pair encoding by backtracking, and decoding through an offset table.

Two neighbouring tokens can stand in an encoding exactly if no merge crosses their border.
That is a property of the pair alone, so a sequence of compatible neighbours that covers a
word is the word's encoding, and there is only one. The encoder takes the longest token at
each place, found by an Aho-Corasick automaton, and steps back to a shorter one where a
pair is not compatible. No merge queue is kept and each place is settled once.

Vocabularies with an end-of-word suffix, lower-casing and dropped white space are read
from ``tokenizers`` files.
"""

from __future__ import annotations

import json
import math
import unicodedata
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lottoflow.llm.worker import hold

_KNOWN_WORDS = 600_000
_KNOWN_PAIRS = 1_000_000
_CODED = "doc_id long, n_tokens long, ids_text string, decoded string"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class OffsetTable:
    """Strings laid end to end, joined for many ids at once."""

    def __init__(self, strings: list[str], separator: str) -> None:
        coded = [(s + separator).encode() for s in strings]
        self._tail = len(separator.encode())
        self._bytes = np.frombuffer(b"".join(coded), dtype=np.uint8)
        self._sizes = np.array([len(c) for c in coded], dtype=np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def join(self, ids: np.ndarray) -> str:
        """The strings of ``ids`` with the separator between them."""
        out = []
        for at in range(0, len(ids), 1 << 18):
            part = ids[at : at + (1 << 18)]
            sizes = self._sizes[part]
            shift = self._starts[part] - (np.cumsum(sizes) - sizes)
            out.append(self._bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes())
        joined = b"".join(out)
        return joined[: len(joined) - self._tail].decode() if joined else ""


class WordBpe:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or not model["end_of_word_suffix"] or spec["decoder"]:
            raise ValueError(f"{path}: only lower-casing vocabularies with word ends are supported")
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._read_merges(model)
        names = {i: s for s, i in (model["vocab"] | self._special).items()}
        names = [names.get(i, "") for i in range(max(names) + 1)]
        self._names = OffsetTable(names, " ")
        self._numbers = OffsetTable([str(i) for i in range(len(names))], " ")
        self._known: dict[str, bytes] = {}

    def _read_merges(self, model: dict) -> None:
        """Tables over symbols: a byte is itself, or itself + 256 at the end of a word."""
        vocab, suffix, letters = model["vocab"], model["end_of_word_suffix"], byte_letters()

        def symbols(token: str) -> str:
            inner = token.removesuffix(suffix) if token != suffix else token
            codes = [letters[c] for c in inner]
            return "".join(map(chr, codes[:-1])) + chr(codes[-1] + 256 * (inner != token))

        size = max(vocab.values()) + 1
        self._length, self._made = [0] * size, [-1] * size  # a token's symbols; the rank of its merge
        self._halves: list[tuple[int, int] | None] = [None] * size
        self._rank: dict[tuple[int, int], int] = {}
        self._ids: dict[str, int] = {}
        for token, number in vocab.items():
            self._ids[symbols(token)] = number
        for rank, (a, b) in enumerate(model["merges"]):
            pair, number = (vocab[a], vocab[b]), vocab[a + b]
            self._rank[pair] = rank
            if self._halves[number] is None:
                self._made[number], self._halves[number] = rank, pair
        self._matches = ahocorasick.Automaton()
        for text, number in self._ids.items():
            self._length[number] = len(text)
            if len(text) == 1 or self._halves[number]:
                self._matches.add_word(text, number)
        self._matches.make_automaton()
        self._shorter = [-1] * size  # the longest token that starts a token
        for text, number in self._ids.items():
            self._shorter[number] = next(
                (self._ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self._ids), -1
            )
        self._pairs: dict[tuple[int, int], bool] = {}

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border of two tokens.

        Undoes the later merge on either side step by step. Where two merges have the same
        rank, the one further left comes first.
        """
        rank, made, halves = self._rank, self._made, self._halves
        before = math.inf
        while True:
            if rank.get((left, right), math.inf) < before:
                return False
            if made[left] > made[right]:
                before, left = made[left], halves[left][1]
            elif made[right] >= 0:
                before, right = made[right] + 1, halves[right][0]
            else:
                return True

    def _encode_word(self, word: str) -> list[int]:
        data = word.encode("utf-8")
        text = "".join(map(chr, data[:-1])) + chr(data[-1] + 256)
        if text in self._ids:
            whole = self._ids[text]
            if len(text) == 1 or (self._halves[whole] and self._compatible(*self._halves[whole])):
                return [whole]
        length, shorter, pairs = self._length, self._shorter, self._pairs
        longest = [0] * len(text)
        for last, number in self._matches.iter(text):
            place = last + 1 - length[number]
            if length[number] > length[longest[place]] or not longest[place]:
                longest[place] = number
        out: list[int] = []
        dead = bytearray(len(text) + 1)  # places from which no encoding reaches the end
        place, token = 0, longest[0]
        while place < len(text):
            while token >= 0:
                fits = not dead[place + length[token]]
                if fits and out:
                    pair = (out[-1], token)
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self._compatible(*pair)
                if fits:
                    break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                place += length[token]
                token = longest[place] if place < len(text) else 0
            else:
                dead[place] = 1
                token = out.pop()
                place -= length[token]
                token = shorter[token]
        return out

    def _encode_piece(self, piece: str) -> bytes:
        """The ids of a piece of text without spaces at its ends."""
        ids: list[int] = []
        for part in self._split_special.split(piece):
            if part in self._special:
                ids.append(self._special[part])
                continue
            part = unicodedata.normalize("NFC", part)
            part = part.lower() if "Σ" not in part else "".join(c.lower() for c in part)
            for word in self._words.findall(part):
                ids += self._encode_word(word)
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; words met before are looked up."""
        known, pieces = self._known, text.replace("\n", " ").split(" ")
        ids = list(map(known.get, pieces))
        if None in ids:
            fresh = {p: self._encode_piece(p) for p in {p for p, i in zip(pieces, ids) if i is None}}
            ids = [fresh[p] if i is None else i for p, i in zip(pieces, ids)]
            if len(known) + len(fresh) > _KNOWN_WORDS:
                known.clear()
            if len(self._pairs) > _KNOWN_PAIRS:
                self._pairs.clear()
            known.update((p, i) for p, i in fresh.items() if len(p) <= 64)
        return np.frombuffer(b"".join(ids), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The token strings of ``ids``, joined by spaces as the vocabulary has no decoder."""
        return self._names.join(ids)

    def numbers(self, ids: np.ndarray) -> str:
        """``ids`` as decimal numbers joined by spaces."""
        return self._numbers.join(ids)


def word_bpe(path: str) -> WordBpe:
    """The worker's own encoder for the vocabulary file ``path``."""
    return hold(("words", path), lambda: WordBpe(path))


def _code(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    bpe = word_bpe(tokenizer)
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            coded = [bpe.encode(text.as_py() or "") for text in part.column(1)]
            columns = [
                part.column(0),
                pa.array([len(ids) for ids in coded], pa.int64()),
                pa.array([bpe.numbers(ids) for ids in coded], pa.string()),
                pa.array([bpe.decode(ids) for ids in coded], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_text", "decoded"])


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every document and decode its ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_text`` (decimal ids joined by spaces) and
    ``decoded``. A NULL text counts as empty and has no tokens; a NULL id stays NULL;
    repeated rows are all returned. ``tokenizer`` is a path on every executor.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_code, tokenizer=tokenizer), _CODED)
