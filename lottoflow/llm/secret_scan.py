"""Secrets in texts: known patterns, and random strings found by character models.

Two Markov models of characters are learned from labelled samples: one of random strings
such as keys and tokens, one of ordinary identifiers and words. A long run of key
characters is reported when the random model explains it far better, by the logarithm of
the likelihood ratio.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
_KEYWORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Log-likelihood ratio per character from which a string counts as random.
LEAST_RATIO = 3.0
SAMPLE_DOCUMENTS, SAMPLE_WORDS = 2_000, 20_000
# Words that identifiers, paths and addresses are commonly built from.
COMMON_WORDS = """
account action address after amount analysis answer archive area balance before block body border buffer build button
category center change check client cluster collection column command company component connection content context control
country create current customer data date delete detail device display document download driver edit email encode engine
enterprise environment error event example export factory field filter font format forward function future global group guide
health history home image import input interface internal item join journal json key label language layout length level
library limit list local location log manager map market maximum memory message method metric model module monitor network
node notify null number object offset open option order output owner package parent payment person point position price print
process product profile project property provider public quality query queue random range reader record release remove report
resource result return role root rule script search select server service share size source state status string style summary
system table task template test text thread ticket time title token type update upload url utility valid vector vendor
version video view virtual visit volume water web week widget width window word worker write xml year young zero zone
""".split()
_SPANS = "doc_id long, spans array<struct<kind:string,start:long,end:long,value:long>>"

Span = tuple[str, int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Matches of the known patterns: kind, start, end, and where the secret itself starts.

    Credential assignments need a value of 12 characters or more, access keys 18, and runs
    of lower-case hex digits 16.
    """
    found = []
    low = text.lower()
    if any(word in low for word in _KEYWORDS):
        found += [("assign", *m.span(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span(), m.start()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), m.start()) for m in _HEX.finditer(text)]
    return found


class RandomStringModel:
    """The log-likelihood ratio of random strings against ordinary identifiers."""

    def __init__(self, random: Iterable[str], ordinary: Iterable[str]) -> None:
        self._codes = np.zeros(128, dtype=np.int64)
        self._codes[[ord(c) for c in ALPHABET]] = np.arange(1, len(ALPHABET) + 1)
        self.ratio = self._learn(random) - self._learn(ordinary)

    def _learn(self, samples: Iterable[str]) -> np.ndarray:
        """Log-probabilities of a character after two others; rare contexts lean on shorter ones."""
        size = len(ALPHABET) + 1
        ones, pairs, triples = np.zeros(size), np.zeros(size**2), np.zeros(size**3)
        for part in batched(samples, 5_000):  # codes take far more memory than texts
            codes = self._coded(*part)
            last = np.flatnonzero(codes)  # each sample starts with two zeros
            before, first = codes[last - 1], codes[last - 2]
            ones += np.bincount(codes[last], minlength=size)
            pairs += np.bincount(before * size + codes[last], minlength=size**2)
            triples += np.bincount((first * size + before) * size + codes[last], minlength=size**3)
        ones, pairs, triples = ones + 0.1, pairs.reshape(size, size), triples.reshape(size, size, size)
        after_one = (pairs + 5 * ones / ones.sum()) / (pairs.sum(axis=1, keepdims=True) + 5)
        return np.log((triples + 5 * after_one) / (triples.sum(axis=2, keepdims=True) + 5))

    def _coded(self, *texts: str) -> np.ndarray:
        """The places of all characters in ``ALPHABET``, from 1; two zeros come before each text."""
        return self._codes[np.frombuffer("".join(f"\0\0{text}" for text in texts).encode("ascii"), np.uint8)]

    def score(self, text: str) -> float:
        """Above 0: more likely random. ``text`` holds characters of ``ALPHABET`` only."""
        codes = self._coded(text)
        return float(self.ratio[codes[:-2], codes[1:-1], codes[2:]].sum())


def find_spans(text: str, model: RandomStringModel, least: float = LEAST_RATIO) -> list[Span]:
    """All spans of a text by start, then kind; random strings are added from what the patterns leave."""
    found = pattern_spans(text)
    taken = sorted((start, end) for _, start, end, _ in found)
    at, reached = 0, 0  # ``reached``: where the patterns seen so far are over
    for run in _RUN.finditer(text):
        start, end = run.span()
        free = []
        while at < len(taken) and taken[at][0] < end:
            free.append((max(start, reached), taken[at][0]))
            reached = max(reached, taken[at][1])
            at += 1
        for a, b in [*free, (max(start, reached), end)]:
            if b - a >= 16 and model.score(text[a:b]) >= least * (b - a):
                found.append(("random", a, b, a))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def ordinary_strings(words: list[str]) -> Iterator[str]:
    """Names, paths, addresses, dates and rulers, as code and web pages build them from ``words``."""
    n = len(COMMON_WORDS)
    common = [COMMON_WORDS[k * step % n] for step in (1, 7, 11, 17, 23, 29, 37, 41, 53, 61) for k in range(n)] * 6
    yield from words
    yield from common
    built = (group for source in (words, common) for group in zip(source, source[1:], source[2:]))
    for k, (a, b, c) in enumerate(built):
        a, b, c = a.lower().strip("_-"), b.lower().strip("_-"), c.lower().strip("_-")
        year, month, day = 1980 + k % 60, 1 + k % 12, 1 + k % 28
        date = f"{year}-{month:02d}-{day:02d}"
        yield from [
            f"{a}{b.title()}{c.title()}", f"{c}{a.title()}", f"{b}{c.title()}", f"{a.title()}{b[:5].title()}{c.title()}", f"{a[:5]}_{b}_{c[:8]}", f"{a}-{b}-{c}",
            f"{a.upper()}_{b.upper()}", f"//{a}/{b}/{c}-{k % 1000}", f"/{year}/{month:02d}/{day:02d}/{a}-{b}",
            f"{date}/{date}", f"{date}_{date}T{k % 24:02d}", f"{year}{month:02d}{day:02d}-{k:08d}"[:20], f"/{a}/{b[:3]}/{c}{k % 10}",
        ][k % 3 :: 3]
    yield from (mark * n for mark in "=-_+/" for n in range(16, 200))


def train(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = SAMPLE_DOCUMENTS, sample: int = SAMPLE_WORDS
) -> RandomStringModel:
    """Learn from at most ``sample`` words of ``rows`` documents, those with the smallest hashes of their ids.

    Ordinary samples are the documents' words of six letters or more, and the identifiers,
    paths, addresses and dates that are built from such words. Random samples are digests
    of the same words, written with the digits, letters and signs that keys use.
    """
    drawn = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("draw")).orderBy("draw", "id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        drawn.select("id").distinct(), "id", "left_semi"
    )
    words = texts.select(F.explode(F.expr("regexp_extract_all(text, '[A-Za-z_-]{6,}', 0)")).alias("word"))
    words = words.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.xxhash64("word"), "word").limit(sample)
    digest = F.sha2("word", 256)
    plain = F.base64(F.unhex(digest))
    samples = words.select("word", digest, plain, F.upper(F.translate(plain, "+/=", ""))).collect()
    return RandomStringModel((text for row in samples for text in row[1:]), ordinary_strings([row[0] for row in samples]))


def _scan(batches: Iterator[pa.RecordBatch], model: RandomStringModel) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64())]))
    names = ("kind", "start", "end", "value")
    for batch in batches:
        spans = [[dict(zip(names, s)) for s in find_spans(text.as_py() or "", model)] for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])


def scan(docs: DataFrame, model: RandomStringModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every document: ``doc_id`` and ``spans``.

    A span has its ``kind``, ``start`` and ``end`` (code points, end exclusive) and
    ``value``, where the secret itself starts. A NULL text counts as empty.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_scan, model=model), _SPANS)


def masked(text: str, spans: list[Span], mask: str) -> str:
    """``text`` with the secret part of every span replaced; overlapping parts get one mask."""
    out, at = [], 0
    for start, end in sorted((value, end) for _, _, end, value in spans):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _mask(batches: Iterator[pa.RecordBatch], model: RandomStringModel, column: int, mask: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() for text in batch.column(column)]
        texts = [text and masked(text, find_spans(text, model), mask) for text in texts]
        yield batch.set_column(column, batch.schema.field(column), pa.array(texts, pa.string()))


def mask_secrets(docs: DataFrame, model: RandomStringModel, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The documents, with all columns, with each secret in their text replaced by ``mask``."""
    column = docs.columns.index(text_col)
    return docs.mapInArrow(partial(_mask, model=model, column=column, mask=mask), docs.schema)
