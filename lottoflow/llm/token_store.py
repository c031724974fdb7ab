"""Token files with direct access to every token.

A shard holds the ids of consecutive documents as directly addressable codes. Each id is
split into 8-bit chunks. Level 0 holds the lowest chunk of every id; a bitmap marks the ids
that continue, and the next level holds one more chunk for each of those. A directory of
the bitmap's counts gives a token's place in the next level, so any token or range is read
without decoding what stands before it.

Layout, all little-endian: magic ``DACTOK01``; three 64-bit numbers: documents, tokens,
levels; document ids (int64) and ends (int64, tokens up to and including the document);
then per level its length (int64), chunks (bytes), bitmap (bits from the lowest, padded to
whole 64-bit words) and directory (int64 count of set bits before each 512-bit block).
A missing document id is stored as the smallest int64.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.llm.tokens import piece_encoder
from lottoflow.session import saved

MAGIC = b"DACTOK01"
SHARD_TOKENS = 8_000_000
_BLOCK_BITS = 512
_NO_ID = -(2**63)
_SHARDS = "path string, first_id long, documents long, tokens long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def write_shard(doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    """Encode documents, whose ``lengths`` cut ``ids``, as one shard."""
    levels = []
    rest = ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (_BLOCK_BITS // 8)))
        counts = np.bitwise_count(bits).reshape(-1, _BLOCK_BITS // 8).sum(axis=1, dtype=np.int64)
        directory = np.concatenate([[0], np.cumsum(counts)]).astype("<i8")
        levels += [np.int64(len(rest)).tobytes(), rest.astype(np.uint8).tobytes(), bits.tobytes(), directory.tobytes()]
        rest = rest[more] >> np.uint32(8)
        if not len(rest):
            break
    head = np.array([len(doc_ids), len(ids), len(levels) // 4], dtype="<i8")
    ends = np.cumsum(np.array(lengths, dtype=np.int64)).astype("<i8")
    return b"".join([MAGIC, head.tobytes(), np.array(doc_ids, dtype="<i8").tobytes(), ends.tobytes(), *levels])


class TokenShard:
    """Reads single tokens or ranges from a shard."""

    def __init__(self, data: bytes) -> None:
        if data[:8] != MAGIC:
            raise ValueError("not a token shard")
        documents, self.tokens, depth = np.frombuffer(data, "<i8", 3, 8).tolist()
        at = 32
        self.doc_ids = np.frombuffer(data, "<i8", documents, at)
        self.ends = np.frombuffer(data, "<i8", documents, at + 8 * documents)
        at += 16 * documents
        self._levels = []
        for _ in range(depth):
            n = int(np.frombuffer(data, "<i8", 1, at)[0])
            blocks = -(-n // _BLOCK_BITS)
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            bits = np.frombuffer(data, np.uint8, blocks * _BLOCK_BITS // 8, at + 8 + n)
            at += 8 + n + len(bits)
            directory = np.frombuffer(data, "<i8", blocks + 1, at)
            at += 8 * (blocks + 1)
            self._levels.append((chunks, bits, directory))

    @staticmethod
    def _rank(bits: np.ndarray, directory: np.ndarray, place: int) -> int:
        """How many bits are set before ``place``."""
        block, within = divmod(place, _BLOCK_BITS)
        first = block * _BLOCK_BITS // 8
        whole, part = divmod(within, 8)
        count = int(directory[block]) + int(np.bitwise_count(bits[first : first + whole]).sum())
        return count + (int(bits[first + whole]) & ((1 << part) - 1)).bit_count() if part else count

    def token(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.tokens:
            raise IndexError(place)
        return int(self.read(place, place + 1)[0])

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, without decoding any others."""
        out = np.zeros(max(0, end - start), dtype=np.uint32)
        wanted = np.arange(len(out))
        for depth, (chunks, bits, directory) in enumerate(self._levels):
            if start >= end:
                break
            out[wanted] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * depth)
            byte = start // 8
            window = np.unpackbits(bits[byte : (end + 7) // 8], bitorder="little")[start - 8 * byte : end - 8 * byte]
            wanted = wanted[window.astype(bool)]
            start, end = self._rank(bits, directory, start), self._rank(bits, directory, end)
        return out


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = piece_encoder(tokenizer), np.uint32(end_id).astype("<u4").tobytes()
    doc_ids: list[int] = []
    parts: list[bytes] = []
    held = 0

    def flush() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), dtype="<u4")
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"{uuid.uuid4().hex}.tokens"
        with store.open_output_stream(f"{root}/{name}") as out:
            out.write(write_shard(doc_ids, [len(p) // 4 for p in parts], ids))
        row = {"path": f"{folder}/{name}", "first_id": doc_ids[0], "documents": len(parts), "tokens": len(ids)}
        doc_ids.clear()
        parts.clear()
        return pa.RecordBatch.from_pylist([row])

    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1)):
            parts.append(encoder.encode(text.as_py() or "") + end)
            doc_ids.append(_NO_ID if doc.as_py() is None else doc.as_py())
            held += len(parts[-1]) // 4
            if held >= SHARD_TOKENS:
                held = 0
                yield flush()
    if parts:
        yield flush()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(row["path"])
            with store.open_input_stream(path) as data:
                shard = TokenShard(data.read())
            starts = np.concatenate([[0], shard.ends])
            for at in range(0, len(shard.doc_ids), 1000):
                last = min(at + 1000, len(shard.doc_ids))
                names = [None if d == _NO_ID else d for d in shard.doc_ids[at:last].tolist()]
                tokens = shard.read(int(starts[at]), int(starts[last])).astype("<u4").tobytes()
                places = (4 * (starts[at : last + 1] - starts[at])).tolist()
                ids = [tokens[a:b] for a, b in zip(places, places[1:])]
                columns = [
                    pa.array(names, pa.int64()),
                    pa.array(starts[at:last] + row["start"], pa.int64()),
                    pa.array(np.diff(starts[at : last + 1]), pa.int64()),
                    pa.array(ids, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every document and write the ids as shards in ascending id order.

    ``folder`` is a URI or path that all executors can write to; ``tokenizer`` is the path
    of a ``tokenizers`` file on every executor. ``end_id`` follows each document. A NULL
    text counts as empty; a NULL id comes first; repeated rows are all written.

    Returns the list of shards: ``path``, ``first_id``, ``documents``, ``tokens``. A task
    that is run again writes files of new names, and only listed files count.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    uri = folder if "://" in folder else f"file://{folder}"
    write = partial(_write, folder=uri, tokenizer=tokenizer, end_id=end_id)
    return saved(ordered.mapInArrow(write, _SHARDS), "token_shards")


def read_tokens(shards: DataFrame) -> DataFrame:
    """The documents of the listed shards: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` holds little-endian
    unsigned 32-bit numbers.
    """
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    # The rows are few and tiny but stand for large files: one task each.
    spread = placed.select("path", "start").repartition(max(1, shards.count()), "path")
    return spread.mapInArrow(_read, _DOCUMENTS)
