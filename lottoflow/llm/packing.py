"""Packing of tokenized documents into sequences of a fixed length.

Documents are dealt over partitions, and each partition packs its share by best-fit
decreasing. Dual feasible functions give a lower bound of the sequences that a partition
needs: a partition that meets its bound is certified. The others put the documents of
their unfilled sequences into a pool, joined by the sequences that are less than half full
elsewhere; the pool is dealt anew and packed again, as long as that saves sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lottoflow.llm.tokens import piece_encoder
from lottoflow.session import saved

SHARE = 150_000
_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, end = piece_encoder(tokenizer), np.uint32(end_id).astype("<u4").tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            out = []
            part = batch.slice(at, 500)
            for doc, text in zip(part.column(0).to_pylist(), part.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                out += [(doc, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode documents, add ``end_id`` to each and cut those longer than ``capacity``.

    All pieces but a document's first are exactly ``capacity`` long. Returns ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit). A NULL text counts as empty.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_pieces, tokenizer=tokenizer, end_id=end_id, capacity=capacity), _PIECES)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound of the bins that ``lengths`` need, from two families of dual feasible functions."""
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    items = np.concatenate([[0], np.cumsum(counts)])
    filled = np.concatenate([[0], np.cumsum(counts * sizes)])
    # Ignore lengths under a limit and count those that leave less than it as whole bins.
    limit = np.arange(capacity // 2 + 1)
    large = items[-1] - items[capacity - limit + 1]
    middle = filled[capacity - limit + 1] - filled[limit]
    best = int(np.max(-(-(large * capacity + middle) // capacity)))
    # Round lengths down to multiples of 1/k of a bin once they exceed multiples of 1/(k+1).
    for k in range(1, 33):
        steps = (k + 1) * sizes
        value = np.where(steps % capacity == 0, sizes * k, steps // capacity * capacity)
        best = max(best, int(-(-(value * counts).sum() // (k * capacity))))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack by best-fit decreasing: the bin of each length and its place there."""
    bins, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some bin has exactly r left
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        bins[item], places[item] = chosen, capacity - room
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, places


def _pack(batches: Iterator[pa.RecordBatch], capacity: int, turn: int) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    lengths = table.column("length").to_numpy()
    bins, places = best_fit(lengths, capacity)
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    certified = len(fill) == fewest_bins(lengths, capacity)
    again = (fill < capacity) if not certified else (2 * fill < capacity)
    first = (turn << 52) | (TaskContext.get().partitionId() << 28)
    for name, values in (("sequence_id", bins + first), ("offset", places), ("again", again[bins])):
        table = table.append_column(name, pa.array(values))
    yield from table.to_batches()


def pack(pieces: DataFrame, capacity: int = 1024, share: int = SHARE) -> DataFrame:
    """Place every row of ``pieces`` in a sequence of at most ``capacity``.

    ``length`` (1 to ``capacity``) is a row's size; its other columns are carried along, so
    keep them small. Adds ``sequence_id`` and ``offset``, the place in the sequence. Each
    partition packs about ``share`` rows.
    """
    rows = saved(pieces, "packing_pieces")
    names = rows.columns
    whole = rows.where(F.col("length") == capacity)
    done = [whole.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})]
    pool, turn, before = rows.where(F.col("length") < capacity), 0, None
    kind = ", ".join(f"`{n}` {t}" for n, t in rows.dtypes) + ", sequence_id long, offset long, again boolean"
    last = None
    while count := pool.count():
        turn += 1
        parts = -(-count // share)
        dealt = pool.repartition(parts, F.xxhash64(F.lit(turn), *names)) if parts > 1 else pool.coalesce(1)
        packed = saved(dealt.mapInArrow(partial(_pack, capacity=capacity, turn=turn), kind), "packing_turn")
        now = packed.where("offset = 0").count()
        if before is not None and now >= before:
            done.append(last)  # nothing was saved: the sequences before this turn stand
            break
        open_ = packed.where("again")
        done.append(packed.where("NOT again").drop("again"))
        last = open_.drop("again")
        before = open_.where("offset = 0").count()
        if parts == 1 or before < 2:
            done.append(last)
            break
        pool = last.select(*names)
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def assemble(placed: DataFrame) -> DataFrame:
    """The packed sequences as token rows: ``sequence_id``, ``ids`` and ``doc_ids``.

    Needs ``ids`` in the packed rows. A sequence gathers at most its capacity of tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    rows = placed.groupBy("sequence_id").agg(parts.alias("parts"))
    joined = F.aggregate("parts.ids", F.lit(b""), lambda done, ids: F.concat(done, ids))
    return rows.select("sequence_id", joined.alias("ids"), F.col("parts.doc_id").alias("doc_ids"))
