"""Nearest neighbours by inner product over a neighbour graph (NN-descent).

The graph starts from blocks of vectors that lie on the same sides of random planes. Each
turn then introduces the nodes that share a neighbour to each other: every node sends its
vector to its neighbours, and all that meet there are compared. Nodes keep their best
links, and few turns bring most of them to their true neighbours. A query walks the graph
greedily from its own links, opening the best nodes met so far until none is left unopened.

Links follow the inner product itself, so they lead to long vectors also from short ones.
Equal vectors are one node, so any number of copies costs no more than one. Graph and
search use vectors of 32-bit floats; the final scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.session import arrow_batches, saved

LINKS = 32
TURNS = 4
BEAM = 224
PLANTINGS = 3
_BLOCK = 1024
_GROUP = 128
_OPENED = 1_000
_LISTS = "id long, near array<long>, sims array<float>, fresh array<boolean>"
_FOUND = "id long, near array<long>, sims array<float>"


def _unpacked(codes: pa.Array) -> np.ndarray:
    """One row of 32-bit floats per code, as ``_encode`` made them."""
    return np.frombuffer(b"".join(codes.to_pylist()), "<f4").reshape(len(codes), -1)


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.Table]:
    """Join batches sorted by their first column into tables that never split a value."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
        held, count = table.slice(cut).combine_chunks().to_batches(), len(keys) - cut
    if count:
        yield pa.Table.from_batches(held).combine_chunks()


def _best(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Merge the lists of each id: its ``most`` nearest, each once; ``fresh`` if no old list had it."""
    for table in _whole_groups(batches):
        near = table.column("near").combine_chunks()
        owner = np.repeat(table.column("id").to_numpy(), np.diff(near.offsets.to_numpy()))
        other, sims = near.flatten().to_numpy(), table.column("sims").combine_chunks().flatten().to_numpy()
        fresh = table.column("fresh").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        order = np.lexsort((fresh, other, owner))
        owner, other, sims, fresh = owner[order], other[order], sims[order], fresh[order]
        first = np.ones(len(owner), dtype=bool)
        first[1:] = (owner[1:] != owner[:-1]) | (other[1:] != other[:-1])
        owner, other, sims, fresh = owner[first], other[first], sims[first], fresh[first]
        order = np.lexsort((other, -sims, owner))
        owner, other, sims, fresh = owner[order], other[order], sims[order], fresh[order]
        ids, starts, sizes = np.unique(owner, return_index=True, return_counts=True)
        keep = np.arange(len(owner)) - np.repeat(starts, sizes) < most
        sizes = np.minimum(sizes, most)
        columns = [
            pa.array(ids), _lists(other[keep], sizes, pa.int64()), _lists(sims[keep], sizes, pa.float32()),
            _lists(fresh[keep], sizes, pa.bool_()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "near", "sims", "fresh"])


def _merged(lists: DataFrame, most: int, name: str) -> DataFrame:
    dealt = lists.select("id", "near", "sims", "fresh").repartition("id").sortWithinPartitions("id")
    return saved(dealt.mapInArrow(partial(_best, most=most), _LISTS), name)


def _new(found: DataFrame) -> DataFrame:
    return found.withColumn("fresh", F.transform("near", lambda _: F.lit(True)))


def _top(ids: np.ndarray, sims: np.ndarray, wanted: np.ndarray, most: int) -> tuple[list, list]:
    """Per row of ``sims``, the ids and values of its best ``most`` where ``wanted``."""
    sims = np.where(wanted, sims, -np.inf)
    if sims.shape[1] > most:
        best = np.argpartition(-sims, most - 1, axis=1)[:, :most]
        sims, ids = np.take_along_axis(sims, best, axis=1), ids[best]
    else:
        ids = np.broadcast_to(ids, sims.shape)
    keep = sims > -np.inf
    return [i[k] for i, k in zip(ids, keep)], [s[k] for s, k in zip(sims, keep)]


def _plant(batches: Iterator[pa.RecordBatch], plantings: int) -> Iterator[pa.RecordBatch]:
    """Give each node one row per planting, with the sides of 30 random planes it lies on."""
    for batch in batches:
        if batch.num_rows:
            vectors = _unpacked(batch.column(1))
            for k in range(plantings):
                planes = np.random.default_rng(k).standard_normal((vectors.shape[1], 30))
                sides = ((vectors @ planes > 0) << np.arange(30)).sum(axis=1) + (k << 30)
                yield pa.RecordBatch.from_arrays([pa.array(sides), *batch.columns], names=["sides", "id", "code"])


def _meet(batches: Iterator[pa.RecordBatch], links: int) -> Iterator[pa.RecordBatch]:
    """Compare neighbours in order of ``sides`` with each other, block by block."""
    for table in _blocks(batches):
        ids, vectors = table.column("id").to_numpy(), _unpacked(table.column("code").combine_chunks())
        near, sims = _top(ids, vectors @ vectors.T, ids[:, None] != ids, links)
        columns = [pa.array(ids), pa.array(near, pa.list_(pa.int64())), pa.array(sims, pa.list_(pa.float32()))]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "near", "sims"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _BLOCK:
            table = pa.Table.from_batches(held)
            whole = len(table) // _BLOCK * _BLOCK
            yield from (table.slice(at, _BLOCK) for at in range(0, whole, _BLOCK))
            held = table.slice(whole).to_batches()
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _introduce(batches: Iterator[pa.RecordBatch], links: int) -> Iterator[pa.RecordBatch]:
    """Compare all nodes that share a neighbour, in groups of at most 128.

    Pairs that were both known there before have been compared already.
    """
    for table in _whole_groups(batches):
        centres, ids = table.column("centre").to_numpy(), table.column("id").to_numpy()
        floors = table.column("floor").to_numpy()
        fresh = table.column("fresh").to_numpy()
        vectors = _unpacked(table.column("code").combine_chunks())
        starts = np.flatnonzero(np.diff(centres, prepend=centres[0] - 1))
        owners, near, sims = [], [], []
        for start, end in zip(starts, [*starts[1:], len(centres)]):
            for at in range(start, end, _GROUP):
                part = slice(at, min(at + _GROUP, end))
                some, new = ids[part], fresh[part]
                found = vectors[part] @ vectors[part].T
                wanted = (found > floors[part, None]) & (new[:, None] | new) & (some[:, None] != some)
                if wanted.any():
                    a, b = _top(some, found, wanted, links)
                    owners.append(some)
                    near += a
                    sims += b
        if owners:
            columns = [pa.array(np.concatenate(owners)), pa.array(near, pa.list_(pa.int64())), pa.array(sims, pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "near", "sims"])


def neighbour_graph(nodes: DataFrame, links: int = LINKS, turns: int = TURNS, plantings: int = PLANTINGS) -> DataFrame:
    """Link every node (``id``, ``code``) to about its ``links`` nearest: ``id, near, sims, fresh``."""
    planted = nodes.select("id", "code").mapInArrow(partial(_plant, plantings=plantings), "sides long, id long, code binary")
    blocks = planted.repartitionByRange("sides").sortWithinPartitions("sides", "id")
    graph = _merged(_new(blocks.mapInArrow(partial(_meet, links=links), _FOUND)), links, "neighbour_graph")
    for _ in range(turns):
        floor = F.when(F.size("sims") == links, F.element_at("sims", -1)).otherwise(float("-inf")).cast("float")
        # A node also meets those that link to it, and can take links back.
        own = F.array(F.struct(F.col("id").alias("near"), F.lit(False).alias("fresh")))
        known = F.concat(F.coalesce(F.arrays_zip("near", "fresh"), F.array()), own)
        sent = nodes.select("id", "code").join(graph, "id", "left").select(
            "id", "code", floor.alias("floor"), F.explode(known).alias("link")
        )
        sent = sent.select(F.col("link.near").alias("centre"), "id", "code", "floor", F.col("link.fresh").alias("fresh"))
        met = sent.repartition("centre").sortWithinPartitions("centre", F.xxhash64("id"))
        found = met.mapInArrow(partial(_introduce, links=links // 2), _FOUND)
        old = graph.withColumn("fresh", F.transform("near", lambda _: F.lit(False)))
        graph = _merged(_new(found).union(old), links, "neighbour_graph")
    return graph


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score the neighbours of opened nodes for the query that opened them."""
    for batch in batches:
        for at in range(0, batch.num_rows, _OPENED):
            part = batch.slice(at, _OPENED)
            queries = _unpacked(part.column("code"))
            links = part.column("links")
            sizes = np.diff(links.offsets.to_numpy())
            flat = links.flatten()
            vectors = _unpacked(flat.field("code"))
            sims = np.einsum("ij,ij->i", vectors, np.repeat(queries, sizes, axis=0))
            near = flat.field("id").to_numpy()
            keep = (sims > np.repeat(part.column("floor").to_numpy(), sizes)) & (near != np.repeat(part.column("id").to_numpy(), sizes))
            kept = np.add.reduceat(np.append(keep, False).astype(np.int64), np.cumsum(sizes) - sizes)
            columns = [part.column("id"), _lists(near[keep], kept, pa.int64()), _lists(sims[keep], kept, pa.float32())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "near", "sims"])


def search(graph: DataFrame, nodes: DataFrame, asked: DataFrame, beam: int = BEAM) -> DataFrame:
    """Greedy search for the nodes ``asked`` (``id``): ``id, near, sims, fresh``, nearest first."""
    codes = nodes.select("id", "code")
    links = graph.select(F.col("id").alias("node"), F.explode("near").alias("id")).join(codes, "id")
    links = saved(links.groupBy("node").agg(F.collect_list(F.struct("id", "code")).alias("links")), "neighbour_links")
    asked = saved(asked.select("id").distinct().join(codes, "id"), "neighbour_queries")
    # Each query starts with its own node, unopened.
    start = F.array(F.lit(float("-inf")).cast("float")).alias("sims")
    found = asked.select("id", F.array("id").alias("near"), start, F.array(F.lit(True)).alias("fresh"))
    done = None
    while True:
        floor = F.when(F.size("sims") == beam, F.element_at("sims", -1)).otherwise(float("-inf")).cast("float")
        unopened = F.transform(F.filter(F.arrays_zip("near", "fresh"), lambda x: x["fresh"]), lambda x: x["near"])
        still = found.where(F.exists("fresh", lambda x: x))
        over = found.where(~F.exists("fresh", lambda x: x))
        done = over if done is None else done.union(over)
        if still.isEmpty():
            return done
        front = still.select("id", floor.alias("floor"), F.explode(unopened).alias("node")).join(asked, "id")
        scored = front.join(links, "node").select("id", "code", "floor", "links").mapInArrow(_open, _FOUND)
        old = still.withColumn("fresh", F.transform("near", lambda _: F.lit(False)))
        # Each row carries the vectors of all links of a node, so few may travel together.
        with arrow_batches(graph.sparkSession, _OPENED):
            found = _merged(_new(scored).union(old), beam, "neighbour_search")


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(c.to_pylist()), "<f8").reshape(batch.num_rows, -1) for c in batch.columns[1:3])
        if batch.num_rows:
            score = pa.array(np.einsum("ij,ij->i", a, b))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), score], names=["node", "ids", "score"])


def _read(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The usable vectors as 64-bit floats, with their squared length."""
    for batch in batches:
        ids, raw, norms = [], [], []
        for name, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = values.values
            if name is None or values is None or len(values) != size or values.null_count:
                continue
            vector = values.to_numpy().astype("<f8") + 0.0
            length = float(vector @ vector)
            if np.isfinite(length) and length > 0:
                ids.append(name)
                raw.append(vector.tobytes())
                norms.append(length)
        columns = [pa.array(ids, pa.int64()), pa.array(raw, pa.binary()), pa.array(norms, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "norm"])


def _encode(batches: Iterator[pa.RecordBatch], longest: float) -> Iterator[pa.RecordBatch]:
    """Add each vector as 32-bit floats, scaled so that the longest has length 1."""
    for batch in batches:
        if batch.num_rows:
            vectors = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<f8").reshape(batch.num_rows, -1)
            codes = pa.array([row.tobytes() for row in (vectors / np.sqrt(longest)).astype("<f4")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, codes], names=["id", "vector", "ids", "code"])


def nearest(
    vectors: DataFrame, queries: Column, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``count`` vectors with the largest inner product for every row where ``queries`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first, ties
    to the smaller id; a query is no neighbour of itself. Vectors that are NULL, zero, hold
    a NULL or non-finite component, or don't have the usual number of components take no
    part, as queries or as neighbours. The search is approximate; scores are exact.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), queries.alias("asked"))
    usual = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = rows.select("id", "vector").mapInArrow(
        partial(_read, size=usual["n"] if usual else 0), "id long, vector binary, norm double"
    )
    usable = saved(usable, "neighbour_vectors")
    longest = usable.agg(F.max("norm")).first()[0] or 1.0
    # A query needs at most count ids of equal vectors, and one more for itself.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = usable.withColumn("place", place).where(F.col("place") <= count + 1)
    nodes = few.groupBy("vector").agg(F.min("id").alias("id"), F.array_sort(F.collect_list("id")).alias("ids"))
    nodes = nodes.select("id", "vector", "ids").mapInArrow(
        partial(_encode, longest=longest), "id long, vector binary, ids array<long>, code binary"
    )
    nodes = saved(nodes, "neighbour_nodes")
    asked = usable.join(rows.where("asked").select("id"), "id", "left_semi").select(F.col("id").alias("query_id"), "vector")
    asked = saved(asked.join(nodes.select("vector", F.col("id").alias("node")), "vector").select("query_id", "node"), "neighbour_asked")

    found = search(neighbour_graph(nodes), nodes, asked.select(F.col("node").alias("id")))
    pairs = found.select(F.col("id").alias("node"), F.explode("near").alias("id"))
    pairs = pairs.union(asked.select("node", F.col("node").alias("id"))).distinct()
    exact = pairs.join(nodes.select(F.col("id").alias("node"), F.col("vector").alias("a")), "node")
    exact = exact.join(nodes.select("id", F.col("vector").alias("b"), "ids"), "id").select("node", "a", "b", "ids")
    scored = exact.mapInArrow(_exact, "node long, ids array<long>, score double")
    by_rank = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    scored = scored.select("node", "score", F.explode("ids").alias("vec_id")).withColumn("place", F.row_number().over(by_rank))
    best = scored.where(F.col("place") <= count + 1).groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best")
    )
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    listed = asked.join(best, "node").select("query_id", F.posexplode(others).alias("at", "hit"))
    return listed.select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), F.col("hit.score").alias("score"))
