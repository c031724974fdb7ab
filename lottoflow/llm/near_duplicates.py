"""Near-duplicate groups of documents by min-max hashing.

Every document becomes its set of word shingles. Each permutation of the hash space keeps
two values of a set, the smallest and the largest, so a signature needs half the hash
evaluations of plain MinHash. Signatures are cut into bands; documents that share a band
are candidates, and a candidate pair is linked only if the Jaccard similarity of the full
sets reaches the bound.

Large groups stay cheap because documents with the same set are merged first, and because
only links that can still join two components are checked. Each document of a bucket is
first compared with the bucket's hub, then with the centre of all documents around that hub.
Only documents which that leaves in different components are compared with each other, and
of these only pairs that differ from the centre in enough of the same shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.llm.words import mix, shingle_set, spread
from lottoflow.operators.components import connected_components
from lottoflow.session import saved

PERMUTATIONS = 90
BAND_VALUES = 6
_BLOCK = 2048


def band_keys(shingles: np.ndarray, permutations: int = PERMUTATIONS, width: int = BAND_VALUES) -> np.ndarray:
    """The band hashes of a shingle set: ``2 * permutations / width`` of them."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    factors = (spread(permutations, 3) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
    shifts = (spread(permutations, 4) >> np.uint64(32)).astype(np.uint32)[:, None]
    low = np.full(permutations, 0xFFFFFFFF, dtype=np.uint32)
    high = np.zeros(permutations, dtype=np.uint32)
    for at in range(0, len(short), _BLOCK):
        moved = short[None, at : at + _BLOCK] * factors + shifts
        np.minimum(low, moved.min(axis=1), out=low)
        np.maximum(high, moved.max(axis=1), out=high)
    bands = np.concatenate([low, high]).astype(np.uint64).reshape(-1, width)
    keys = spread(len(bands), 5)
    for k in range(width):
        keys = mix(keys ^ bands[:, k])
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes, first, second, keys = [], [], [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            shingles = shingle_set(text.as_py(), words)
            ids.append(doc)
            sizes.append(len(shingles))
            first.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            second.append(int(mix(shingles ^ np.uint64(6)).sum(dtype=np.uint64).view(np.int64)))
            keys.append(band_keys(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
             pa.array(second, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            names=["id", "size", "set_a", "set_b", "keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            sets = [shingle_set(text.as_py(), words).view(np.int64) for text in part.column(1)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"]
            )


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with both full shingle sets."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_of_b"))
    return pairs.join(left, "a").join(right, "b")


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b``, with ``linked``: whether their full sets are similar enough."""
    common = F.size(F.array_intersect("set_of_a", "set_of_b"))
    joint = F.size("set_of_a") + F.size("set_of_b") - common
    return _with_sets(pairs, sets).select("a", "b", (common >= joint * similarity - 1e-6).alias("linked"))


def _edits(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingles in which each ``id`` differs from its ``hub``, one ``edit`` a row.

    ``size`` is the document's own number of shingles, ``more`` by how many it exceeds the hub's.
    """
    pairs = groups.withColumnsRenamed({"hub": "a", "id": "b"})
    edits = F.concat(F.array_except("set_of_a", "set_of_b"), F.array_except("set_of_b", "set_of_a"))
    size = F.size("set_of_b")
    found = _with_sets(pairs, sets).withColumns({"size": size, "more": size - F.size("set_of_a"), "edits": edits})
    found = found.withColumn("n_edits", F.size("edits")).withColumn("edit", F.explode("edits"))
    return found.drop("set_of_a", "set_of_b", "edits").withColumnsRenamed({"a": "hub", "b": "id"})


def _open_groups(compared: DataFrame, links: DataFrame) -> DataFrame:
    """The documents around each hub, where links leave some of them apart from the hub.

    Returns ``hub, id`` with the component of each, ``hub_label`` and ``label``.
    """
    labels = saved(connected_components(links, "a", "b"), "near_duplicate_labels")
    groups = compared.select(F.col("a").alias("hub"), F.col("b").alias("id"))
    groups = groups.join(labels.select(F.col("node").alias("id"), "label"), "id", "left")
    groups = groups.join(labels.select(F.col("node").alias("hub"), F.col("label").alias("hub_label")), "hub", "left")
    groups = groups.withColumns({"label": F.coalesce("label", "id"), "hub_label": F.coalesce("hub_label", "hub")})
    apart = groups.groupBy("hub").agg(F.count("*").alias("n"), F.max(F.col("label") != F.col("hub_label")).alias("apart"))
    return groups.join(apart.where("n > 1 AND apart"), "hub", "left_semi").select("hub", "id", "label", "hub_label")


def _centres(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of each group's centre and its other documents.

    The centre has the smallest sum of differences from all others. An edit held by f of n
    documents adds n - 2 f to that sum, so no two documents need to be compared for it.
    """
    edits = saved(_edits(groups.select("hub", "id"), sets).select("hub", "id", "edit"), "near_duplicate_edits")
    held = edits.groupBy("hub", "edit").agg(F.count("*").alias("f"))
    sizes = groups.groupBy("hub").agg(F.count("*").alias("n"))
    sums = edits.join(held, ["hub", "edit"]).join(sizes, "hub").groupBy("hub", "id").agg(F.sum(F.expr("n - 2 * f")).alias("sum"))
    centres = sums.groupBy("hub").agg(F.min(F.struct("sum", "id"))["id"].alias("a"))
    return groups.join(centres, "hub").where("id <> a").select("a", F.col("id").alias("b")).distinct()


def _mates_to_compare(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` around one hub that may be linked, though in different components.

    At least one of the two, x, is in another component than the hub. With n the number of
    edits of each, they can be linked only if they share
    ``(n_x + n_y - r (|x| + |y|)) / 2`` edits, where ``r = (1 - similarity) / (1 + similarity)``.
    So all but that many of y's edits are enough to find x, and those that the fewest such x
    have are taken.
    """
    r = (1 - similarity) / (1 + similarity)
    edits = saved(_edits(groups, sets), "near_duplicate_edits").withColumn("far", F.col("label") != F.col("hub_label"))
    held = edits.groupBy("hub", "edit").agg(F.count("*").alias("held"), F.count_if("far").alias("holders"))
    one = Window.partitionBy("hub", "id")
    others = F.col("holders") - F.col("far").cast("int")
    edits = edits.join(held, ["hub", "edit"]).withColumn("others", others).select(
        "hub", "edit", "id", "label", "size", "n_edits", "others", "far", "held",
        F.row_number().over(one.orderBy("others", "edit")).alias("place"), F.count_if(F.col("held") > 1).over(one).alias("common"),
    )
    edits = saved(edits, "near_duplicate_edits")
    x, y = edits.where("far AND held > 1").alias("x"), edits.where("others > 0").alias("y")
    needed = (F.col("x.n_edits") + F.col("y.n_edits") - r * (F.col("x.size") + F.col("y.size"))) / 2 - 1e-6
    met = x.join(
        y,
        (F.col("x.hub") == F.col("y.hub")) & (F.col("x.edit") == F.col("y.edit")) & (F.col("x.label") != F.col("y.label"))
        & (F.col("y.place") < F.col("y.n_edits") - needed + 1) & (F.least("x.common", "y.common") >= needed),
    )
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _links(buckets: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links ``a, b`` between different sets that keep every component connected."""
    counts = buckets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = saved(buckets.join(counts, "key"), "near_duplicate_buckets")
    weights = shared.groupBy("id").agg(F.sum("members").alias("weight"))
    hubs = shared.join(weights, "id").groupBy("key").agg(F.max(F.struct("weight", "id"))["id"].alias("a"))
    sets = saved(
        docs.join(weights, "id", "left_semi").mapInArrow(partial(_sets, words=words), "id long, shingles array<long>")
        .dropDuplicates(["id"]),
        "near_duplicate_sets",
    )
    first = shared.join(hubs, "key").where("id <> a").select("a", F.col("id").alias("b")).distinct()
    first = saved(_linked(first, sets, similarity), "near_duplicate_hubs")
    links = first.where("linked").select("a", "b")
    second = _centres(saved(_open_groups(first, links), "near_duplicate_groups"), sets)
    second = saved(_linked(second, sets, similarity), "near_duplicate_centres")
    links = links.union(second.where("linked").select("a", "b"))
    rest = _mates_to_compare(_open_groups(second, links), sets, similarity)
    return links.union(_linked(rest, sets, similarity).where("linked").select("a", "b"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """The near-duplicate group of every document.

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``similarity`` (in whole percent). Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable through links) and
    ``kept`` (true for that document).

    A NULL text, or one without words, has no shingles and is linked with nothing. A row
    with a NULL id forms no group: its component is NULL and it is kept. Repeated rows of
    one id get equal results. A band of six values is shared by a pair at the bound with
    probability 0.26, so one of 30 bands catches it in all but 1 of 9,000 cases.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signatures = saved(
        rows.mapInArrow(
            partial(_signatures, words=words), "id long, size long, set_a long, set_b long, keys array<long>"
        ),
        "near_duplicate_signatures",
    )
    known = signatures.where("size > 0 AND id IS NOT NULL")
    classes = known.groupBy("set_a", "set_b").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.first("keys").alias("keys")
    )
    classes = saved(classes, "near_duplicate_classes")
    buckets = classes.select("id", F.explode("keys").alias("key"))
    labels = connected_components(_links(buckets, rows, words, similarity), "a", "b")
    classes = classes.join(labels.withColumnRenamed("node", "id"), "id", "left")
    classes = classes.select("set_a", "set_b", F.coalesce("label", "id").alias("component_id"))
    grouped = known.join(classes, ["set_a", "set_b"]).select("id", "size", "component_id")
    alone = signatures.where("size = 0 OR id IS NULL").select("id", "size", F.col("id").alias("component_id"))
    return grouped.union(alone).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    Repeated rows of one id are reduced to one; rows with a NULL id all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, words, similarity)
    kept = groups.where("kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias("__kept_id")).distinct()
    named = docs.where(F.col(id_col).isNotNull())
    stay = named.join(kept, named[id_col] == kept["__kept_id"], "left_semi").dropDuplicates([id_col])
    return stay.union(docs.where(F.col(id_col).isNull()))
