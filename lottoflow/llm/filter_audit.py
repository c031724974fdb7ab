"""How document filters interact: what each one removes depends on those before it.

Every document gets the set of filters that it fails, as bits of one number. Only the sizes
of these combinations matter from there on: a table of at most 32 rows for each part of the
corpus answers, for every order of the filters, what each step removes, what it would have
removed had others not been faster, and what it alone catches.

The last filter drops texts that repeat an earlier document's. It asks whether a document
with the same text and a smaller id exists: a left semi join on the text's hash, the text
itself and the id. One row per repeated text answers for all its copies, so a text that a
third of the corpus shares joins to a single row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lottoflow.session import saved

#: A: fewer words than this. B: a smaller share of distinct words. C: a larger share of capitals. D: any sign.
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT, SIGNS = 200, 50, 3, b"#$%&*|"
#: E: the text of an earlier document.
FILTERS = "ABCDE"
_BIT = {name: 1 << k for k, name in enumerate(FILTERS)}
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_NOT_FIRST = bytes(range(0x80, 0xC0))  # bytes of a code point after its first


def failed_rules(text: bytes) -> int:
    """The bits of filters A to D that a text fails. Words lie between ASCII blanks."""
    words = text.split()
    chars = len(text.translate(None, _NOT_FIRST))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        _BIT["A"] * (len(words) < LEAST_WORDS)
        + _BIT["B"] * (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words))
        + _BIT["C"] * (100 * capitals > MOST_CAPITALS_PERCENT * chars)
        + _BIT["D"] * any(sign in text for sign in SIGNS)
    )


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed = pa.array([failed_rules(text.as_py()) for text in batch.column(3)], pa.int32())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], failed], names=["doc_id", "part", "hash", "failed"])


def repeats(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """The ids of documents whose text a document with a smaller id has.

    ``texts`` holds ``doc_id``, ``hash`` and ``text``; ``hashes`` its first two columns.
    """
    shared = saved(hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "shared_hashes")
    copies = saved(texts.join(shared, "hash", "left_semi"), "copied_texts")
    first = saved(copies.groupBy("hash", "text").agg(F.min("doc_id").alias("first")), "first_copies")
    same = (copies["hash"] == first["hash"]) & (copies["text"] == first["text"]) & (copies["doc_id"] > first["first"])
    return copies.join(first, same, "left_semi").select("doc_id")


def combinations(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """How many documents of each part fail which filters: ``part, failed, n, good, toxic``.

    ``labels`` (``doc_id, quality, toxic``) may cover some documents only. A NULL text or
    part counts as empty. Rows that share an id are one document, which fails what any of
    them fails and belongs to the smallest of their parts; so do all rows without an id.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.xxhash64(text).alias("hash"), text.alias("text"),
    )
    judged = rows.withColumn("text", F.col("text").cast("binary"))
    judged = saved(judged.mapInArrow(_judged, "doc_id long, part string, hash long, failed int"), "judged_documents")
    copied = repeats(rows.select("doc_id", "hash", "text"), judged.select("doc_id", "hash"))
    none, no = F.lit(None).cast("string").alias("part"), F.lit(0)
    marks = labels.select(
        F.col("doc_id").cast("long"), none, no.alias("failed"),
        (F.col("quality") == 1).cast("int").alias("good"), (F.col("toxic") == 1).cast("int").alias("toxic"),
    )
    findings = (
        judged.select("doc_id", "part", "failed", no.alias("good"), no.alias("toxic"))
        .union(copied.select("doc_id", none, F.lit(_BIT["E"]), no, no))
        .union(marks)
    )
    known = findings.groupBy("doc_id").agg(
        F.min("part").alias("part"), F.bit_or("failed").alias("failed"), F.max("good").alias("good"), F.max("toxic").alias("toxic")
    )
    return known.where("part IS NOT NULL").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), no).alias("good"), F.coalesce(F.sum("toxic"), no).alias("toxic")
    )


def audit_orders(found: DataFrame) -> DataFrame:
    """What every filter does at every place of every order, from the table of combinations.

    One row per part, ``filter_order`` and ``step``, about the filter at that step: ``kept``
    (left after it), ``removed`` (by it), ``redundant`` (it would fail them, but they are
    gone), ``unique_fails`` (no other filter fails them), ``good_lost`` and ``toxic_lost``
    (labelled ones among the removed). ``shapley`` adds up what the step's filter removes over all orders: a document that
    fails k filters goes to each of them in one k-th of the orders.
    """
    orders = list(permutations(FILTERS))
    steps = [
        (f"'{''.join(order)}'", k + 1, _BIT[name], sum(_BIT[earlier] for earlier in order[:k]))
        for order in orders for k, name in enumerate(order)
    ]
    literal = ",".join(f"struct({order} as filter_order, {k} as step, {own} as own, {before} as before)" for order, k, own, before in steps)
    rows = found.select("*", F.inline(F.expr(f"array({literal})")))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0
    total = lambda condition, value="n": F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")
    shares = F.col("n") * F.lit(len(orders)) / F.greatest(F.bit_count("failed"), F.lit(1))
    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, shares).otherwise(0)).cast("long").alias("shapley"),
    )
