"""Gap-based sessionization that never sorts one key's whole history in one task.

A naive ``Window.partitionBy(customer).orderBy(time)`` puts every event of a
customer into one task; one monitoring account holding a tenth of all logins would
then be sorted by a single core. Here the events are first cut into fixed time
blocks longer than the gap. Sessions are found inside each (key, block), whose size
is bounded by the block length, and the per-block pieces are stitched together per
key; a key has at most one piece per block plus one per gap, a number bounded by the
time span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame,
    key: str,
    ts: str,
    gap: int,
    distinct_col: str | None = None,
    block_seconds: int = 86400,
) -> DataFrame:
    """Sessions per ``key``: a new one starts where the gap to the previous event exceeds ``gap``.

    ``events`` holds one row per event with integer epoch seconds in ``ts``. Returns
    ``key, session_start, session_end, n_events`` and, when ``distinct_col`` is given,
    ``n_distinct`` (distinct values of that column within the session).
    """
    if block_seconds <= gap:
        raise ValueError("block_seconds must exceed the session gap")
    cols = [key, ts] + ([distinct_col] if distinct_col else [])
    e = events.select(*cols).withColumn("__block", F.floor(F.col(ts) / block_seconds))

    w_block = Window.partitionBy(key, "__block").orderBy(ts)
    prev = F.lag(ts).over(w_block)
    starts = e.withColumn("__start", F.when(prev.isNull() | ((F.col(ts) - prev) > gap), 1).otherwise(0))
    local = starts.withColumn(
        "__local", F.sum("__start").over(w_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    piece = [key, "__block", "__local"]
    pieces = local.groupBy(*piece).agg(F.min(ts).alias("__lstart"), F.max(ts).alias("__lend"))

    w_key = Window.partitionBy(key).orderBy("__lstart")
    prev_end = F.lag("__lend").over(w_key)
    stitched = pieces.withColumn(
        "__new", F.when(prev_end.isNull() | ((F.col("__lstart") - prev_end) > gap), 1).otherwise(0)
    ).withColumn("__sid", F.sum("__new").over(w_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # Tag every event with its session; the final grouping is combined map-side, so even a
    # session holding a large share of the events never reaches one task row by row.
    tagged = local.join(stitched.select(*piece, "__sid"), piece)
    aggs = [
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        F.count(F.lit(1)).cast("long").alias("n_events"),
    ]
    if distinct_col:
        aggs.append(F.count_distinct(distinct_col).cast("long").alias("n_distinct"))
    return tagged.groupBy(key, "__sid").agg(*aggs).drop("__sid")
