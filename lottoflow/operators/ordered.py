"""The row before or after each row of its key, without sorting a whole key in one task.

A window over one key sends all its rows to one task. Here time is cut into blocks: rows
look for their neighbour within their own (key, block), and only the first (or last) row of
a block asks the nearest block that has any, through a table with one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(
    df: DataFrame, key: str, ts: str, value: Column, name: str, ahead: bool = False, block_seconds: int = 86400 * 30
) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same ``key`` by ``ts``, or of the next one if ``ahead``.

    ``ts`` holds whole seconds and is unique within a key. The value is NULL where there is no
    such row, so pass a struct if values can be NULL themselves.
    """
    order = F.col(ts).desc() if ahead else F.col(ts).asc()
    rows = df.withColumn("__block", F.floor(F.col(ts) / block_seconds)).withColumn("__value", value)
    rows = rows.withColumn("__near", F.lag("__value").over(Window.partitionBy(key, "__block").orderBy(order)))
    last = F.min_by("__value", ts) if ahead else F.max_by("__value", ts)
    blocks = rows.groupBy(key, "__block").agg(last.alias("__last"))
    place = F.col("__block").desc() if ahead else F.col("__block").asc()
    blocks = blocks.select(key, "__block", F.lag("__last").over(Window.partitionBy(key).orderBy(place)).alias("__far"))
    found = rows.join(blocks, [key, "__block"]).withColumn(name, F.coalesce("__near", "__far"))
    return found.select(*[c for c in df.columns], name)


def changes(df: DataFrame, key: str, ts: str, columns: Sequence[str]) -> DataFrame:
    """The rows whose ``columns`` differ from those of the previous row of the same ``key``."""
    before = with_neighbour(df, key, ts, F.struct(*columns), "__before")
    return before.where(F.col("__before").isNull() | ~F.struct(*columns).eqNullSafe(F.col("__before"))).drop("__before")
