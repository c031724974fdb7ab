"""Keep one row per key with a deterministic choice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending_nulls_last(cols: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (ascending, NULLs last).

    Written as ``row_number() == 1``, which Spark plans as a partial top-1 per key
    before the shuffle and a final one after it, so a key with millions of rows sends
    only one row per input partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*ascending_nulls_last(order))
    rn = "__keep_first_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def remaining_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Columns of ``df`` in order, without ``exclude``."""
    skip = set(exclude)
    return [c for c in df.columns if c not in skip]
