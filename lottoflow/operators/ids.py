"""Dense surrogate ids for dimensions numbered in name order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lottoflow.operators.ranking import count_below
from lottoflow.session import saved


def dense_ids(names: DataFrame, name_col: str = "name", id_col: str = "id", start: Column | int = 0) -> DataFrame:
    """Number distinct names 0, 1, 2, ... (plus ``start``) in ascending binary order.

    ``names`` must hold one row per name. Names are ranked through range partitions, so no
    task holds them all. They are stored first, since ranking needs them twice and finding
    them may take a pass over whole feeds.
    """
    names = saved(names, "names")
    base = start if isinstance(start, Column) else F.lit(start)
    others = [c for c in names.columns if c != id_col]
    ranked = count_below(names, name_col, "__below")
    return ranked.select((F.col("__below") + base).cast("long").alias(id_col), *others)
