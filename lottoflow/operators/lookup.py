"""Joins against lookup tables.

A lookup is joined as it is: adaptive execution measures its bytes, broadcasts it when it
is small and splits skewed keys when it is not. It is never persisted, because a kept copy
would miss names that arrive later in the same session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_id(
    fact: DataFrame,
    dim: DataFrame,
    fact_col: str,
    dim_col: str,
    dim_id: str,
    out_col: str,
) -> DataFrame:
    """Inner-join ``fact`` to ``dim`` on ``fact_col == dim_col``; add ``dim_id`` as ``out_col``.

    A fact row whose value is missing from the lookup is dropped.
    """
    d = dim.select(F.col(dim_col).alias("__lk_key"), F.col(dim_id).alias(out_col))
    return fact.join(d, fact[fact_col] == d["__lk_key"], "inner").drop("__lk_key")
