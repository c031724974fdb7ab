"""Exact-size stratified sampling: ceil(fraction * n) rows from every group.

Each row gets a repeatable pseudo-random number from a hash of its key and the seed.
A group keeps its rows with the smallest numbers. Rather than sorting a whole group
(a hot group may hold a third of the data), two per-group cut-offs are placed a few
standard deviations below and above the expected k-th number: rows under the lower
cut-off are kept outright, and only the thin band between the cut-offs is ranked.
Where a group's k-th number lies outside its band (vanishingly rare), the bands are widened
until all hold it, so the result is always exact and no group is ever ranked as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.session import saved

_MASK = (1 << 52) - 1


def uniform_from_key(seed: int, cols: Sequence[str]):
    """A number in [0, 1) that depends only on ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (h.bitwiseAND(F.lit(_MASK))).cast("double") / float(1 << 52)


def stratified_sample(
    df: DataFrame, group: str, key_cols: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Exactly ceil(fraction * n) distinct rows of each ``group`` value (n = its rows)."""
    u = "__u"
    rows = saved(df.withColumn(u, uniform_from_key(seed, key_cols)), "keyed_rows")
    counts = saved(rows.groupBy(group).agg(F.count(F.lit(1)).alias("__n")), "group_sizes")
    k = F.ceil(F.col("__n") * F.lit(fraction))
    slack, missed = 4, True
    while missed:
        width = F.sqrt(k) * slack + 10
        bounds = counts.select(
            F.col(group).alias("__group"),
            k.cast("long").alias("__k"),
            ((k - width) / F.col("__n")).alias("__lo"),
            ((k + width) / F.col("__n")).alias("__hi"),
        )
        tagged = rows.join(bounds, F.col(group).eqNullSafe(F.col("__group")))
        below = tagged.groupBy("__group").agg(
            F.count_if(F.col(u) < F.col("__lo")).alias("__n_lo"),
            F.count_if(F.col(u) < F.col("__hi")).alias("__n_hi"),
            F.first("__k").alias("__k"),
        )
        below = saved(below, "rows_below_band")
        missed = bool(below.where("__n_lo > __k OR __n_hi < __k").limit(1).count())
        slack *= 4
    tagged = tagged.join(below.select(F.col("__group").alias("__of"), "__n_lo"), F.col("__group").eqNullSafe(F.col("__of")))
    order = [F.col(u), *[F.col(c).asc_nulls_last() for c in key_cols]]
    sure = tagged.where(F.col(u) < F.col("__lo"))
    band = tagged.where((F.col(u) >= F.col("__lo")) & (F.col(u) < F.col("__hi")))
    place = F.row_number().over(Window.partitionBy("__group").orderBy(*order))
    chosen = band.withColumn("__r", place).where(F.col("__r") <= F.col("__k") - F.col("__n_lo"))
    return sure.select(*df.columns).unionByName(chosen.select(*df.columns))
