"""Exact global ranks computed without a single-partition window.

``count_below`` answers "how many rows have a strictly smaller value" for every row.
Values are first counted (one row per distinct value), range-partitioned so equal
values share a partition, and prefix-summed inside each partition; a tiny table of
per-partition totals turns local prefixes into global ones. No task ever holds more
than one range partition of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.session import checkpoint_root


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def count_below(df: DataFrame, value: Column | str, out_col: str = "below", partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the number of rows of ``df`` whose value is strictly smaller.

    NULL values get NULL. Pass a negated value to count strictly larger ones.
    """
    checkpoint_root(df.sparkSession)
    v = F.col(value) if isinstance(value, str) else value
    base = df.withColumn("__v", v)
    hist = base.where(F.col("__v").isNotNull()).groupBy("__v").agg(F.count(F.lit(1)).alias("__cnt"))
    n_parts = partitions or _partitions(df)
    parted = hist.repartitionByRange(n_parts, "__v").withColumn("__pid", F.spark_partition_id())
    # Freeze the partition assignment so both uses below see the same one.
    parted = parted.checkpoint(eager=True)

    w_local = Window.partitionBy("__pid").orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
    local = parted.withColumn("__local", F.coalesce(F.sum("__cnt").over(w_local), F.lit(0)))
    totals = parted.groupBy("__pid").agg(F.sum("__cnt").alias("__tot"))
    w_off = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", F.coalesce(F.sum("__tot").over(w_off), F.lit(0)).alias("__off"))
    ranks = local.join(F.broadcast(offsets), "__pid").select(
        "__v", (F.col("__local") + F.col("__off")).cast("long").alias(out_col)
    )
    return base.join(ranks, "__v", "left").drop("__v")
