"""Full loads that readers see only once they have passed a check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.plans import warehouse as wh
from lottoflow.plans.quality import own_violations
from lottoflow.plans.star import TABLES
from lottoflow.session import saved
from lottoflow.sources.feeds import Feeds

#: A table may lose a tenth of its rows from one load to the next.
MIN_SHARE = 0.9


def check_load(load: wh.Load, current: wh.Load | None, share: float = MIN_SHARE) -> DataFrame:
    """Whether each table of ``load`` is fit to replace that of ``current``.

    A table passes if its keys are unique and set and if it holds at least ``share`` times the
    rows that it has now. In an empty warehouse only the keys count. Returns ``table_name,
    rows, current_rows, violations, passed``.
    """
    found = wh.row_counts(load.spark, load.warehouse_dir, load)
    if current is None:
        found = found.withColumn("current_rows", F.lit(None).cast("long"))
    else:
        now = wh.row_counts(load.spark, load.warehouse_dir, current)
        found = found.join(now.withColumnRenamed("rows", "current_rows"), "table_name")
    enough = F.col("current_rows").isNull() | (F.col("rows") >= share * F.col("current_rows"))
    checked = found.join(own_violations({t: load.table(t) for t in TABLES}), "table_name")
    return checked.select("table_name", "rows", "current_rows", "violations", ((F.col("violations") == 0) & enough).alias("passed"))


def publish_if_sound(load: wh.Load, share: float = MIN_SHARE) -> DataFrame:
    """Make a written load the current one if all its tables pass; say which did, and whether it was published.

    Until then, and for good if a table fails, readers keep the load that they have.
    """
    published = wh.published_loads(load.spark, load.warehouse_dir)
    checked = saved(check_load(load, published[0] if published else None, share), "checked_load")
    sound = checked.where(~F.col("passed")).isEmpty()
    if sound:
        wh.publish(load)
    return checked.withColumn("published", F.lit(sound))


def checked_full_load(
    spark: SparkSession, feeds: Feeds, warehouse_dir: str, share: float = MIN_SHARE, **options
) -> DataFrame:
    """Load the feeds in full, and publish the result only if it is sound."""
    return publish_if_sound(wh.write_load(spark, feeds, warehouse_dir, **options), share)
