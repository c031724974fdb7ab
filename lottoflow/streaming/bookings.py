"""The booking fact as a stream over both purchase feeds.

A ticket can be delivered again weeks later, so its state must never expire: the stream
keeps the best sale of every ticket key in the state store. Each batch passes on the keys
that it met for the first time, so every ticket is booked once.

A batch is written like a warehouse load: into new folders, listed in the manifest once they
are complete, under the number of the batch. A batch that runs again after a stop finds its
number there and writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lottoflow.plans import facts
from lottoflow.plans import warehouse as wh
from lottoflow.plans.conform import conform_instant, conform_lottery
from lottoflow.session import saved
from lottoflow.streaming.queries import STATE_STORE


def first_seen_sales(raw_lottery: DataFrame, raw_instant: DataFrame) -> DataFrame:
    """The sales whose ticket key no earlier batch had; within a batch, the one that the booking fact keeps."""
    sales = facts.lottery_sales(conform_lottery(raw_lottery)).unionByName(facts.instant_sales(conform_instant(raw_instant)))
    order = [c if isinstance(c, str) else None for c in facts.sale_order()]
    values = [F.col(name) if name else c for name, c in zip(order, facts.sale_order())]
    # A missing value comes last: its flag is larger than that of a value.
    ranked = [F.struct(v.isNull().alias("missing"), v.alias("value")).alias(n or "instant_game") for n, v in zip(order, values)]
    now = F.current_timestamp()  # one value for a whole batch, also when it runs again
    best = sales.withColumn("seen", now).groupBy(*facts.SALE_KEY).agg(F.min(F.struct(*ranked)).alias("best"), F.min("seen").alias("seen"))
    return best.where(F.col("seen") == now).select(
        *facts.SALE_KEY, F.concat("ticket", "line").alias("ticket_id"), *[F.col(f"best.{n}.value").alias(n) for n in order if n]
    )


def append_bookings(batch: DataFrame, number: int, target: str, websites: DataFrame, products: DataFrame) -> None:
    """Add a batch of sales to the bookings stored under ``target``, unless it is there already."""
    spark = batch.sparkSession
    loads = wh.published_loads(spark, target)
    if loads and int(loads[0].version.split("-")[0]) >= number:
        return
    old = loads[0] if loads else wh.Load(spark, target, "")
    load = wh.Load(spark, target, f"{number}-{uuid.uuid4().hex[:8]}", {t: list(f) for t, f in old.folders.items()})
    rows = saved(facts.linked_bookings(facts.bookings_of(batch), websites, products), "streamed_bookings")
    stored = old.read("bookings", wh.periods(rows)).select(*facts.BOOKING_KEY)
    load.write("bookings", rows.join(stored, facts.BOOKING_KEY, "left_anti"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    wh.publish(load)


def run_bookings(sales: DataFrame, root: str, websites: DataFrame, products: DataFrame) -> DataFrame:
    """Book every available sale, then stop; returns all bookings stored so far. Progress stays under ``root``."""
    spark, target = sales.sparkSession, f"{root}/warehouse"
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    query = (
        sales.writeStream.foreachBatch(lambda batch, number: append_bookings(batch, number, target, websites, products))
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    loads = wh.published_loads(spark, target)
    return (loads[0] if loads else wh.Load(spark, target, "")).table("bookings")
