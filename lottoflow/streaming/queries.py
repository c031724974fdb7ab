"""Continuous versions of the login and instant-sales jobs (Structured Streaming).

Each builder takes streaming DataFrames and returns a streaming DataFrame; ``run``
drives one to the end of the available input with a checkpoint, so a stop and
restart neither loses nor repeats rows:

* the Parquet file sink commits each micro-batch atomically through its metadata
  log, so a replayed batch is never written twice;
* deduplication and windows keep their state in the checkpoint and drop it once
  the watermark (largest event time minus the allowed lateness) passes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.functions import natural_key_id
from lottoflow.plans.conform import conform_instant, conform_logins
from lottoflow.session import saved, subfolders
from lottoflow.streaming.feeds import (
    DAY_LATENESS,
    DEFAULT_AS_OF,
    DEFAULT_LATENESS,
    PLACE,
    ensure_control_dir,
    first_delivered,
    with_control,
    with_place,
)

SESSION_GAP = "1800 seconds"  # windows that touch are merged: a gap of exactly 1800 s continues a session


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _as_of_ts(as_of: dt.datetime):
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(as_of.timestamp())))


def _timed_logins(raw_logins: DataFrame, as_of: dt.datetime) -> DataFrame:
    typed = conform_logins(raw_logins)
    ok = typed.where(F.col("datetime").isNotNull() & (F.col("datetime") < _as_of_ts(as_of)))
    return ok.select(F.col("datetime").alias("event_time"), "timestamp", "site", "customernumber")


def _data_after_watermark(valid: DataFrame, control: DataFrame, as_of: dt.datetime, lateness: str,
                          time_col: str = "event_time") -> DataFrame:
    """Stack validated data rows with control markers, watermark them, then keep the data rows.

    Spark moves filters that do not mention the event-time column below the watermark,
    which would remove the markers before they can advance it. So data rows are
    validated before stacking, and the only filter after the watermark is on the
    event-time column: data rows lie before ``as_of``, markers after it.
    """
    stacked = with_control(valid, control, time_col).drop("is_control").withWatermark(time_col, lateness)
    return stacked.where(F.col(time_col) < _as_of_ts(as_of))


def logins_by_site_hour(raw_logins: DataFrame, control: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Deduplicated logins per site and UTC hour, emitted once each hour is final."""
    valid = _timed_logins(raw_logins, as_of).where(F.col("customernumber").isNotNull() & F.col("site").isNotNull())
    counted = _data_after_watermark(valid, control, as_of, lateness).dropDuplicates(
        ["customernumber", "site", "event_time"]
    )
    agg = counted.groupBy("site", F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("logins"))
    return agg.select("site", F.col("w.start").alias("window_start"), F.col("logins").cast("long"))


def fact_logins_stream(raw_logins: DataFrame, websites: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """New login fact rows, one per (customer, site, second), linked to a stored website table."""
    events = _timed_logins(raw_logins, as_of).withWatermark("event_time", lateness)
    keyed = events.where(F.col("customernumber").isNotNull() & F.col("site").isNotNull()).dropDuplicates(
        ["customernumber", "site", "event_time"]
    )
    sites = websites.select(F.col("name").alias("site"), F.col("id").alias("website_id"))
    linked = keyed.join(sites, "site")
    return linked.select(
        natural_key_id("customernumber", "website_id", "timestamp").alias("id"),
        "customernumber",
        "website_id",
        "timestamp",
    )


def instant_sales_by_site_day(raw_instant: DataFrame, control: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                              lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Instant-game lines and stakes per site and UTC day, one line per ticket line key."""
    typed = conform_instant(with_place(raw_instant), keep=list(PLACE))
    valid = typed.where(
        F.col("datetime").isNotNull()
        & (F.col("datetime") < _as_of_ts(as_of))
        & F.col("site").isNotNull()
        & F.col("customernumber").isNotNull()
        & F.col("gamename").isNotNull()
        & F.col("ticketexternalid").isNotNull()
        & F.col("aggregationkey").isNotNull()
    ).select(
        F.col("datetime").alias("event_time"), "site", "customernumber", "gamename", "ticketexternalid",
        "aggregationkey", "priceineur", *PLACE,
    )
    # Later deliveries can't change a line; of those that arrive together, the first one counts.
    valid = first_delivered(valid, ["ticketexternalid", "aggregationkey"])
    lines = _data_after_watermark(valid, control, as_of, lateness).dropDuplicates(
        ["ticketexternalid", "aggregationkey"]
    )
    agg = lines.groupBy("site", F.window("event_time", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("priceineur").alias("stakes")
    )
    return agg.select(
        "site",
        F.to_date(F.col("w.start")).alias("day"),
        F.col("lines").cast("long"),
        F.coalesce(F.col("stakes"), F.lit(0)).cast("decimal(38,2)").alias("stakes"),
    )


def login_sessions_stream(raw_logins: DataFrame, control: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                          lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Customer login sessions (all sites together), emitted once 30 silent minutes close them."""
    valid = _timed_logins(raw_logins, as_of).where(F.col("customernumber").isNotNull() & F.col("site").isNotNull())
    keyed = _data_after_watermark(valid, control, as_of, lateness).dropDuplicates(
        ["customernumber", "site", "event_time"]
    )
    sessions = keyed.groupBy("customernumber", F.session_window("event_time", SESSION_GAP).alias("s")).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("n_logins"),
    )
    return sessions.select("customernumber", "session_start", "session_end", F.col("n_logins").cast("long"))


def active_customers_by_day_stream(raw_logins: DataFrame, control: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                                   lateness: str = DAY_LATENESS) -> DataFrame:
    """Exact distinct login customers per UTC day, emitted once each day is final.

    The watermark runs on the day's start, which keeps the (customer, day) dedup state
    bounded. A day starts up to a day before its rows, so one more day of lateness is allowed.
    """
    logins = _timed_logins(raw_logins, as_of).where(F.col("customernumber").isNotNull())
    days = logins.select("customernumber", F.date_trunc("day", F.col("event_time")).alias("day_start"))
    marks = control.select(F.date_trunc("day", F.col("close_time")).alias("close_time"))
    pairs = _data_after_watermark(days, marks, as_of, lateness, "day_start").dropDuplicates(
        ["customernumber", "day_start"]
    )
    agg = pairs.groupBy(F.window("day_start", "1 day").alias("w")).agg(F.count(F.lit(1)).alias("active_customers"))
    return agg.select(F.to_date(F.col("w.start")).alias("day"), F.col("active_customers").cast("long"))


def run(df: DataFrame, sink_dir: str, checkpoint_dir: str, query_name: str | None = None) -> None:
    """Process every available input file, then stop (progress stays in the checkpoint)."""
    # Keys of deduplicated lines are kept for good, so state must not live in memory.
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = (
        df.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# How the windows that a stream still holds in its state read as rows of its result.
OPEN_WINDOWS = {
    "logins_by_site_hour": ["key.site", "key.window.start AS window_start", "value.count AS logins"],
    "instant_sales_by_site_day": [
        "key.site", "to_date(key.window.start) AS day", "value.count AS lines",
        "CAST(coalesce(value.sum, 0) AS decimal(38,2)) AS stakes",
    ],
    "login_sessions": [
        "value.customernumber", "value.min AS session_start", "value.max AS session_end", "value.count AS n_logins",
    ],
    "active_customers_by_day": ["to_date(key.window.start) AS day", "value.count AS active_customers"],
}


def run_and_close(spark: SparkSession, build, root: str, open_windows: list[str], close: bool = True) -> DataFrame:
    """Run a windowed stream to the end of its input; with ``close``, add the windows that are still open.

    ``build(control_df)`` returns the streaming DataFrame; ``open_windows`` are expressions
    over its state (see ``OPEN_WINDOWS``). Output and checkpoint live under ``root`` and stay
    open: a later run takes up new deliveries. Windows that can still change are not
    committed. They are read from the checkpointed state, so each row counts either there or
    in a committed window, and no part of the feed is read again.
    """
    from lottoflow.streaming.feeds import control_stream

    control_dir, sink_dir, ckpt = f"{root}/control", f"{root}/out", f"{root}/checkpoint"
    ensure_control_dir(spark, control_dir)
    stream = build(control_stream(spark, control_dir))
    schema = stream.schema
    run(stream, sink_dir, ckpt)
    # Read with the stream's schema: an output that holds no rows yet has no files to infer it from.
    committed = spark.read.schema(schema).parquet(sink_dir)
    if not close or "state" not in subfolders(spark, ckpt):
        return committed
    state = spark.read.format("statestore").option("operatorId", 0).load(ckpt)
    # Written down at once: the state moves on with the next run.
    return committed.unionByName(saved(state.selectExpr(*open_windows), "open_windows"))
