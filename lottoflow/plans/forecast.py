"""Daily billing of each website in the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lottoflow.session import saved

DEFAULT_AS_OF = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
RECENT_DAYS = 28
#: Weekdays are compared over at most a year, as if this many even weeks had come before.
WEEKS, EVEN_WEEKS = 52, 8


def forecast_billing(star, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Expected billing per website and UTC date, for ``days`` dates from ``as_of`` on.

    A website is expected to bill what it billed per day in the last four weeks. Growth and
    weekdays are learned from all websites together, because single ones sell too little to
    tell either from chance: half of the last change between two spans of four weeks is taken
    to go on, and weekdays that sell more or less than others do so again. Bookings from
    ``as_of`` on are not read. Every website that ever sold anything has a row for each date.
    """
    now = int(as_of.timestamp())
    ago = F.floor((F.lit(now - 1) - F.col("timestamp")) / 86400)
    past = star.bookings.where(F.col("timestamp") < now).groupBy("website_id", ago.alias("ago"))
    daily = saved(past.agg(F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("billing")), "daily_billing")

    billed = lambda since, until: F.coalesce(F.sum(F.when(F.col("ago").between(since, until - 1), F.col("billing"))), F.lit(0.0))
    sites = daily.groupBy("website_id").agg((billed(0, RECENT_DAYS) / RECENT_DAYS).alias("usual"))
    last, before = billed(0, RECENT_DAYS), billed(RECENT_DAYS, 2 * RECENT_DAYS)
    growth = daily.agg(F.when((last > 0) & (before > 0), F.sqrt(F.least(last / before, F.lit(2.0)))).otherwise(1.0)).scalar()

    # Weekdays are numbered by their distance from as_of, which tells the same seven apart.
    weeks = daily.agg(F.least(F.floor(F.max("ago") / 7) + 1, F.lit(WEEKS))).scalar()
    year = daily.where(F.col("ago") < 7 * WEEKS)
    mean = year.agg(F.sum("billing")).scalar() / (7 * weeks)
    weekdays = year.groupBy((6 - F.col("ago") % 7).alias("weekday")).agg(F.sum("billing").alias("sold"))
    weekdays = weekdays.select("weekday", F.when(mean > 0, (F.col("sold") + EVEN_WEEKS * mean) / ((weeks + EVEN_WEEKS) * mean)).alias("factor"))

    names = star.websites.select(F.col("id").alias("website_id"), "name")
    dates = sites.join(names, "website_id").withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    dates = dates.withColumn("weekday", F.col("ahead") % 7).join(F.broadcast(weekdays), "weekday", "left")
    # A weekday on which nobody ever bought anything still counts the imagined weeks.
    factor = F.coalesce("factor", EVEN_WEEKS / (weeks + EVEN_WEEKS))
    first = F.lit(as_of.astimezone(dt.timezone.utc).date())
    return dates.select("name", F.date_add(first, F.col("ahead")).alias("day"), (F.col("usual") * growth * factor).alias("billing"))
