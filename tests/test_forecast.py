"""Billing forecasts: measured against what came true, and defined for scant histories."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from lottoflow.plans.forecast import forecast_billing
from lottoflow.plans.star import Star, StoredStar
from tests.oracle import data_dir

AS_OF = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
DAY = 86400


def test_forecast_is_no_worse_than_repeating_the_last_weeks(spark):
    star = Star.from_dir(spark, data_dir("sf0.1"))
    names = {r.id: r.name for r in star.websites.collect()}
    now, billed = int(AS_OF.timestamp()), collections.Counter()
    near = star.bookings.where(F.col("timestamp").between(now - 28 * DAY, now + 28 * DAY - 1))
    for r in near.groupBy("website_id", F.floor((F.col("timestamp") - now) / DAY).alias("d")).agg(F.sum("amount").alias("s")).collect():
        billed[names[r.website_id], r.d] = float(r.s or 0)
    rows = forecast_billing(star).collect()
    assert len({(r.name, r.day) for r in rows}) == len(rows) == 28 * len({r.name for r in rows})
    error = plain = 0.0
    for r in rows:
        true = billed[r.name, (r.day - AS_OF.date()).days]
        error += (r.billing - true) ** 2
        plain += (sum(billed[r.name, -d] for d in range(1, 29)) / 28 - true) ** 2
    assert error <= plain


def _star(spark, rows):
    bookings = spark.createDataFrame(rows, "website_id long, timestamp long, amount int").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    return StoredStar({"bookings": bookings, "websites": spark.createDataFrame([(0, "a"), (1, "b")], "id long, name string")})


def test_later_bookings_and_scant_histories(spark):
    now = int(AS_OF.timestamp())
    rows = [(0, now - 400 * DAY, 5), (1, now - 1, None), (1, now, 100)]
    found = forecast_billing(_star(spark, rows), AS_OF, 3).collect()
    assert sorted((r.name, r.day.day, r.billing) for r in found) == [(n, d, 0.0) for n in "ab" for d in (1, 2, 3)]
    assert forecast_billing(_star(spark, rows[2:]), AS_OF).collect() == []


def test_weekday_pattern_is_repeated(spark):
    now = int(AS_OF.timestamp())
    rows = [(0, now - d * DAY, 70 if d % 7 == 0 else 7) for d in range(1, 366)]
    found = [r.billing for r in forecast_billing(_star(spark, rows), AS_OF, 14).orderBy("day").collect()]
    assert found[:7] == found[7:] and found[0] > 4 * found[1]
