"""Streaming jobs: equal to their batch definitions, restart-safe, late rows handled."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lottoflow import jobs
from lottoflow.operators.sessions import sessionize
from lottoflow.plans.conform import conform_instant, conform_logins
from lottoflow.sources.feeds import LOGINS_SCHEMA, read_feed
from lottoflow.streaming import feeds as sf
from lottoflow.plans import warehouse as wh
from lottoflow.sources.feeds import FEEDS
from lottoflow.streaming import bookings as sb
from lottoflow.streaming import queries as sq
from tests.oracle import assert_same_rows, data_dir, spark_rows

AS_OF = int(dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc).timestamp())


def _valid_logins(spark, base):
    typed = conform_logins(read_feed(spark, base, "logins"))
    return typed.where(F.col("timestamp").isNotNull() & (F.col("timestamp") < AS_OF))


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_logins_by_site_hour_equals_batch(spark, base):
    got = jobs.stream_logins_by_site_hour(spark, base)
    keys = (
        _valid_logins(spark, base)
        .where("customernumber IS NOT NULL AND site IS NOT NULL")
        .select("customernumber", "site", "timestamp", "datetime")
        .distinct()
    )
    expected = keys.groupBy("site", F.date_trunc("hour", "datetime").alias("window_start")).agg(
        F.count(F.lit(1)).cast("long").alias("logins")
    )
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_active_customers_by_day_equals_batch(spark, base):
    got = jobs.stream_active_customers_by_day(spark, base)
    expected = (
        _valid_logins(spark, base)
        .where("customernumber IS NOT NULL")
        .groupBy(F.to_date("datetime").alias("day"))
        .agg(F.count_distinct("customernumber").cast("long").alias("active_customers"))
    )
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_fact_logins_stream_equals_batch(spark, base):
    got = jobs.stream_fact_logins(spark, base)
    expected = jobs.fact_logins(spark, base).where(F.col("timestamp") < AS_OF)
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_login_sessions_stream_equals_batch(spark, base):
    got = jobs.stream_login_sessions(spark, base)
    keys = (
        _valid_logins(spark, base)
        .where("customernumber IS NOT NULL AND site IS NOT NULL")
        .select("customernumber", "site", "timestamp")
        .distinct()
    )
    expected = sessionize(keys, "customernumber", "timestamp", 1800).select(
        "customernumber", "session_start", "session_end", F.col("n_events").alias("n_logins")
    )
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_instant_sales_equals_batch(spark, base):
    got = jobs.stream_instant_sales_by_site_day(spark, base)
    typed = conform_instant(read_feed(spark, base, "instant")).where(
        F.col("timestamp").isNotNull() & (F.col("timestamp") < AS_OF)
    )
    valid = typed.where(
        "site IS NOT NULL AND customernumber IS NOT NULL AND gamename IS NOT NULL "
        "AND ticketexternalid IS NOT NULL AND aggregationkey IS NOT NULL"
    )
    # One stream batch: the first delivered row of a line key is the first in stored order.
    first = valid.withColumn("pos", F.monotonically_increasing_id())
    from pyspark.sql import Window

    w = Window.partitionBy("ticketexternalid", "aggregationkey").orderBy("pos")
    one = first.withColumn("r", F.row_number().over(w)).where("r = 1")
    expected = one.groupBy("site", F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.coalesce(F.sum("priceineur"), F.lit(0)).cast("decimal(38,2)").alias("stakes"),
    )
    assert_same_rows(spark_rows(got), spark_rows(expected))


# Made-up login rows for the restart and lateness tests.
def _rows(day: int, hour: int, site: str, cust: str, minute: int = 0):
    return (f"2019-03-{day:02d} {hour:02d}:{minute:02d}:00.1234567", site, cust)


def _write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, LOGINS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name)
    )


def test_restart_counts_once_and_drops_only_very_late(spark):
    root = tempfile.mkdtemp(prefix="stream-restart-")
    landing = os.path.join(root, "landing")
    batch1 = [_rows(20, 10, "websiteA", "1"), _rows(20, 10, "websiteA", "1"), _rows(20, 11, "websiteB", "2"),
              ("n/a", "websiteA", "3"), _rows(20, 10, None, "4"), _rows(20, 10, "websiteA", "C12")]
    # Second delivery: a repeat of a counted row, a row 2 days late (kept), a row 12 days late (droppable)
    # and a new row that moves event time forward.
    batch2 = [_rows(20, 10, "websiteA", "1"), _rows(18, 9, "websiteA", "5"), _rows(8, 9, "websiteA", "6"),
              _rows(28, 23, "websiteC", "7")]
    _write_batch(spark, landing, "b1", batch1)

    def build(control):
        raw = spark.readStream.schema(LOGINS_SCHEMA).parquet(os.path.join(landing, "*"))
        return sq.logins_by_site_hour(raw, control)

    work = os.path.join(root, "work")
    sq.run_and_close(spark, build, work, sq.OPEN_WINDOWS["logins_by_site_hour"], close=False)
    _write_batch(spark, landing, "b2", batch2)
    out = sq.run_and_close(spark, build, work, sq.OPEN_WINDOWS["logins_by_site_hour"])
    got = {(r.site, r.window_start.strftime("%d %H")): r.logins for r in out.collect()}
    assert got[("websiteA", "20 10")] == 1
    assert got[("websiteB", "20 11")] == 1
    assert got[("websiteA", "18 09")] == 1
    assert got[("websiteC", "28 23")] == 1
    assert ("websiteA", "08 09") not in got or got[("websiteA", "08 09")] == 1
    assert sum(got.values()) in (4, 5)
    # A rerun with nothing new changes nothing.
    again = sq.run_and_close(spark, build, work, sq.OPEN_WINDOWS["logins_by_site_hour"])
    assert sorted(spark_rows(again)) == sorted(spark_rows(out))


def test_exact_path_glob_matches_only_that_path():
    assert sf.exact_path_glob("/a/b/customer_logins.parquet") == "/a/b/customer_logins.parque[t]"


def _two_deliveries(spark, schema, batch1, batch2, build, windows=None, fact=False):
    root = tempfile.mkdtemp(prefix="stream-two-")
    landing = os.path.join(root, "landing")

    def write(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, name))

    def source():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))

    work = os.path.join(root, "work")
    write("b1", batch1)
    if fact:
        sq.run(build(source()), f"{work}/out", f"{work}/ck")
        write("b2", batch2)
        sq.run(build(source()), f"{work}/out", f"{work}/ck")
        return spark.read.parquet(f"{work}/out")
    sq.run_and_close(spark, lambda c: build(source(), c), work, sq.OPEN_WINDOWS[windows])
    write("b2", batch2)
    return sq.run_and_close(spark, lambda c: build(source(), c), work, sq.OPEN_WINDOWS[windows])


def test_fact_logins_stream_writes_each_key_once(spark):
    websites = spark.createDataFrame([(0, "websiteA"), (1, "websiteB")], "id long, name string")
    b1 = [_rows(20, 10, "websiteA", "1"), _rows(20, 10, "websiteA", "01"), _rows(20, 11, "websiteB", "2")]
    b2 = [_rows(20, 10, "websiteA", "1"), _rows(21, 9, "websiteA", "3"), _rows(21, 9, "unknown-site", "4")]
    out = _two_deliveries(spark, LOGINS_SCHEMA, b1, b2, lambda s: sq.fact_logins_stream(s, websites), fact=True)
    keys = sorted((r.customernumber, r.website_id) for r in out.collect())
    assert keys == [(1, 0), (2, 1), (3, 0)]
    assert out.select("id").distinct().count() == 3


def test_instant_line_repeated_in_later_delivery_counts_once(spark):
    from lottoflow.sources.feeds import INSTANT_SCHEMA

    def line(day, ext, key, price):
        return (f"2019-03-{day:02d} 10:00:00.5", "websiteA", 1, "eur", "Alpha", price, "0.05", "0.00", ext, key)

    b1 = [line(20, "T1", "1", "2.00"), line(20, "T1", "2", "1.00")]
    b2 = [line(20, "T1", "1", "9.00"), line(21, "T2", "1", "1,00")]
    out = _two_deliveries(spark, INSTANT_SCHEMA, b1, b2, sq.instant_sales_by_site_day, "instant_sales_by_site_day")
    got = {(r.site, str(r.day)): (r.lines, str(r.stakes)) for r in out.collect()}
    assert got == {("websiteA", "2019-03-20"): (2, "3.00"), ("websiteA", "2019-03-21"): (1, "0.00")}


def test_files_that_arrive_together_are_one_batch_in_delivered_order(spark, tmp_path):
    """Made-up lines in twelve files; each holds line 1 of one ticket with another price, twice."""
    from lottoflow.sources.feeds import INSTANT_SCHEMA

    for number in range(12):
        rows = [("2019-03-20 10:00:00.5", "websiteA", 1, "eur", "Alpha", price, "0.05", "0.00", ticket, "1")
                for price, ticket in ((f"{number + 3}.00", "T1"), ("90.00", "T1"), ("1.00", f"U{number}"))]
        spark.createDataFrame(rows, INSTANT_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "instant_purchases.parquet"))
    out = jobs.stream_instant_sales_by_site_day(spark, str(tmp_path))
    assert [(r.lines, str(r.stakes)) for r in out.collect()] == [(13, "15.00")]
    commits = jobs._stream_root(spark, "instant_sales_by_site_day", str(tmp_path)) + "/checkpoint/commits"
    assert len([f for f in os.listdir(commits.removeprefix("file:")) if f.isdigit()]) <= 2


def test_session_spanning_two_deliveries_is_one_session(spark):
    b1 = [_rows(20, 10, "websiteA", "1", minute=0), _rows(20, 12, "websiteA", "1", minute=0)]
    b2 = [_rows(20, 10, "websiteB", "1", minute=20), _rows(20, 10, "websiteA", "1", minute=0)]
    out = _two_deliveries(spark, LOGINS_SCHEMA, b1, b2, sq.login_sessions_stream, "login_sessions")
    got = sorted((r.session_start, r.session_end, r.n_logins) for r in out.collect())
    t0 = int(dt.datetime(2019, 3, 20, 10, tzinfo=dt.timezone.utc).timestamp())
    assert got == [(t0, t0 + 1200, 2), (t0 + 7200, t0 + 7200, 1)]


def test_active_customers_across_deliveries(spark):
    b1 = [_rows(20, 10, "websiteA", "1"), _rows(20, 11, None, "2")]
    b2 = [_rows(20, 23, "websiteB", "1"), _rows(21, 1, "websiteA", "1"), ("n/a", "websiteA", "5")]
    out = _two_deliveries(spark, LOGINS_SCHEMA, b1, b2, sq.active_customers_by_day_stream, "active_customers_by_day")
    assert {str(r.day): r.active_customers for r in out.collect()} == {"2019-03-20": 2, "2019-03-21": 1}


def test_sessions_split_only_beyond_the_gap(spark):
    b1 = [("2019-03-20 10:00:00.5", "websiteA", "1"), ("2019-03-20 10:30:00.5", "websiteA", "1")]
    b2 = [("2019-03-20 11:00:01.5", "websiteA", "1")]
    out = _two_deliveries(spark, LOGINS_SCHEMA, b1, b2, sq.login_sessions_stream, "login_sessions")
    assert sorted(r.n_logins for r in out.collect()) == [1, 2]


def test_rows_up_to_eight_days_late_count(spark):
    b1 = [_rows(20, 10, "websiteA", "1")]
    b2 = [_rows(12, 10, "websiteA", "2"), _rows(12, 11, "websiteA", "3")]
    out = _two_deliveries(spark, LOGINS_SCHEMA, b1, b2, sq.active_customers_by_day_stream, "active_customers_by_day")
    assert {str(r.day): r.active_customers for r in out.collect()} == {"2019-03-12": 2, "2019-03-20": 1}


def test_line_repeated_three_weeks_later_counts_once(spark):
    from lottoflow.sources.feeds import INSTANT_SCHEMA

    def line(day, ext):
        return (f"2019-03-{day:02d} 10:00:00.5", "websiteA", 1, "eur", "Alpha", "2.00", "0.05", "0.00", ext, "1")

    out = _two_deliveries(
        spark, INSTANT_SCHEMA, [line(1, "T1")], [line(22, "T1"), line(22, "T2")], sq.instant_sales_by_site_day, "instant_sales_by_site_day"
    )
    assert {str(r.day): r.lines for r in out.collect()} == {"2019-03-01": 1, "2019-03-22": 1}


def test_login_nine_days_late_is_in_no_second_session(spark):
    """The first delivery commits the session of the 1st; a row beside it arrives 19 days late."""
    b1 = [_rows(1, 10, "websiteA", "1"), _rows(1, 10, "websiteA", "1", minute=20), _rows(20, 10, "websiteA", "2")]
    b2 = [_rows(1, 10, "websiteB", "1", minute=10), _rows(20, 10, "websiteA", "2"), _rows(20, 10, "websiteB", "2", minute=5)]
    out = _two_deliveries(spark, LOGINS_SCHEMA, b1, b2, sq.login_sessions_stream, "login_sessions")
    assert sorted((r.customernumber, r.n_logins) for r in out.collect()) == [(1, 2), (2, 2)]


def test_booking_stream_books_each_ticket_once(spark, tmp_path):
    """Made-up purchases in three runs: repeats, a better row within one batch, two tickets that glue to one id."""
    websites = spark.createDataFrame([(5, "s")], "id long, name string")
    products = spark.createDataFrame([(7, "alpha", "instant_game")], "id long, name string, type string")
    day = 1_560_000_000

    def ticket(number, time, cents):
        return (time, "s", 1, "eur", cents, 0, "ALPHA", "o", None, number, 0, "{}")

    def line(ext, key, hour):
        return (f"2019-06-08 {hour:02d}:00:00", "s", 1, None, "Alpha", "2.00", "0.05", "0.00", ext, key)

    runs = [
        ([ticket("1", day, 100), ticket("2", day + 5, 300), ticket("2", day, 200)], [line("T01", "23", 9), line("T9", None, 9)]),
        ([ticket("1", day + 90 * 86400, 900), ticket("3", day, None)], [line("T012", "3", 9), line("T012", "4", 9)]),
        ([], []),
    ]
    for k, (lottery, instant) in enumerate(runs):
        for feed, rows in (("lottery", lottery), ("instant", instant)):
            spark.createDataFrame(rows, FEEDS[feed][1]).coalesce(1).write.mode("append").parquet(str(tmp_path / feed))
        raw = [sf.raw_feed_stream(spark, str(tmp_path / feed), feed) for feed in ("lottery", "instant")]
        out = sb.run_bookings(sb.first_seen_sales(*raw), str(tmp_path / "out"), websites, products)
        got = {(r.ticket_id, r.timestamp - day if r.timestamp < day + 9 and r.timestamp >= day else None, r.amount and int(r.amount * 100))
               for r in out.collect()}
        assert out.count() == len(got) == (3 if k == 0 else 5)
    assert {g for g in got if not g[0].startswith("T")} == {("1", 0, 100), ("2", 0, 200), ("3", 0, None)}
    assert {g[0] for g in got if g[0].startswith("T")} == {"T0123", "T0124"}


def test_batch_that_runs_again_adds_nothing(spark, tmp_path):
    websites = spark.createDataFrame([(5, "s")], "id long, name string")
    products = spark.createDataFrame([(7, "alpha", "instant_game")], "id long, name string, type string")
    kind = "feed string, ticket string, line string, ticket_id string, timestamp long, site string, customernumber long, " \
           "currency string, amount decimal(18,2), fee decimal(18,2), game string"
    batch = spark.createDataFrame([("lottery", "1", "", "1", 1_560_000_000, "s", 1, "eur", None, None, "ALPHA")], kind)
    for number in (0, 0, 1):
        sb.append_bookings(batch, number, str(tmp_path), websites, products)
        assert wh.read_table(spark, str(tmp_path), "bookings").count() == 1
