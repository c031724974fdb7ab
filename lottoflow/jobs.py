"""Runnable jobs: each takes a session and the folder holding the four raw feed tables.

Every job reads the raw feeds (``customer_logins``, ``customer_registrations``,
``lottery_purchases``, ``instant_purchases``) stored as Parquet under ``base_dir``,
builds what it needs lazily and returns a DataFrame. Jobs that write (loads,
quarantine, streams) put their output under the session's shared checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.plans import analytics, erasure, forecast, history, quality, recommend, reports, sharing
from lottoflow.plans import warehouse as wh
from lottoflow.plans.conform import conform_instant, conform_logins, conform_lottery, conform_registrations
from lottoflow.plans.dimensions import site_names
from lottoflow.plans.star import Star
from lottoflow.session import fresh_dir, prepare, saved, work_dir
from lottoflow.sources.feeds import FEEDS, feed_path, read_feed, read_feeds


def _star(spark: SparkSession, base_dir: str) -> Star:
    return Star.from_dir(spark, base_dir)


def _feeds(spark: SparkSession, base_dir: str):
    prepare(spark)
    return read_feeds(spark, base_dir)


def _slot(base_dir: str) -> str:
    """A stable folder name for outputs derived from one input folder."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


# ------------------------------------------------------------ conform


def conform_logins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return conform_logins(read_feed(spark, base_dir, "logins"))


def conform_registrations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return conform_registrations(read_feed(spark, base_dir, "registrations"))


def conform_lottery_job(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return conform_lottery(read_feed(spark, base_dir, "lottery"))


def conform_instant_job(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return conform_instant(read_feed(spark, base_dir, "instant"))


# ------------------------------------------------------------ star schema


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _star(spark, base_dir).customers


def dim_websites(spark: SparkSession, base_dir: str) -> DataFrame:
    return _star(spark, base_dir).websites


def dim_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return _star(spark, base_dir).tickets


def dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _star(spark, base_dir).products


def dim_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return _star(spark, base_dir).times


def fact_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _star(spark, base_dir).registrations


def fact_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return _star(spark, base_dir).logins


def fact_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _star(spark, base_dir).bookings


def _warehouse_dir(spark: SparkSession, base_dir: str) -> str:
    """The warehouse folder for the feeds as they are now: new, changed or added files give another."""
    files = spark.read.format("binaryFile").load([feed_path(base_dir, feed) for feed in FEEDS])
    marks = files.select(F.xxhash64("path", "modificationTime", "length").alias("mark"))
    state = marks.agg(F.count("*"), F.bit_xor("mark")).first()
    return work_dir(spark, "warehouse", _slot(base_dir), f"{state[0]}_{state[1] & 0xFFFFFFFFFFFFFFFF:x}")


def _loaded(spark: SparkSession, base_dir: str) -> wh.Load:
    """The published load of these feeds; they are loaded first if that hasn't been done yet."""
    target = _warehouse_dir(spark, base_dir)
    if not wh.published_loads(spark, target):
        wh.full_load(spark, _feeds(spark, base_dir), target)
    return wh.current_load(spark, target)


def full_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the eight tables into the shared warehouse folder; rows per table."""
    feeds = _feeds(spark, base_dir)
    return wh.full_load(spark, feeds, _warehouse_dir(spark, base_dir))


def load_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load rows before the cut-off, then add the rest incrementally; rows and added per table."""
    return wh.load_incremental(spark, _feeds(spark, base_dir), fresh_dir(spark, "incremental", _slot(base_dir)))


def warehouse_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six standing reports, read from the stored tables only."""
    prepare(spark)
    return reports.standing_reports(wh.stored_star(_loaded(spark, base_dir)))


def share_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the stored tables for analysts, without personal data; the customers of that copy.

    Pseudonyms follow from the secret in the environment variable ``PSEUDONYM_KEY``. Without
    one, every run draws its own secret, so pseudonyms differ from copy to copy.
    """
    prepare(spark)
    secret = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
    copy = sharing.share_warehouse(wh.stored_star(_loaded(spark, base_dir)), fresh_dir(spark, "shared_copy"), secret)
    return sharing.shared_customers(copy)


def erase_customers(spark: SparkSession, base_dir: str, one_in: int = 20) -> DataFrame:
    """Erase the customers whose number is divisible by ``one_in``, load the same feeds again, and show what is stored."""
    feeds, target = _feeds(spark, base_dir), fresh_dir(spark, "erasable_warehouse")

    def load() -> None:
        wh.full_load(spark, feeds, target)
        erasure.store_records(spark, target, quality.quarantine_feeds(feeds))

    load()
    numbers = feeds.registrations.select("customernumber").where(F.col("customernumber") % one_in == 0)
    erasure.erase_customers(spark, target, numbers)
    load()
    return erasure.customers_after_erasure(spark, target)


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every customer's details with its period of validity."""
    prepare(spark)
    return history.customer_history(conform_registrations(read_feed(spark, base_dir, "registrations")))


# ------------------------------------------------------------ quality


def profile_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.profile_feeds(_feeds(spark, base_dir))


def dq_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_shape(_feeds(spark, base_dir))


def dq_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_null_counts(_feeds(spark, base_dir))


def dq_numeric_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_numeric_sites(_feeds(spark, base_dir))


def dq_nonnumeric_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_nonnumeric_ids(_feeds(spark, base_dir))


def dq_invalid_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_invalid_emails(_feeds(spark, base_dir))


def dq_duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_duplicate_count(_feeds(spark, base_dir))


def dq_negative_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_negative_values(_feeds(spark, base_dir))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_keys(_feeds(spark, base_dir))


def ticket_id_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.ticket_id_collisions(_feeds(spark, base_dir))


def site_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.site_name_variants(_feeds(spark, base_dir))


def preview_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return quality.preview_feed(read_feed(spark, base_dir, "logins"))


def quarantine_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every raw row, write accepted rows and the quarantine in one pass, read both back."""
    found = quality.quarantine_feeds(_feeds(spark, base_dir))
    return quality.write_quarantine(found, fresh_dir(spark, "quarantine", _slot(base_dir)))


def rejections_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which websites lose rows, and why."""
    return quality.rejections_by_site(_feeds(spark, base_dir))


def repair_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mend rejected rows, load those that became valid, and keep the others in quarantine."""
    feeds = _feeds(spark, base_dir)
    repaired = quality.repair_quarantine(feeds).map(lambda feed, df: saved(df, f"repaired_{feed}"))
    root = fresh_dir(spark, "repairs", _slot(base_dir))
    wh.full_load(spark, feeds, f"{root}/warehouse")
    accepted = repaired.map(lambda _, df: df.where(F.size("reasons") == 0).drop("record", "reasons"))
    wh.load_delivery(spark, accepted, f"{root}/warehouse")
    found = quality.repaired_records(repaired)
    found.where("NOT accepted").write.partitionBy("feed").parquet(f"{root}/quarantine")
    return found


def reconcile_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered purchase row and euro per month as booked, repeated or rejected."""
    return reports.reconcile_purchases(_star(spark, base_dir).typed)


def audit_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count rule violations on the published load of these feeds; writes nothing if there is one."""
    prepare(spark)
    load = _loaded(spark, base_dir)
    return quality.audit_constraints({t: load.table(t) for t in wh.TABLES})


# ------------------------------------------------------------ reports


def report_billing_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_billing_by_year(_star(spark, base_dir))


def report_billing_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_billing_by_month(_star(spark, base_dir))


def report_billing_monthly_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_billing_monthly_diff(_star(spark, base_dir))


def billing_by_product_type_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.billing_by_product_type_month(_star(spark, base_dir))


def billing_by_currency_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.billing_by_currency_month(_star(spark, base_dir))


def report_items_by_type_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_items_by_type_month(_star(spark, base_dir))


def report_items_by_type_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_items_by_type_year_month(_star(spark, base_dir))


def report_logins_by_site_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_logins_by_site_month(_star(spark, base_dir))


def report_registrations_by_site_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_registrations_by_site_weekday(_star(spark, base_dir))


def report_registrations_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.report_registrations_by_location(_star(spark, base_dir))


def registrations_by_country_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.registrations_by_country_month(_star(spark, base_dir))


def pivot_items_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.pivot_items_by_type(_star(spark, base_dir))


def pivot_logins_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.pivot_logins_by_site(_star(spark, base_dir))


def pivot_registrations_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.pivot_registrations_by_weekday(_star(spark, base_dir))


# ------------------------------------------------------------ analytics


def missing_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per site and month that no login of the same customer explains."""
    return analytics.missing_logins(_star(spark, base_dir))


def forecast_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected daily billing of each website in the coming four weeks."""
    return forecast.forecast_billing(_star(spark, base_dir))


def active_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.active_customers_by_month(_star(spark, base_dir))


def login_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.login_retention_cohorts(_star(spark, base_dir))


def hourly_login_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.hourly_login_profile(_star(spark, base_dir))


def login_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.login_sessions(_star(spark, base_dir))


def daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.daily_kpis(_star(spark, base_dir))


def multi_feed_customer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.multi_feed_customer_activity(_star(spark, base_dir))


def login_purchase_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.login_purchase_conversion(_star(spark, base_dir))


def approx_distinct_customers_by_site_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_site_month(_star(spark, base_dir))


def approx_amount_quantiles_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.amount_quantiles_by_product(_star(spark, base_dir))


def approx_top_login_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_top_login_customers(_star(spark, base_dir))


def sample_bookings_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.sample_bookings_by_product(_star(spark, base_dir))


def linked_customer_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    work_dir(spark)
    return analytics.linked_customer_accounts(read_feed(spark, base_dir, "registrations"))


def billing_trend_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.billing_trend_by_site(_star(spark, base_dir))


def login_trend_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.login_trend_by_site(_star(spark, base_dir))


def site_login_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.site_login_anomalies(_star(spark, base_dir))


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    work_dir(spark)
    return analytics.customer_segments(_star(spark, base_dir))


def site_share_of_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.site_share_of_billing(_star(spark, base_dir))


def product_rank_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.product_rank_by_month(_star(spark, base_dir))


def rolling_30day_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rolling_30day_billing(_star(spark, base_dir))


def cumulative_billing_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.cumulative_billing_by_year(_star(spark, base_dir))


def yoy_billing_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.yoy_billing_by_month(_star(spark, base_dir))


def fee_ratio_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.fee_ratio_by_product(_star(spark, base_dir))


def payout_ratio_by_game(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.payout_ratio_by_game(_star(spark, base_dir))


def tickets_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return analytics.tickets_per_order(read_feed(spark, base_dir, "lottery"))


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.customer_lifetime_value(_star(spark, base_dir))


def top_customers_by_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_customers_by_billing(_star(spark, base_dir))


def customers_without_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.customers_without_bookings(_star(spark, base_dir))


def orphan_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.orphan_bookings(_star(spark, base_dir))


def days_to_first_booking(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.days_to_first_booking(_star(spark, base_dir))


def registration_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.registration_conversion(_star(spark, base_dir))


def multi_site_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.multi_site_customers(_star(spark, base_dir))


def age_band_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.age_band_billing(_star(spark, base_dir))


def inactive_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.inactive_customers(_star(spark, base_dir))


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    work_dir(spark)
    return analytics.rfm_scores(_star(spark, base_dir))


def recommend_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three games for every buying customer, learned from customers with the same favourite."""
    star = _star(spark, base_dir)
    return recommend.recommend_products(star.bookings, star.products)


# ------------------------------------------------------------ streams


# Bumped whenever a stream's state layout changes, so old checkpoints are not reused.
STREAM_STATE_VERSION = "v2"


def _stream_root(spark: SparkSession, name: str, base_dir: str) -> str:
    return work_dir(spark, "streams", STREAM_STATE_VERSION, name, _slot(base_dir))


def stream_logins_by_site_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the login feed into hourly per-site counts; final windows once the feed is closed."""
    from lottoflow.streaming import feeds as sf
    from lottoflow.streaming import queries as sq

    prepare(spark)
    src = feed_path(base_dir, "logins")
    return sq.run_and_close(
        spark,
        lambda control: sq.logins_by_site_hour(sf.raw_feed_stream(spark, src, "logins"), control),
        _stream_root(spark, "logins_by_site_hour", base_dir),
        sq.OPEN_WINDOWS["logins_by_site_hour"],
    )


def stream_instant_sales_by_site_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the instant-game feed into daily per-site lines and stakes."""
    from lottoflow.streaming import feeds as sf
    from lottoflow.streaming import queries as sq

    prepare(spark)
    src = feed_path(base_dir, "instant")
    return sq.run_and_close(
        spark,
        lambda control: sq.instant_sales_by_site_day(sf.raw_feed_stream(spark, src, "instant", 256 << 20), control),
        _stream_root(spark, "instant_sales_by_site_day", base_dir),
        sq.OPEN_WINDOWS["instant_sales_by_site_day"],
    )


def stream_login_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the login feed into closed customer sessions."""
    from lottoflow.streaming import feeds as sf
    from lottoflow.streaming import queries as sq

    prepare(spark)
    src = feed_path(base_dir, "logins")
    return sq.run_and_close(
        spark,
        lambda control: sq.login_sessions_stream(sf.raw_feed_stream(spark, src, "logins"), control),
        _stream_root(spark, "login_sessions", base_dir),
        sq.OPEN_WINDOWS["login_sessions"],
    )


def stream_active_customers_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the login feed into exact daily distinct customers."""
    from lottoflow.streaming import feeds as sf
    from lottoflow.streaming import queries as sq

    prepare(spark)
    src = feed_path(base_dir, "logins")
    return sq.run_and_close(
        spark,
        lambda control: sq.active_customers_by_day_stream(sf.raw_feed_stream(spark, src, "logins"), control),
        _stream_root(spark, "active_customers_by_day", base_dir),
        sq.OPEN_WINDOWS["active_customers_by_day"],
    )


def _stored_names(spark: SparkSession, root: str, table: str, names: DataFrame, extra: list[str]) -> DataFrame:
    """A name table of a stream: stored rows keep their ids, names that arrive later are numbered after them."""
    path = f"{root}/{table}"
    kind = ", ".join(["id long", "name string", *(f"{c} string" for c in extra)])
    spark.createDataFrame([], kind).write.mode("append").parquet(path)
    wh.new_named(names, spark.read.schema(kind).parquet(path), extra).write.mode("append").parquet(path)
    return spark.read.schema(kind).parquet(path)


def stream_fact_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append new logins to a login fact table as they arrive, exactly once."""
    from lottoflow.streaming import feeds as sf
    from lottoflow.streaming import queries as sq

    prepare(spark)
    root = _stream_root(spark, "fact_logins", base_dir)
    names = site_names(_star(spark, base_dir).typed).where("name IS NOT NULL").distinct()
    websites = _stored_names(spark, root, "websites", names, [])
    stream = sq.fact_logins_stream(sf.raw_feed_stream(spark, feed_path(base_dir, "logins"), "logins"), websites)
    sq.run(stream, f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{root}/out")


def stream_bookings_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append new bookings of both purchase feeds to a booking fact table, each ticket once."""
    from lottoflow.streaming import bookings as sb
    from lottoflow.streaming import feeds as sf

    star = _star(spark, base_dir)
    root = _stream_root(spark, "fact_bookings", base_dir)
    websites = _stored_names(spark, root, "websites", site_names(star.typed).where("name IS NOT NULL").distinct(), [])
    products = _stored_names(spark, root, "products", star.products.select("name", "type"), ["type"])
    lottery, instant = (sf.raw_feed_stream(spark, feed_path(base_dir, feed), feed) for feed in ("lottery", "instant"))
    return sb.run_bookings(sb.first_seen_sales(lottery, instant), root, websites, products)
