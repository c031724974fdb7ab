"""Billing, sales, login and registration reports over the star schema.

Every report aggregates the fact first and only then joins the small result to a
dimension, so the large side never shuffles on a low-cardinality key such as a site
name. The calendar filter is a range test on the fact's own second (see
``in_calendar``), and calendar parts are computed from that second directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.functions import WEEKDAYS, calendar_parts, in_calendar, seconds_to_datetime, year_month_label
from lottoflow.plans.facts import bookings_of, first_sales
from lottoflow.sources.feeds import Feeds

TOTAL = "decimal(38,2)"
DEFAULT_LOGIN_SITES = ["websiteA", "websiteB", "websiteC", "websiteD"]
DEFAULT_REGISTRATION_SITES = ["websiteE", "websiteF", "websiteG", "websiteH"]


def with_calendar(fact: DataFrame, floor: int, parts: Sequence[str]) -> DataFrame:
    """Fact rows whose second is in the calendar, with the requested calendar parts."""
    cal = calendar_parts("timestamp")
    return fact.where(in_calendar("timestamp", floor)).select("*", *[cal[p].alias(p) for p in parts])


def registered_billing(star, group_cols: Sequence[str]) -> DataFrame:
    """Sum of booking amounts of registered customers per ``group_cols``.

    Bookings are first summed per customer and group, which folds a heavy buyer into
    one row per group before the semi-join with the customer dimension.
    """
    kept = with_calendar(star.sales, star.floor, group_cols)
    per_customer = kept.groupBy("customernumber", *group_cols).agg(F.sum("amount").alias("amount"))
    customers = star.customers.select(F.col("id").alias("customernumber"))
    registered = per_customer.join(customers, "customernumber", "left_semi")
    return registered.groupBy(*group_cols).agg(F.sum("amount").cast(TOTAL).alias("total_bill"))


def report_billing_by_year(star) -> DataFrame:
    """Total billing of registered customers per UTC year."""
    return registered_billing(star, ["year"]).select("year", "total_bill")


def report_billing_by_month(star) -> DataFrame:
    """Total billing of registered customers per year and month, in date order."""
    totals = registered_billing(star, ["year", "month"])
    return totals.orderBy("year", "month").select(
        year_month_label("year", "month").alias("year_month"), "total_bill"
    )


def monthly_billing(star) -> DataFrame:
    """Sum of all booking amounts per UTC year and month (no customer filter)."""
    kept = with_calendar(star.sales, star.floor, ["year", "month"])
    return kept.groupBy("year", "month").agg(F.sum("amount").cast(TOTAL).alias("total"))


def report_billing_monthly_diff(star) -> DataFrame:
    """Change of monthly billing against the previous month that has bookings."""
    totals = monthly_billing(star)
    w = Window.orderBy("year", "month")
    diff = (F.col("total") - F.lag("total").over(w)).cast(TOTAL)
    return (
        totals.select("year", "month", diff.alias("monthly_diff"))
        .orderBy("year", "month")
        .select(year_month_label("year", "month").alias("year_month"), "monthly_diff")
    )


def items_by_type(star, group_cols: Sequence[str]) -> DataFrame:
    """Booking rows per product type and ``group_cols``."""
    kept = with_calendar(star.bookings, star.floor, group_cols)
    per_product = kept.groupBy("product_id", *group_cols).agg(F.count(F.lit(1)).alias("items"))
    typed = per_product.join(
        star.products.select(F.col("id").alias("product_id"), "type"), "product_id", "inner"
    )
    return typed.groupBy("type", *group_cols).agg(F.sum("items").cast("long").alias("items_sold"))


def billing_by_product_type_month(star) -> DataFrame:
    """Bookings and billing of registered customers per product type, year and month.

    Answers "customer billing across time and types of product purchased": the
    registered-customer billing of ``report_billing_by_month`` split by product type.
    """
    kept = with_calendar(star.bookings, star.floor, ["year", "month"])
    per = kept.groupBy("customernumber", "product_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    customers = star.customers.select(F.col("id").alias("customernumber"))
    registered = per.join(customers, "customernumber", "left_semi")
    typed = registered.join(star.products.select(F.col("id").alias("product_id"), "type"), "product_id")
    return typed.groupBy("type", "year", "month").agg(
        F.sum("n").cast("long").alias("bookings"), F.sum("amount").cast(TOTAL).alias("total_bill")
    )


def billing_by_currency_month(star) -> DataFrame:
    """Bookings and billing per currency (NULL is its own group), year and month.

    Billing totals ignore the currency; this shows how much of it arrives without one.
    """
    kept = with_calendar(star.bookings, star.floor, ["year", "month"])
    return kept.groupBy("currency", "year", "month").agg(
        F.count(F.lit(1)).cast("long").alias("bookings"), F.sum("amount").cast(TOTAL).alias("total_amount")
    )


def report_items_by_type_month(star) -> DataFrame:
    """Items sold per product type and month number, years pooled."""
    return items_by_type(star, ["month"]).select("type", "month", "items_sold")


def report_items_by_type_year_month(star) -> DataFrame:
    """Items sold per product type, year and month."""
    return items_by_type(star, ["year", "month"]).select("type", "year", "month", "items_sold")


def per_site(star, fact: DataFrame, parts: Sequence[str], count_name: str) -> DataFrame:
    """Fact rows per website name and calendar parts."""
    kept = with_calendar(fact, star.floor, parts)
    counts = kept.groupBy("website_id", *parts).agg(F.count(F.lit(1)).alias(count_name))
    named = counts.join(star.websites.select(F.col("id").alias("website_id"), "name"), "website_id", "inner")
    return named


def report_logins_by_site_month(star) -> DataFrame:
    """Logins per website and month."""
    named = per_site(star, star.logins, ["year", "month"], "num_access")
    return named.select("name", year_month_label("year", "month").alias("year_month"), "num_access")


def report_registrations_by_site_weekday(star) -> DataFrame:
    """Registrations per website and weekday."""
    named = per_site(star, star.registrations, ["weekday"], "num_registrations")
    return named.select("name", "weekday", "num_registrations")


def registrations_by_customer_field(star, field: str) -> DataFrame:
    """Registrations of known customers per year, month and a customer field."""
    kept = with_calendar(star.registrations, star.floor, ["year", "month"])
    per_customer = kept.groupBy("customernumber", "year", "month").agg(F.count(F.lit(1)).alias("n"))
    customers = star.customers.select(F.col("id").alias("customernumber"), field)
    joined = per_customer.join(customers, "customernumber", "inner")
    return joined.groupBy("year", "month", field).agg(F.sum("n").cast("long").alias("num_registrations"))


def report_registrations_by_location(star) -> DataFrame:
    """Registrations per year, month and customer federal state."""
    return registrations_by_customer_field(star, "federalstate")


def registrations_by_country_month(star) -> DataFrame:
    """Registrations per year, month and customer country."""
    return registrations_by_customer_field(star, "sovereignstate")


def pivot_items_by_type(star) -> DataFrame:
    """Instant-game items per month number, zero when a month has none."""
    items = report_items_by_type_month(star)
    return (
        items.groupBy("month")
        .agg(F.sum(F.when(F.col("type") == "instant_game", F.col("items_sold")).otherwise(0)).cast("long").alias(
            "instant_games"))
        .orderBy("month")
    )


def _fill_pivot(df: DataFrame, sites: Sequence[str]) -> DataFrame:
    return df.fillna(0, subset=list(sites))


def pivot_logins_by_site(star, sites: Sequence[str] = DEFAULT_LOGIN_SITES) -> DataFrame:
    """Logins per month with one column per chosen site, matched by name."""
    kept = with_calendar(star.logins, star.floor, ["year", "month"])
    counts = kept.groupBy("website_id", "year", "month").agg(F.count(F.lit(1)).alias("n"))
    named = counts.join(star.websites.select(F.col("id").alias("website_id"), "name"), "website_id", "inner")
    pivoted = named.groupBy("year", "month").pivot("name", list(sites)).agg(F.sum("n"))
    out = _fill_pivot(pivoted, sites).orderBy("year", "month")
    return out.select(
        year_month_label("year", "month").alias("year_month"), *[F.col(f"`{s}`").cast("long").alias(s) for s in sites]
    )


def pivot_registrations_by_weekday(star, sites: Sequence[str] = DEFAULT_REGISTRATION_SITES) -> DataFrame:
    """Registrations per weekday (Monday first, all seven) with one column per chosen site."""
    named = per_site(star, star.registrations, ["weekday"], "n")
    pivoted = named.groupBy("weekday").pivot("name", list(sites)).agg(F.sum("n"))
    days = star.registrations.sparkSession.range(len(WEEKDAYS)).select(
        F.col("id").alias("day_index"),
        F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), (F.col("id") + 1).cast("int")).alias("weekday"),
    )
    full = days.join(pivoted, "weekday", "left")
    out = _fill_pivot(full, sites).orderBy("day_index")
    return out.select("weekday", *[F.col(f"`{s}`").cast("long").alias(s) for s in sites])


def standing_reports(star) -> DataFrame:
    """Six reports in one list: ``report, name, period, value``.

    ``name`` is the website or product type, '*' where a report has none; ``period`` is the
    report's year, month or weekday as text.
    """
    def listed(report: str, rows: DataFrame, name: str | None, period: str, value: str) -> DataFrame:
        return rows.select(
            F.lit(report).alias("report"), (F.col(name) if name else F.lit("*")).alias("name"),
            F.col(period).cast("string").alias("period"), F.col(value).cast("decimal(38,2)").alias("value"),
        )

    frames = [
        listed("report_billing_by_year", report_billing_by_year(star), None, "year", "total_bill"),
        listed("report_billing_by_month", report_billing_by_month(star), None, "year_month", "total_bill"),
        listed("report_items_by_type_month", report_items_by_type_month(star), "type", "month", "items_sold"),
        listed("report_logins_by_site_month", report_logins_by_site_month(star), "name", "year_month", "num_access"),
        listed("report_registrations_by_site_weekday", report_registrations_by_site_weekday(star), "name", "weekday",
               "num_registrations"),
        listed("report_billing_monthly_diff", report_billing_monthly_diff(star), None, "year_month", "monthly_diff"),
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def booking_details(star) -> DataFrame:
    """Every booking with the names, e-mail and ticket fee behind its ids."""
    sites = star.websites.select(F.col("id").alias("website_id"), F.col("name").alias("site"))
    games = star.products.select(F.col("id").alias("product_id"), F.col("name").alias("product"), "type")
    customers = star.customers.select(F.col("id").alias("customernumber"), "email")
    tickets = star.tickets.select(F.col("id").alias("ticket_id"), "fee")
    rows = star.bookings.join(sites, "website_id").join(games, "product_id")
    return rows.join(customers, "customernumber", "left").join(tickets, "ticket_id", "left").select(
        "customernumber", "site", "timestamp", "ticket_id", "product", "type", "currency", "amount", "email", "fee"
    )


def reconcile_purchases(typed: Feeds) -> DataFrame:
    """Delivered purchase rows and euros per feed, month and outcome: booked, repeated or rejected.

    The sale behind a booking keeps its own month and amount, so what a month's valid rows
    hold beyond its bookings was repeated. Rows are counted where they lie; only one row per
    ticket is ever moved.
    """
    def valid_rows(feed: str, df: DataFrame, amount: str, needed: list[str]) -> DataFrame:
        valid = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ["customernumber", "site", "timestamp", *needed]])
        return df.select(F.lit(feed).alias("feed"), "timestamp", F.col(amount).alias("amount"), valid.alias("valid"))

    delivered = valid_rows("lottery", typed.lottery, "amountineur", ["ticketid", "game"]).unionByName(
        valid_rows("instant", typed.instant, "priceineur", ["ticketexternalid", "aggregationkey", "gamename"])
    )
    booked = bookings_of(first_sales(typed.lottery, typed.instant)).select("feed", "timestamp", "amount", F.lit(None).cast("boolean").alias("valid"))
    time = seconds_to_datetime("timestamp")
    amount = lambda of: F.coalesce(F.sum(F.when(of, F.col("amount"))), F.lit(0)).cast("decimal(38,2)")
    good, bad, made = F.col("valid"), ~F.col("valid"), F.col("valid").isNull()
    months = delivered.unionByName(booked).groupBy("feed", year_month_label(F.year(time), F.month(time)).alias("year_month")).agg(
        *[f.alias(n) for f, n in ((F.count_if(good), "good"), (F.count_if(bad), "bad"), (F.count_if(made), "made"))],
        amount(good).alias("good_sum"), amount(bad).alias("bad_sum"), amount(made).alias("made_sum"),
    )
    outcome = lambda name, n, total: F.struct(
        F.lit(name).alias("outcome"), n.alias("n_rows"), total.cast("decimal(38,2)").alias("amount")
    )
    c = F.col
    outcomes = F.array(
        outcome("booked", c("made"), c("made_sum")),
        outcome("repeated", c("good") - c("made"), c("good_sum") - c("made_sum")),
        outcome("rejected", c("bad"), c("bad_sum")),
    )
    return months.select("feed", "year_month", F.inline(outcomes)).where("n_rows > 0")
