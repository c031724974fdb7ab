"""Customer, login and billing analytics over the star schema.

Patterns used throughout, chosen so that no single task or the driver ever holds a
whole table or a whole hot key:

* aggregate a fact to one row per customer (or per customer and period) before any
  join, so a customer holding a tenth of the rows crosses the network as one row;
* compute calendar parts from the fact's own epoch second instead of joining the
  calendar dimension;
* join small dimensions (websites, products) only after aggregation;
* use windows only over bounded partitions (months, days of one site, one month's
  products) or through the operators in ``lottoflow.operators``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.functions import (
    calendar_parts,
    in_calendar,
    seconds_to_datetime,
    text_to_datetime,
    utc_date,
)
from lottoflow.operators.components import bipartite_components
from lottoflow.operators.ranking import count_below
from lottoflow.operators.sampling import stratified_sample
from lottoflow.operators.sessions import sessionize
from lottoflow.plans.reports import TOTAL, registered_billing, with_calendar
from lottoflow.session import checkpoint_root

SESSION_GAP_SECONDS = 1800
DAY = 86400
# Default as-of time of the recency reports: 2020-02-01 00:00:00 UTC.
DEFAULT_AS_OF = dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc)


def _epoch(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp())


def _names(star) -> DataFrame:
    return star.websites.select(F.col("id").alias("website_id"), "name")


def _month_index(year: Column | str, month: Column | str) -> Column:
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1


def _count_rows(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar column (a scalar subquery)."""
    return df.select(F.count(F.lit(1))).scalar()


# ---------------------------------------------------------------- logins


def active_customers_by_month(star) -> DataFrame:
    """Distinct customers with a kept login per UTC year and month."""
    kept = with_calendar(star.logins, star.floor, ["year", "month"])
    return kept.groupBy("year", "month").agg(F.count_distinct("customernumber").alias("active_customers"))


def login_retention_cohorts(star) -> DataFrame:
    """Customers of each first-login month who log in k months later."""
    kept = with_calendar(star.logins, star.floor, ["year", "month"])
    activity = kept.select("customernumber", _month_index("year", "month").alias("mi")).distinct()
    cohort = activity.groupBy("customernumber").agg(F.min("mi").alias("cohort_mi"))
    joined = activity.join(cohort, "customernumber")
    counts = joined.groupBy("cohort_mi", (F.col("mi") - F.col("cohort_mi")).alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = cohort.groupBy("cohort_mi").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(sizes, "cohort_mi")
    return out.select(
        F.floor(F.col("cohort_mi") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort_mi") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"),
        F.col("active_customers").cast("long").alias("active_customers"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
    )


def hourly_login_profile(star) -> DataFrame:
    """Logins and distinct customers per UTC weekday and hour."""
    kept = with_calendar(star.logins, star.floor, ["weekday", "hour"])
    return kept.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("logins"), F.count_distinct("customernumber").alias("customers")
    )


def login_sessions(star, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each customer's logins, split where silence exceeds ``gap`` seconds."""
    s = sessionize(star.logins, "customernumber", "timestamp", gap, distinct_col="website_id")
    return s.select(
        "customernumber",
        "session_start",
        "session_end",
        F.col("n_events").alias("n_logins"),
        F.col("n_distinct").alias("n_websites"),
    )


def multi_site_customers(star) -> DataFrame:
    """Customers who log in on two or more websites."""
    per = star.logins.groupBy("customernumber").agg(
        F.count_distinct("website_id").alias("n_websites"), F.count(F.lit(1)).alias("n_logins")
    )
    return per.where(F.col("n_websites") >= 2)


def inactive_customers(star, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Registered customers without a login in the ``days`` before ``as_of``."""
    cut = _epoch(as_of)
    last = (
        star.logins.where(F.col("timestamp") < cut)
        .groupBy("customernumber")
        .agg(F.max("timestamp").alias("last_login"))
    )
    customers = star.customers.select(F.col("id").alias("customernumber"))
    joined = customers.join(last, "customernumber", "left")
    return joined.where(F.col("last_login").isNull() | (F.col("last_login") < cut - days * DAY)).select(
        "customernumber", "last_login"
    )


def approx_distinct_customers_by_site_month(star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct login customers per site and month."""
    kept = with_calendar(star.logins, star.floor, ["year", "month"])
    est = kept.groupBy("website_id", "year", "month").agg(
        F.approx_count_distinct("customernumber", rsd).cast("double").alias("customers")
    )
    return est.join(_names(star), "website_id").select("name", "year", "month", "customers")


def approx_top_login_customers(star, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all fact logins.

    Per-customer counts are a partial-then-final aggregation (one row per customer
    and input partition crosses the network); the total comes from a scalar
    subquery, so nothing is gathered on the driver.
    """
    counts = star.logins.groupBy("customernumber").agg(F.count(F.lit(1)).alias("n"))
    # The total is summed from the per-customer counts, whose shuffle Spark reuses.
    total = counts.agg(F.sum("n")).scalar()
    heavy = counts.where(F.col("n") >= F.lit(share) * total)
    return heavy.select(
        "customernumber",
        F.col("n").cast("double").alias("logins"),
        (F.col("n") / total).cast("double").alias("share"),
    )


def site_login_anomalies(star, history: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Days when a site's logins exceed its trailing mean by ``sigmas`` standard deviations."""
    kept = star.logins.where(in_calendar("timestamp", star.floor)).withColumn("day", utc_date("timestamp"))
    daily = kept.groupBy("website_id", "day").agg(F.count(F.lit(1)).alias("c"))
    spans = daily.groupBy("website_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    spine = spans.select("website_id", F.explode(F.sequence("d0", "d1")).alias("day"))
    full = spine.join(daily, ["website_id", "day"], "left").withColumn("c", F.coalesce("c", F.lit(0)))
    w = Window.partitionBy("website_id").orderBy("day").rowsBetween(-history, -1)
    stats = full.select(
        "website_id",
        "day",
        "c",
        F.avg("c").over(w).alias("m"),
        F.stddev_pop("c").over(w).alias("s"),
        F.count("c").over(w).alias("k"),
    )
    flagged = stats.where((F.col("k") == history) & (F.col("c") > F.col("m") + sigmas * F.col("s")) & (F.col("c") > 0))
    return flagged.join(_names(star), "website_id").select(
        "name", "day", F.col("c").cast("long").alias("logins"), F.col("m").cast("double").alias("baseline")
    )


# ---------------------------------------------------------------- several facts


def daily_kpis(star) -> DataFrame:
    """Logins, registrations, bookings, billing and active customers per UTC date.

    The three facts are stacked with a tag and aggregated once per day: one shuffle
    with map-side combining instead of one aggregation and join per figure.
    """
    def tagged(df: DataFrame, kind: str, amount: Column) -> DataFrame:
        kept = df.where(in_calendar("timestamp", star.floor))
        return kept.select(
            utc_date("timestamp").alias("day"), F.lit(kind).alias("kind"), "customernumber", amount.alias("amount")
        )

    no_amount = F.lit(None).cast("decimal(18,2)")
    stacked = (
        tagged(star.logins, "l", no_amount)
        .unionByName(tagged(star.registrations, "r", no_amount))
        .unionByName(tagged(star.bookings, "b", F.col("amount")))
    )
    kind = F.col("kind")
    return stacked.groupBy("day").agg(
        F.count_if(kind == "l").cast("long").alias("logins"),
        F.count_if(kind == "r").cast("long").alias("registrations"),
        F.count_if(kind == "b").cast("long").alias("bookings"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("billing"),
        F.count_distinct(F.when(kind != "r", F.col("customernumber"))).cast("long").alias("active_customers"),
    )


def multi_feed_customer_activity(star) -> DataFrame:
    """First and last activity per fact for every customer in any fact, and registration.

    The three facts and the customer ids are stacked and aggregated once per customer,
    a single shuffle with map-side combining instead of three outer joins.
    """
    null_ts = F.lit(None).cast("long")

    def part(df: DataFrame, which: str, cust: str = "customernumber", registered: int = 0) -> DataFrame:
        cols = {w: (F.col("timestamp") if w == which else null_ts) for w in ["l", "r", "b"]}
        return df.select(
            F.col(cust).alias("customernumber"),
            cols["l"].alias("l_ts"),
            cols["r"].alias("r_ts"),
            cols["b"].alias("b_ts"),
            F.lit(registered).alias("reg"),
        )

    customers = star.customers.select(
        F.col("id").alias("customernumber"), null_ts.alias("l_ts"), null_ts.alias("r_ts"), null_ts.alias("b_ts"),
        F.lit(1).alias("reg"),
    )
    stacked = (
        part(star.logins, "l")
        .unionByName(part(star.registrations, "r"))
        .unionByName(part(star.bookings, "b"))
        .unionByName(customers)
    )
    per = stacked.groupBy("customernumber").agg(
        F.min("l_ts").alias("first_login"),
        F.max("l_ts").alias("last_login"),
        F.min("r_ts").alias("first_registration"),
        F.min("b_ts").alias("first_booking"),
        F.max("b_ts").alias("last_booking"),
        (F.max("reg") == 1).alias("registered"),
        F.count_if(F.col("reg") == 0).alias("__facts"),
    )
    return per.where(F.col("__facts") > 0).drop("__facts")


def login_purchase_conversion(star) -> DataFrame:
    """Per site and month: login customers and how many of them bought there that month."""
    keys = ["website_id", "year", "month", "customernumber"]
    visitors = with_calendar(star.logins, star.floor, ["year", "month"]).select(*keys).distinct()
    buyers = (
        with_calendar(star.bookings, star.floor, ["year", "month"])
        .select(*keys)
        .distinct()
        .withColumn("bought", F.lit(1))
    )
    joined = visitors.join(buyers, keys, "left")
    per = joined.groupBy("website_id", "year", "month").agg(
        F.count(F.lit(1)).alias("visitors"), F.count("bought").alias("buyers")
    )
    return per.join(_names(star), "website_id").select(
        "name",
        "year",
        "month",
        F.col("visitors").cast("long").alias("visitors"),
        F.col("buyers").cast("long").alias("buyers"),
        (F.col("buyers") / F.col("visitors")).cast("double").alias("rate"),
    )


def missing_logins(star, window: int = 30 * 86400) -> DataFrame:
    """Bookings per site and month that no login explains: a sign that the site loses login records.

    Only a logged-in customer can buy. A booking is explained if the same customer logged in
    on the same site in the same second or at most ``window`` seconds before.

    Time is cut into blocks one second longer than the window. Then the first login of a
    booking's own block and the last one of the block before decide, so a customer's logins
    shrink to one row per block before they meet any booking.
    """
    keys = ["customernumber", "website_id", "block"]
    block = F.floor(F.col("timestamp") / (window + 1))
    logins = star.logins.withColumn("block", block).groupBy(*keys).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    own = logins.select(*keys, "first", F.lit(None).cast("long").alias("last"))
    earlier = logins.select(*keys[:2], (F.col("block") + 1).alias("block"), F.lit(None).cast("long").alias("first"), "last")
    seen = own.unionByName(earlier).groupBy(*keys).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    booked = star.bookings.withColumn("block", block).join(seen, keys, "left")
    explained = (F.col("first") <= F.col("timestamp")) | (F.col("last") >= F.col("timestamp") - window)
    parts = calendar_parts("timestamp")
    months = booked.groupBy("website_id", parts["year"].alias("year"), parts["month"].alias("month")).agg(
        F.count("*").alias("bookings"), F.count_if(~F.coalesce(explained, F.lit(False))).alias("unexplained")
    )
    return months.join(_names(star), "website_id").select(
        "name", "year", "month", "bookings", "unexplained", (F.col("unexplained") / F.col("bookings")).alias("share")
    )


# ---------------------------------------------------------------- billing


def _site_billing(star, parts: list[str]) -> DataFrame:
    kept = with_calendar(star.bookings, star.floor, parts)
    return kept.groupBy("website_id", *parts).agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("billing"))


def site_share_of_billing(star) -> DataFrame:
    """Each site's billing per month and its share of that month's billing."""
    per = _site_billing(star, ["year", "month"])
    total = F.sum("billing").over(Window.partitionBy("year", "month"))
    shared = per.withColumn("share", F.when(total != 0, (F.col("billing").cast("double") / total.cast("double"))))
    return shared.join(_names(star), "website_id").select("year", "month", "name", "billing", "share")


def rolling_30day_billing(star, days: int = 30) -> DataFrame:
    """Per site and booking day: that day's billing and the billing of the last ``days`` days."""
    kept = star.bookings.where(in_calendar("timestamp", star.floor)).withColumn("day", utc_date("timestamp"))
    daily = kept.groupBy("website_id", "day").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias(
        "day_billing"))
    dnum = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("website_id").orderBy("__dnum").rangeBetween(-(days - 1), 0)
    rolled = daily.withColumn("__dnum", dnum).withColumn("billing_30d", F.sum("day_billing").over(w).cast(TOTAL))
    return rolled.join(_names(star), "website_id").select("name", "day", "day_billing", "billing_30d")


def billing_trend_by_site(star) -> DataFrame:
    """Least-squares line of monthly billing against the month index, per site."""
    monthly = _site_billing(star, ["year", "month"]).withColumn(
        "x", _month_index("year", "month").cast("double")
    ).withColumn("y", F.col("billing").cast("double"))
    fit = monthly.groupBy("website_id").agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.count(F.lit(1)).alias("n_months"),
    )
    return fit.where(F.col("n_months") >= 2).join(_names(star), "website_id").select(
        "name", "slope", "intercept", F.col("n_months").cast("long").alias("n_months")
    )


def login_trend_by_site(star) -> DataFrame:
    """Least-squares line of monthly logins against the month index, per site.

    Answers "changes and trends in user activity across websites through time": the
    slope is the change in monthly logins per month.
    """
    kept = with_calendar(star.logins, star.floor, ["year", "month"])
    monthly = kept.groupBy("website_id", "year", "month").agg(F.count(F.lit(1)).cast("double").alias("y"))
    fit = monthly.withColumn("x", _month_index("year", "month").cast("double")).groupBy("website_id").agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.count(F.lit(1)).alias("n_months"),
    )
    return fit.where(F.col("n_months") >= 2).join(_names(star), "website_id").select(
        "name", "slope", "intercept", F.col("n_months").cast("long").alias("n_months")
    )


def _registered_monthly(star) -> DataFrame:
    totals = registered_billing(star, ["year", "month"])
    return totals.select("year", "month", F.coalesce("total_bill", F.lit(0)).cast(TOTAL).alias("billing"))


def cumulative_billing_by_year(star) -> DataFrame:
    """Monthly billing of registered customers with a running total per year."""
    monthly = _registered_monthly(star)
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("year_to_date", F.sum("billing").over(w).cast(TOTAL)).orderBy("year", "month")


def yoy_billing_by_month(star) -> DataFrame:
    """Monthly billing of registered customers against the same month a year earlier."""
    monthly = _registered_monthly(star)
    prev = monthly.select((F.col("year") + 1).alias("year"), "month", F.col("billing").alias("previous_year"))
    joined = monthly.join(prev, ["year", "month"], "left")
    change = (F.col("billing") - F.col("previous_year")).cast(TOTAL)
    ratio = F.when(F.col("previous_year") != 0, (change.cast("double") / F.col("previous_year").cast("double")))
    return joined.select("year", "month", "billing", "previous_year", change.alias("change"),
                         ratio.alias("change_ratio"))


def product_rank_by_month(star, top: int = 3) -> DataFrame:
    """The ``top`` products by items sold in each month (ties by name)."""
    kept = with_calendar(star.bookings, star.floor, ["year", "month"])
    per = kept.groupBy("year", "month", "product_id").agg(F.count(F.lit(1)).alias("items_sold"))
    named = per.join(star.products.select(F.col("id").alias("product_id"), "name", "type"), "product_id")
    w = Window.partitionBy("year", "month").orderBy(F.col("items_sold").desc(), F.col("name").asc())
    ranked = named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("year", "month", F.col("rank").cast("int"), "name", "type",
                         F.col("items_sold").cast("long"))


def _booked_tickets(star, products: DataFrame | None = None) -> DataFrame:
    tickets = star.tickets.select(F.col("id").alias("ticket_id"), F.col("amount").alias("t_amount"), "fee",
                                  "winnings")
    bookings = star.bookings.select("ticket_id", "product_id")
    if products is not None:
        bookings = bookings.join(products.select("product_id"), "product_id", "left_semi")
    return bookings.join(tickets, "ticket_id")


def fee_ratio_by_product(star) -> DataFrame:
    """Per product: bookings with a known ticket, summed ticket amounts and fees, fee share."""
    per = _booked_tickets(star).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(F.sum("t_amount"), F.lit(0)).cast(TOTAL).alias("amount"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast(TOTAL).alias("fee"),
    )
    named = per.join(star.products.select(F.col("id").alias("product_id"), "name", "type"), "product_id")
    ratio = F.when(F.col("amount") != 0, (F.col("fee").cast("double") / F.col("amount").cast("double")))
    return named.select("name", "type", F.col("bookings").cast("long"), "amount", "fee", ratio.alias("fee_ratio"))


def payout_ratio_by_game(star) -> DataFrame:
    """Per instant game: stakes, winnings paid, their ratio and winning lines."""
    instant = star.products.where(F.col("type") == "instant_game").select(F.col("id").alias("product_id"), "name")
    per = _booked_tickets(star, instant).groupBy("product_id").agg(
        F.coalesce(F.sum("t_amount"), F.lit(0)).cast(TOTAL).alias("stakes"),
        F.coalesce(F.sum("winnings"), F.lit(0)).cast(TOTAL).alias("winnings"),
        F.count_if(F.col("winnings") > 0).alias("wins"),
    )
    named = per.join(instant, "product_id")
    ratio = F.when(F.col("stakes") != 0, (F.col("winnings").cast("double") / F.col("stakes").cast("double")))
    return named.select("name", "stakes", "winnings", ratio.alias("payout_ratio"), F.col("wins").cast("long"))


def tickets_per_order(lottery: DataFrame) -> DataFrame:
    """Number of lottery orders by how many distinct tickets they hold."""
    pairs = lottery.where(F.col("orderidentifier").isNotNull() & F.col("ticketid").isNotNull()).select(
        "orderidentifier", "ticketid"
    ).distinct()
    per_order = pairs.groupBy("orderidentifier").agg(F.count(F.lit(1)).alias("tickets"))
    return per_order.groupBy("tickets").agg(F.count(F.lit(1)).alias("orders")).select(
        F.col("tickets").cast("long"), F.col("orders").cast("long")
    )


def amount_quantiles_by_product(star, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of booking amounts per product."""
    per = (
        star.bookings.where(F.col("amount").isNotNull())
        .groupBy("product_id")
        .agg(F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"))
    )
    named = per.join(star.products.select(F.col("id").alias("product_id"), "name"), "product_id")
    return named.select(
        "name",
        *[F.col("q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def sample_bookings_by_product(star, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction * n) bookings of each product, repeatable for a seed."""
    return stratified_sample(
        star.bookings, "product_id", ["customernumber", "website_id", "timestamp", "ticket_id"], fraction, seed
    )


# ---------------------------------------------------------------- customers


def _per_customer_bookings(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("customernumber").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("amount").cast(TOTAL).alias("total_amount")
    )


def customer_lifetime_value(star) -> DataFrame:
    """Per customer: bookings, spend, first and last purchase, products and sites used."""
    per = star.bookings.groupBy("customernumber").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct("website_id").alias("n_websites"),
    )
    return per.select(
        "customernumber",
        F.col("bookings").cast("long"),
        "total_amount",
        seconds_to_datetime("first_ts").alias("first_booking"),
        seconds_to_datetime("last_ts").alias("last_booking"),
        F.col("n_products").cast("long"),
        F.col("n_websites").cast("long"),
    )


def top_customers_by_billing(star, top: int = 100) -> DataFrame:
    """The ``top`` registered customers by billing, ranked 1, 2, 3, ..."""
    kept = star.bookings.where(in_calendar("timestamp", star.floor))
    per = kept.groupBy("customernumber").agg(F.sum("amount").cast(TOTAL).alias("total_bill"))
    customers = star.customers.select(F.col("id").alias("customernumber"))
    per = per.join(customers, "customernumber", "left_semi").where(F.col("total_bill").isNotNull())
    order = [F.col("total_bill").desc(), F.col("customernumber").asc()]
    best = per.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "customernumber",
                       "total_bill")


def customers_without_bookings(star) -> DataFrame:
    """Registered customers who never booked, with their stored e-mail."""
    buyers = star.bookings.select("customernumber").distinct()
    customers = star.customers.select(F.col("id").alias("customernumber"), "email")
    return customers.join(buyers, "customernumber", "left_anti")


def orphan_bookings(star) -> DataFrame:
    """Bookings per customer number that the customer dimension does not know."""
    per = _per_customer_bookings(star.bookings)
    customers = star.customers.select(F.col("id").alias("customernumber"))
    return per.join(customers, "customernumber", "left_anti").select(
        "customernumber", F.col("bookings").cast("long"), "total_amount"
    )


def _first_registration(star) -> DataFrame:
    return star.registrations.groupBy("customernumber").agg(F.min("timestamp").alias("registered"))


def days_to_first_booking(star) -> DataFrame:
    """Whole days from each registered customer's first registration to first booking."""
    first_booking = star.bookings.groupBy("customernumber").agg(F.min("timestamp").alias("first_booking"))
    customers = star.customers.select(F.col("id").alias("customernumber"))
    joined = customers.join(_first_registration(star), "customernumber", "left").join(
        first_booking, "customernumber", "left"
    )
    days = F.floor((F.col("first_booking") - F.col("registered")) / DAY).cast("int")
    return joined.select("customernumber", "registered", "first_booking", days.alias("days"))


def registration_conversion(star, window_days: int = 30) -> DataFrame:
    """Share of each registration month's customers who booked within ``window_days``.

    Bookings are folded to one row per customer and UTC day (first and last second)
    before the join. That is exact: a day spans less than the window, so a day has a
    booking inside [registered, registered + window) exactly when its last booking is
    at or after the start and its first is before the end.
    """
    customers = star.customers.select(F.col("id").alias("customernumber"))
    reg = customers.join(_first_registration(star), "customernumber")
    days = star.bookings.groupBy("customernumber", F.floor(F.col("timestamp") / DAY).alias("d")).agg(
        F.min("timestamp").alias("d_min"), F.max("timestamp").alias("d_max")
    )
    end = F.col("registered") + window_days * DAY
    cond = (
        (reg["customernumber"] == days["customernumber"])
        & (days["d_max"] >= reg["registered"])
        & (days["d_min"] < end)
    )
    converted = reg.join(days, cond, "left_semi").select("customernumber", F.lit(1).alias("conv"))
    flagged = reg.join(converted, "customernumber", "left")
    parts = calendar_parts("registered")
    per = flagged.groupBy(parts["year"].alias("year"), parts["month"].alias("month")).agg(
        F.count(F.lit(1)).alias("registered_customers"), F.count("conv").alias("converted")
    )
    return per.select(
        "year",
        "month",
        F.col("registered_customers").cast("long"),
        F.col("converted").cast("long"),
        (F.col("converted") / F.col("registered_customers")).cast("double").alias("rate"),
    )


AGE_BANDS = [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def completed_years(birth: Column, at: Column) -> Column:
    """Whole years from ``birth`` to ``at`` in UTC; a birthday counts from its first second.

    The age goes up at midnight of the birthday, whatever the time of birth; someone
    born on 29 February has the birthday on 1 March in other years.
    """
    fmt = "MMdd"
    before_birthday = F.date_format(at, fmt) < F.date_format(birth, fmt)
    return F.year(at) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit("unknown"))
    for limit, label in AGE_BANDS:
        expr = expr.when(age < limit, F.lit(label))
    return expr.otherwise(F.lit("65+"))


def age_band_billing(star) -> DataFrame:
    """Registered customers' billing per UTC year and age band at purchase."""
    kept = with_calendar(star.bookings, star.floor, ["year"])
    customers = star.customers.select(F.col("id").alias("customernumber"), "dateofbirth")
    joined = kept.join(customers, "customernumber")
    age = completed_years(text_to_datetime("dateofbirth"), seconds_to_datetime("timestamp"))
    banded = joined.withColumn("band", age_band(age))
    return banded.groupBy("year", "band").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("amount").cast(TOTAL).alias("total_bill")
    ).select("year", "band", F.col("bookings").cast("long"), "total_bill")


def _buying_customers(star, as_of: dt.datetime) -> DataFrame:
    cut = _epoch(as_of)
    per = (
        star.bookings.where(F.col("timestamp") < cut)
        .groupBy("customernumber")
        .agg(
            F.max("timestamp").alias("last_ts"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("monetary"),
        )
    )
    return per.withColumn("recency_days", F.floor((F.lit(cut) - F.col("last_ts")) / DAY).cast("int"))


def rfm_scores(star, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and spend scores 1-5 for every buying registered customer.

    A score is 1 + floor(5 * below / N), where ``below`` counts customers strictly
    worse on that measure; ranks come from ``count_below``, which never gathers all
    customers into one partition.
    """
    customers = star.customers.select(F.col("id").alias("customernumber"))
    base = _buying_customers(star, as_of).join(customers, "customernumber", "left_semi")
    checkpoint_root(base.sparkSession)
    base = base.checkpoint(eager=True)
    n = _count_rows(base)
    ranked = count_below(base, -F.col("recency_days"), "below_r")
    ranked = count_below(ranked, F.col("frequency"), "below_f")
    ranked = count_below(ranked, F.col("monetary"), "below_m")

    def score(col: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(col) / n)).cast("int")

    return ranked.select(
        "customernumber",
        "recency_days",
        F.col("frequency").cast("long"),
        "monetary",
        score("below_r").alias("r_score"),
        score("below_f").alias("f_score"),
        score("below_m").alias("m_score"),
    )


def customer_segments(star, k: int = 4, seed: int = 7, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cluster buying customers by recency, frequency and spend with k-means.

    Features are log-scaled and standardised so that no measure dominates; the model
    is trained and applied on the cluster with Spark ML. Segments are numbered by
    average spend, 0 for the lowest.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    base = _buying_customers(star, as_of).select(
        "customernumber", "recency_days", F.col("frequency").cast("long").alias("frequency"), "monetary"
    )
    feats = base.select(
        "*",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("f_r"),
        F.log1p(F.col("frequency").cast("double")).alias("f_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("f_m"),
    )
    checkpoint_root(feats.sparkSession)
    feats = feats.checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["f_r", "f_f", "f_m"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    scored = pipeline.fit(feats).transform(feats)
    order = scored.groupBy("cluster").agg(F.avg("f_m").alias("spend"))
    order = order.select("cluster", (F.row_number().over(Window.orderBy("spend", "cluster")) - 1).alias("segment"))
    return scored.join(F.broadcast(order), "cluster").select(
        "customernumber", "recency_days", "frequency", "monetary", F.col("segment").cast("int")
    )


def linked_customer_accounts(registrations: DataFrame) -> DataFrame:
    """Customer numbers linked by shared e-mail addresses, directly or in chains.

    The e-mail key is trimmed and lower-cased. Components come from min-label
    propagation, so the group id is the smallest customer number in the group.
    """
    edges = registrations.where(F.col("customernumber").isNotNull() & F.col("customeremail").isNotNull()).select(
        F.col("customernumber").cast("long").alias("customernumber"),
        F.lower(F.regexp_replace(F.col("customeremail"), r"^\s+|\s+$", "")).alias("email_key"),
    )
    labels = bipartite_components(edges, "customernumber", "email_key")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("group_size") >= 2)
        .select("customernumber", F.col("label").alias("group_id"), F.col("group_size").cast("long"))
    )
