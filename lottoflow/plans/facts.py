"""The three fact tables: registrations, logins and bookings.

Facts resolve site and game names through the website and product dimensions they
are given, so an incremental load can pass the stored dimensions and keep their ids.
Each fact id is a hash of the fact's natural key and does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lottoflow.functions import ascii_lower, glued_ticket_id, natural_key_id
from lottoflow.operators.dedup import keep_first
from lottoflow.operators.lookup import lookup_id

EVENT_FACT_COLUMNS = ["id", "customernumber", "website_id", "timestamp"]
BOOKING_COLUMNS = ["id", "customernumber", "website_id", "timestamp", "ticket_id", "product_id", "currency", "amount"]
BOOKING_KEY = ["customernumber", "website_id", "timestamp", "ticket_id"]
NAMED_BOOKING_KEY = ["customernumber", "site", "timestamp", "ticket_id"]
# A sale is one ticket of one feed: a lottery ticket, or one line of an instant-game ticket.
SALE_KEY = ["feed", "ticket", "line"]


def linked_events(typed_events: DataFrame, websites: DataFrame) -> DataFrame:
    """Registrations or logins with a customer number, a site and a valid time, linked to the website id."""
    known = typed_events.where(
        F.col("customernumber").isNotNull() & F.col("site").isNotNull() & F.col("timestamp").isNotNull()
    )
    linked = lookup_id(known.select("customernumber", "site", "timestamp"), websites, "site", "name", "id", "website_id")
    return linked.select("customernumber", "website_id", "timestamp")


def distinct_events(linked: DataFrame) -> DataFrame:
    """One row per (customernumber, website, second), with its id."""
    return linked.distinct().withColumn("id", natural_key_id("customernumber", "website_id", "timestamp"))


def event_fact(typed_events: DataFrame, websites: DataFrame) -> DataFrame:
    """One row per (customernumber, site, second), linked to the website id.

    Works for registrations and logins alike: rows need a customer number, a site and
    a valid time; repeats and several events in one second collapse.

    Rows are dealt by key first: few repeat, so a task that looked for repeats in its part of
    the feed would hold nearly all of it in memory.
    """
    linked = linked_events(typed_events, websites)
    return distinct_events(linked.repartition(*linked.columns)).select(*EVENT_FACT_COLUMNS)


def fact_registrations(typed_registrations: DataFrame, websites: DataFrame) -> DataFrame:
    """Registration fact; the e-mail is not checked here."""
    return event_fact(typed_registrations, websites)


def fact_logins(typed_logins: DataFrame, websites: DataFrame) -> DataFrame:
    """Login fact; '0123' and '123' are the same customer."""
    return event_fact(typed_logins, websites)


def lottery_sales(lottery: DataFrame) -> DataFrame:
    """Valid lottery rows, shaped as sales."""
    valid = lottery.where(
        F.col("ticketid").isNotNull()
        & F.col("customernumber").isNotNull()
        & F.col("site").isNotNull()
        & F.col("game").isNotNull()
        & F.col("timestamp").isNotNull()
    )
    return valid.select(
        F.lit("lottery").alias("feed"),
        F.col("ticketid").alias("ticket"),
        F.lit("").alias("line"),
        "customernumber",
        "site",
        "timestamp",
        F.col("ticketid").alias("ticket_id"),
        "game",
        "currency",
        F.col("amountineur").alias("amount"),
        F.col("feeineur").alias("fee"),
    )


def instant_sales(instant: DataFrame) -> DataFrame:
    """Valid instant-game rows, shaped as sales."""
    valid = instant.where(
        F.col("ticketexternalid").isNotNull()
        & F.col("aggregationkey").isNotNull()
        & F.col("customernumber").isNotNull()
        & F.col("site").isNotNull()
        & F.col("gamename").isNotNull()
        & F.col("timestamp").isNotNull()
    )
    return valid.select(
        F.lit("instant").alias("feed"),
        F.col("ticketexternalid").alias("ticket"),
        F.col("aggregationkey").alias("line"),
        "customernumber",
        "site",
        "timestamp",
        glued_ticket_id("ticketexternalid", "aggregationkey").alias("ticket_id"),
        F.col("gamename").alias("game"),
        "currency",
        F.col("priceineur").alias("amount"),
        F.col("feeineur").alias("fee"),
    )


def sale_order() -> list[str | Column]:
    """Which of several sales of one ticket comes first.

    Instant games compare the game before the amounts, lottery tickets after them.
    """
    instant_game = F.when(F.col("feed") == "instant", F.col("game"))
    return ["timestamp", "site", "customernumber", "currency", instant_game, "amount", "fee", "game"]


def first_sales(typed_lottery: DataFrame, typed_instant: DataFrame) -> DataFrame:
    """One row per ticket key: the earliest sale, then the smallest other values.

    The ticket comes first among the keys, as sorting by the feed decides next to nothing.
    """
    sales = lottery_sales(typed_lottery).unionByName(instant_sales(typed_instant))
    return keep_first(sales, ["ticket", "line", "feed"], sale_order())


def bookings_of(sales: DataFrame) -> DataFrame:
    """One sale per (customernumber, site, second, ticket id); other columns stay."""
    return keep_first(sales, NAMED_BOOKING_KEY, ["game", "currency", "amount", *SALE_KEY])


def booking_rows(typed_lottery: DataFrame, typed_instant: DataFrame) -> DataFrame:
    """One row per booking, with the names of its site and game.

    Both feeds first keep one row per own ticket key; what is left then keeps one per
    (customernumber, site, second, ticket id).
    """
    rows = bookings_of(first_sales(typed_lottery, typed_instant))
    return rows.select(*NAMED_BOOKING_KEY, "game", "currency", "amount")


def linked_sales(rows: DataFrame, websites: DataFrame, products: DataFrame) -> DataFrame:
    """Sales with website and product ids; the name of the game stays."""
    linked = lookup_id(rows.withColumn("product_name", ascii_lower("game")), websites, "site", "name", "id", "website_id")
    linked = lookup_id(linked, products, "product_name", "name", "id", "product_id")
    return linked.select("game", *BOOKING_COLUMNS[1:])


def chosen_bookings(linked: DataFrame) -> DataFrame:
    """The booking of each (month, customernumber, second, website, ticket id) of linked sales, with its id.

    Chooses as ``bookings_of`` does. ``period`` is the month of the second; tables that are
    clustered by month, customer and time already have the rows of a key together, in this order.
    """
    keys = ["period", "customernumber", "timestamp", "website_id", "ticket_id"]
    return keep_first(linked, keys, ["game", "currency", "amount"]).withColumn("id", natural_key_id(*BOOKING_KEY))


def linked_bookings(rows: DataFrame, websites: DataFrame, products: DataFrame) -> DataFrame:
    """Booking rows with website and product ids in place of names."""
    linked = linked_sales(rows, websites, products)
    return linked.withColumn("id", natural_key_id(*BOOKING_KEY)).select(*BOOKING_COLUMNS)


def fact_bookings(
    typed_lottery: DataFrame, typed_instant: DataFrame, websites: DataFrame, products: DataFrame
) -> DataFrame:
    """One row per purchased lottery ticket or instant-game line.

    Unknown customers and pre-calendar times stay; amount and currency may be NULL.
    """
    return linked_bookings(booking_rows(typed_lottery, typed_instant), websites, products)
