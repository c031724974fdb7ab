"""The five warehouse dimensions, built from typed feeds.

Validation always runs before deduplication, so an invalid row can never displace a
valid one. Where one key has several valid rows the earliest time wins, then the
smallest remaining values with NULLs last, which makes every build repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lottoflow.functions import (
    CALENDAR_FLOOR,
    EMAIL_PATTERN,
    ascii_lower,
    calendar_parts,
    glued_ticket_id,
    in_calendar,
    valid_email,
)
from lottoflow.operators.dedup import keep_first
from lottoflow.operators.ids import dense_ids
from lottoflow.sources.feeds import Feeds

CUSTOMER_COLUMNS = [
    "email",
    "dateofbirth",
    "familyname",
    "givennames",
    "address",
    "city",
    "federalstate",
    "postalcode",
    "sovereignstate",
    "street",
]
# Of several rows with one key, the first in these orders is kept.
CUSTOMER_ORDER = ["timestamp", *CUSTOMER_COLUMNS, "site"]
TICKET_ORDER = ["timestamp", "amount", "fee", "winnings"]


def valid_customer_rows(registrations: DataFrame, email_pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Typed registration rows that may describe a customer."""
    r = registrations
    return r.where(
        F.col("customernumber").isNotNull()
        & valid_email("customeremail", email_pattern)
        & F.col("givennames").isNotNull()
        & F.col("familyname").isNotNull()
        & F.col("dateofbirth").isNotNull()
        & F.col("timestamp").isNotNull()
    )


def first_registrations(registrations: DataFrame, email_pattern: str = EMAIL_PATTERN) -> DataFrame:
    """The registration that describes each customer, with its ``timestamp`` and ``site``."""
    valid = valid_customer_rows(registrations, email_pattern).select(
        F.col("customernumber").alias("id"), F.col("customeremail").alias("email"), *CUSTOMER_COLUMNS[1:], "timestamp", "site"
    )
    return keep_first(valid, ["id"], CUSTOMER_ORDER)


def dim_customers(registrations: DataFrame, email_pattern: str = EMAIL_PATTERN) -> DataFrame:
    """One validated row per customer number: contact, birth date and address."""
    return first_registrations(registrations, email_pattern).select("id", *CUSTOMER_COLUMNS)


def site_names(typed: Feeds) -> DataFrame:
    """Every site value of every feed row, one column ``name``."""
    return (
        typed.logins.select(F.col("site").alias("name"))
        .unionByName(typed.registrations.select(F.col("site").alias("name")))
        .unionByName(typed.lottery.select(F.col("site").alias("name")))
        .unionByName(typed.instant.select(F.col("site").alias("name")))
    )


def dim_websites(typed: Feeds) -> DataFrame:
    """Distinct non-NULL site names, compared exactly, with dense ids in name order."""
    names = site_names(typed).where(F.col("name").isNotNull()).distinct()
    return dense_ids(names, "name", "id")


def product_names(typed: Feeds) -> DataFrame:
    """Lower-cased game names of both purchase feeds with a lottery flag."""
    lottery = typed.lottery.select(ascii_lower("game").alias("name"), F.lit(1).alias("is_lottery"))
    instant = typed.instant.select(ascii_lower("gamename").alias("name"), F.lit(0).alias("is_lottery"))
    return lottery.unionByName(instant).where(F.col("name").isNotNull())


def product_type(is_lottery: Column) -> Column:
    """'lottery_game' for a game that any lottery row sold, else 'instant_game'."""
    return F.when(is_lottery == 1, F.lit("lottery_game")).otherwise(F.lit("instant_game"))


def dim_products(typed: Feeds) -> DataFrame:
    """Distinct lower-cased game names, typed 'lottery_game' when sold as lottery."""
    names = product_names(typed).groupBy("name").agg(F.max("is_lottery").alias("is_lottery"))
    typed_names = names.select(
        "name",
        product_type(F.col("is_lottery")).alias("type"),
    )
    return dense_ids(typed_names, "name", "id").select("id", "name", "type")


def lottery_ticket_rows(lottery: DataFrame) -> DataFrame:
    """Valid lottery rows shaped as tickets."""
    valid = lottery.where(
        F.col("timestamp").isNotNull()
        & F.col("site").isNotNull()
        & F.col("customernumber").isNotNull()
        & F.col("game").isNotNull()
        & F.col("orderidentifier").isNotNull()
        & F.col("ticketid").isNotNull()
        & F.col("amountineur").isNotNull()
        & F.col("feeineur").isNotNull()
    )
    return valid.select(
        F.col("ticketid").alias("id"),
        "timestamp",
        F.col("amountineur").alias("amount"),
        F.col("feeineur").alias("fee"),
        F.col("winningsineur").alias("winnings"),
    )


def instant_ticket_rows(instant: DataFrame) -> DataFrame:
    """Valid instant-game rows shaped as tickets (id = external id + line key)."""
    valid = instant.where(
        F.col("timestamp").isNotNull()
        & F.col("site").isNotNull()
        & F.col("customernumber").isNotNull()
        & F.col("gamename").isNotNull()
        & F.col("ticketexternalid").isNotNull()
        & F.col("aggregationkey").isNotNull()
        & F.col("priceineur").isNotNull()
        & F.col("feeineur").isNotNull()
    )
    return valid.select(
        glued_ticket_id("ticketexternalid", "aggregationkey").alias("id"),
        "timestamp",
        F.col("priceineur").alias("amount"),
        F.col("feeineur").alias("fee"),
        F.col("winningsineur").alias("winnings"),
    )


def first_tickets(typed: Feeds) -> DataFrame:
    """The purchase that describes each ticket id, with its ``timestamp``."""
    rows = lottery_ticket_rows(typed.lottery).unionByName(instant_ticket_rows(typed.instant))
    return keep_first(rows, ["id"], TICKET_ORDER)


def dim_tickets(typed: Feeds) -> DataFrame:
    """One row per valid ticket id over both purchase feeds."""
    return first_tickets(typed).select("id", "amount", "fee", "winnings")


def event_seconds(typed: Feeds) -> DataFrame:
    """Valid epoch seconds of every row of every feed, one column ``timestamp``."""
    return (
        typed.logins.select("timestamp")
        .unionByName(typed.registrations.select("timestamp"))
        .unionByName(typed.lottery.select("timestamp"))
        .unionByName(typed.instant.select("timestamp"))
    )


def dim_times(typed: Feeds, floor: int = CALENDAR_FLOOR) -> DataFrame:
    """One row per distinct event second from ``floor`` on, with UTC calendar parts."""
    seconds = event_seconds(typed).where(in_calendar("timestamp", floor)).distinct()
    parts = calendar_parts("timestamp")
    return seconds.select("timestamp", *[parts[p].alias(p) for p in ["hour", "day", "week", "month", "year", "weekday"]])
