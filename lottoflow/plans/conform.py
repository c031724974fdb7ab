"""Typed views of the raw feeds.

Each conform function keeps every input row, repeats included, and turns raw text
into typed values: UTC times as timestamps and epoch seconds, customer numbers as
integers and money as exact decimals. Invalid values become NULL instead of failing
the job, so later rules can reject or report them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lottoflow.functions import (
    cents_to_euros,
    epoch_seconds,
    money_text_to_decimal,
    seconds_to_datetime,
    text_to_customer_number,
    text_to_datetime,
    unix_to_seconds,
)
from lottoflow.sources.feeds import Feeds


def conform_logins(logins: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """datetime, timestamp, site, customernumber (bigint) from the raw login feed.

    ``keep`` names extra columns carried through unchanged (as do the other conform
    functions).
    """
    dt = text_to_datetime("timestamp")
    return logins.select(
        dt.alias("datetime"),
        epoch_seconds(dt).alias("timestamp"),
        F.col("site"),
        text_to_customer_number("customernumber").alias("customernumber"),
        *keep,
    )


def conform_registrations(registrations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Registration rows with parsed times and short address column names."""
    dt = text_to_datetime("timestamp")
    return registrations.select(
        dt.alias("datetime"),
        epoch_seconds(dt).alias("timestamp"),
        "site",
        "customeremail",
        "dateofbirth",
        "familyname",
        "givennames",
        F.col("primaryaddress_addressline").alias("address"),
        F.col("primaryaddress_city").alias("city"),
        F.col("primaryaddress_federalstate").alias("federalstate"),
        F.col("primaryaddress_postalcode").alias("postalcode"),
        F.col("primaryaddress_sovereignstate").alias("sovereignstate"),
        F.col("primaryaddress_street").alias("street"),
        F.col("customernumber").cast("long").alias("customernumber"),
        *keep,
    )


def conform_lottery(lottery: DataFrame, epoch_unit: str = "s", keep: Sequence[str] = ()) -> DataFrame:
    """Lottery rows with epoch seconds, a UTC timestamp and euro amounts.

    ``epoch_unit`` is 's' when ``timestampunix`` holds seconds (the delivered unit) or
    'ms' for millisecond feeds, which are divided by 1000 and truncated.
    """
    secs = unix_to_seconds("timestampunix", epoch_unit)
    return lottery.select(
        secs.alias("timestamp"),
        seconds_to_datetime(secs).alias("datetime"),
        "site",
        "customernumber",
        "currency",
        cents_to_euros("amountincents").alias("amountineur"),
        cents_to_euros("feeamountincents").alias("feeineur"),
        F.lit(None).cast("decimal(18,2)").alias("winningsineur"),
        "game",
        "orderidentifier",
        "ticketid",
        "betindex",
        "discount",
        *keep,
    )


def conform_instant(instant: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Instant-game rows with parsed times and exact euro values."""
    dt = text_to_datetime("timestamp")
    return instant.select(
        dt.alias("datetime"),
        epoch_seconds(dt).alias("timestamp"),
        F.col("sitetid").alias("site"),
        "customernumber",
        "currency",
        "gamename",
        money_text_to_decimal("priceineur").alias("priceineur"),
        money_text_to_decimal("feeineur").alias("feeineur"),
        money_text_to_decimal("winningsineur").alias("winningsineur"),
        "ticketexternalid",
        "aggregationkey",
        *keep,
    )


def conform_feeds(feeds: Feeds, epoch_unit: str = "s") -> Feeds:
    """Typed versions of all four feeds."""
    return Feeds(
        logins=conform_logins(feeds.logins),
        registrations=conform_registrations(feeds.registrations),
        lottery=conform_lottery(feeds.lottery, epoch_unit),
        instant=conform_instant(feeds.instant),
    )
