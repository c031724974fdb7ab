"""The four raw feeds: declared schemas and readers.

Feeds are read against a declared schema. A missing column fails the read; extra
columns are ignored; every declared column is cast to its declared type, so the
rest of the library sees one shape whatever the storage format.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

S, L, I = StringType(), LongType(), IntegerType()

LOGINS_SCHEMA = StructType(
    [StructField("timestamp", S), StructField("site", S), StructField("customernumber", S)]
)

REGISTRATIONS_SCHEMA = StructType(
    [
        StructField("timestamp", S),
        StructField("site", S),
        StructField("customeremail", S),
        StructField("dateofbirth", S),
        StructField("familyname", S),
        StructField("givennames", S),
        StructField("primaryaddress_addressline", S),
        StructField("primaryaddress_city", S),
        StructField("primaryaddress_federalstate", S),
        StructField("primaryaddress_postalcode", S),
        StructField("primaryaddress_sovereignstate", S),
        StructField("primaryaddress_street", S),
        StructField("registrationdate", S),
        StructField("customernumber", L),
    ]
)

LOTTERY_SCHEMA = StructType(
    [
        StructField("timestampunix", L),
        StructField("site", S),
        StructField("customernumber", L),
        StructField("currency", S),
        StructField("amountincents", L),
        StructField("feeamountincents", L),
        StructField("game", S),
        StructField("orderidentifier", S),
        StructField("paymentamountincents", L),
        StructField("ticketid", S),
        StructField("betindex", I),
        StructField("discount", S),
    ]
)

INSTANT_SCHEMA = StructType(
    [
        StructField("timestamp", S),
        StructField("sitetid", S),
        StructField("customernumber", L),
        StructField("currency", S),
        StructField("gamename", S),
        StructField("priceineur", S),
        StructField("feeineur", S),
        StructField("winningsineur", S),
        StructField("ticketexternalid", S),
        StructField("aggregationkey", S),
    ]
)

# Short feed name -> (stored table name, declared schema).
FEEDS: dict[str, tuple[str, StructType]] = {
    "logins": ("customer_logins", LOGINS_SCHEMA),
    "registrations": ("customer_registrations", REGISTRATIONS_SCHEMA),
    "lottery": ("lottery_purchases", LOTTERY_SCHEMA),
    "instant": ("instant_purchases", INSTANT_SCHEMA),
}


class MissingColumnError(ValueError):
    """A feed lacks a declared column."""


def conform_to_schema(df: DataFrame, schema: StructType, feed: str = "feed") -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{feed} lacks declared column(s): {', '.join(missing)}")
    # try_cast: a value that does not fit its declared type becomes NULL instead of
    # failing the read (text deliveries carry every value as text).
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).try_cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def feed_path(base_dir: str, feed: str) -> str:
    return f"{base_dir.rstrip('/')}/{FEEDS[feed][0]}.parquet"


def read_feed(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """Read one raw feed stored as Parquet under ``base_dir``."""
    table, schema = FEEDS[feed]
    return conform_to_schema(spark.read.parquet(feed_path(base_dir, feed)), schema, table)


@dataclass(frozen=True)
class Feeds:
    """The four raw feeds, as delivered."""

    logins: DataFrame
    registrations: DataFrame
    lottery: DataFrame
    instant: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [
            ("logins", self.logins),
            ("registrations", self.registrations),
            ("lottery", self.lottery),
            ("instant", self.instant),
        ]

    def map(self, fn) -> Feeds:
        """Apply ``fn(feed_name, df)`` to every feed."""
        return Feeds(**{name: fn(name, df) for name, df in self.items()})


def read_feeds(spark: SparkSession, base_dir: str) -> Feeds:
    """Read the four raw feeds stored as Parquet tables under ``base_dir``."""
    return Feeds(**{name: read_feed(spark, base_dir, name) for name in FEEDS})
