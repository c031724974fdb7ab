"""The star schema as lazily built DataFrames.

``Star`` takes the raw feeds (or tables read back from a warehouse) and exposes the
five dimensions and three facts. Nothing runs until a table is used.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lottoflow.functions import CALENDAR_FLOOR, EMAIL_PATTERN
from lottoflow.plans import dimensions as dims
from lottoflow.plans import facts
from lottoflow.plans.conform import conform_feeds
from lottoflow.session import prepare
from lottoflow.sources.feeds import Feeds, read_feeds

TABLES = ["customers", "websites", "tickets", "products", "times", "registrations", "logins", "bookings"]
DIMENSIONS = TABLES[:5]
FACTS = TABLES[5:]


class Star:
    """Dimensions and facts derived from the four raw feeds."""

    def __init__(
        self,
        feeds: Feeds,
        *,
        epoch_unit: str = "s",
        email_pattern: str = EMAIL_PATTERN,
        floor: int = CALENDAR_FLOOR,
        websites: DataFrame | None = None,
        products: DataFrame | None = None,
    ) -> None:
        self.raw = feeds
        self.typed = conform_feeds(feeds, epoch_unit)
        self.email_pattern = email_pattern
        self.floor = floor
        self._websites = websites
        self._products = products

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, **options) -> Star:
        """Star over the raw feeds stored as Parquet tables in ``base_dir``."""
        prepare(spark)
        return cls(read_feeds(spark, base_dir), **options)

    @cached_property
    def customers(self) -> DataFrame:
        return dims.dim_customers(self.typed.registrations, self.email_pattern)

    @cached_property
    def websites(self) -> DataFrame:
        return self._websites if self._websites is not None else dims.dim_websites(self.typed)

    @cached_property
    def tickets(self) -> DataFrame:
        return dims.dim_tickets(self.typed)

    @cached_property
    def products(self) -> DataFrame:
        return self._products if self._products is not None else dims.dim_products(self.typed)

    @cached_property
    def times(self) -> DataFrame:
        return dims.dim_times(self.typed, self.floor)

    @cached_property
    def sales(self) -> DataFrame:
        """The bookings with names in place of website and product ids; needs no other feed."""
        return facts.booking_rows(self.typed.lottery, self.typed.instant)

    @cached_property
    def registrations(self) -> DataFrame:
        return facts.fact_registrations(self.typed.registrations, self.websites)

    @cached_property
    def logins(self) -> DataFrame:
        return facts.fact_logins(self.typed.logins, self.websites)

    @cached_property
    def bookings(self) -> DataFrame:
        return facts.fact_bookings(self.typed.lottery, self.typed.instant, self.websites, self.products)

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        return getattr(self, name)


class StoredStar(Star):
    """A star whose eight tables are read from written tables instead of being built."""

    def __init__(self, tables: dict[str, DataFrame], floor: int = CALENDAR_FLOOR) -> None:
        self._tables = tables
        self.floor = floor

    @property
    def sales(self) -> DataFrame:
        """The stored bookings."""
        return self.bookings

    def __getattribute__(self, name: str):
        if name in TABLES:
            return object.__getattribute__(self, "_tables")[name]
        return object.__getattribute__(self, name)
