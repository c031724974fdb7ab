"""Loading the star schema into Parquet tables: full, incremental and daily loads.

Layout: ``table/version=V/period=P``. Rows are stored by the month of their time (201907;
websites and products have none and lie in period 0), so a daily load touches only the
months that its rows belong to. Within a month, facts are range-clustered by customer and
sorted by time: Parquet statistics let readers skip files, and a customer with a large
share of the rows is spread over several files instead of one oversized bucket.

Safety: a load writes new folders only. Once all its tables are complete, it appends one
row to an append-only manifest (``_loads``) that lists the folders of every table. Readers
resolve the latest row, so they see whole loads only; a load that stopped part-way stays
invisible and can be repeated. Old folders stay until ``remove_old_loads`` is called.

Besides the eight tables, ``sales`` holds one row per ticket of each feed with the values
that bookings are chosen by. It lets a later delivery replace a booking, or bring one back,
exactly as if all rows had been loaded at once. For the same reason ``customers`` and
``tickets`` carry the time of the row they come from, which readers don't see.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lottoflow.functions import seconds_to_datetime, text_to_datetime, unix_to_seconds, utc_date
from lottoflow.operators.dedup import keep_first
from lottoflow.operators.ids import dense_ids
from lottoflow.plans import dimensions as dims
from lottoflow.plans import facts
from lottoflow.plans.star import FACTS, TABLES, Star, StoredStar
from lottoflow.session import fresh_dir, remove_folder, saved, subfolders
from lottoflow.sources.feeds import Feeds

_EVENTS = "id long, customernumber long, website_id long, timestamp long"
_MONEY = "decimal(18,2)"
SCHEMAS = {
    "customers": "id long, " + ", ".join(f"{c} string" for c in dims.CUSTOMER_COLUMNS) + ", timestamp long, site string",
    "websites": "id long, name string",
    "tickets": f"id string, amount {_MONEY}, fee {_MONEY}, winnings {_MONEY}, timestamp long",
    "products": "id long, name string, type string",
    "times": "timestamp long, hour int, day int, week int, month int, year int, weekday string",
    "registrations": _EVENTS,
    "logins": _EVENTS,
    "bookings": f"{_EVENTS}, ticket_id string, product_id long, currency string, amount {_MONEY}",
    "sales": "feed string, ticket string, line string, customernumber long, site string, timestamp long, "
             f"ticket_id string, game string, currency string, amount {_MONEY}, fee {_MONEY}",
}
# Columns that choose between rows of one key, and are not part of the table that readers see.
_HIDDEN = {"customers": {"timestamp", "site"}, "tickets": {"timestamp"}}
# Tables whose rows never change once stored, and their natural keys.
EVENT_KEYS = {
    "times": ["timestamp"],
    "registrations": ["customernumber", "website_id", "timestamp"],
    "logins": ["customernumber", "website_id", "timestamp"],
}
DEFAULT_CUTOFF = dt.datetime(2019, 7, 1, tzinfo=dt.timezone.utc)

# What identifies a customer, and is left out once they are erased.
PERSONAL = {"email", "dateofbirth", "familyname", "givennames", "address", "city", "postalcode", "street"}

MANIFEST, REMOVED, ERASED = "_loads", "_removed", "_erased"
_MANIFEST_SCHEMA = "version string, committed_at timestamp_ntz, folders map<string, array<string>>"

# Folders of loads written by this process, which ``remove_old_loads`` may remove.
_written: set[str] = set()


@dataclass
class Load:
    """The folders of every table in one load: ``version=V/period=P``, relative to the table."""

    spark: SparkSession
    warehouse_dir: str
    version: str
    folders: dict[str, list[str]] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.warehouse_dir.rstrip('/')}/{table}"

    def read(self, table: str, periods: list[int] | None = None) -> DataFrame:
        """All columns of a stored table and its ``period``; only the folders of ``periods`` if given."""
        ends = None if periods is None else {f"period={p}" for p in periods}
        chosen = [f for f in self.folders.get(table, []) if ends is None or f.split("/")[1] in ends]
        kind = StructType.fromDDL(SCHEMAS[table])
        whole = StructType.fromDDL(f"{SCHEMAS[table]}, period int")
        if not chosen:
            return self.spark.createDataFrame([], whole)
        paths = [f"{self.path(table)}/{f}" for f in chosen]
        return self.spark.read.schema(whole).option("basePath", self.path(table)).parquet(*paths).select(*kind.names, "period")

    def table(self, table: str) -> DataFrame:
        """A stored table as readers see it."""
        hidden = _HIDDEN.get(table, set())
        return self.read(table).select(*[c for c in StructType.fromDDL(SCHEMAS[table]).names if c not in hidden])

    def write(self, table: str, rows: DataFrame, partitions: int, replaced: list[int] | None = None,
              choose: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Write ``rows`` as new folders of this load; they replace all earlier ones of the ``replaced`` periods.

        Rows of a fact may still repeat if ``choose`` says which to keep (see ``cluster_fact``).
        """
        names = StructType.fromDDL(SCHEMAS[table]).names
        rows = (rows if choose else rows.select(*names)).withColumn("period", period_of(rows))
        if table == "customers" and ERASED in subfolders(self.spark, self.warehouse_dir):
            rows = without_erased(rows, erased_customers(self.spark, self.warehouse_dir))
        if table in FACTS:
            rows = cluster_fact(rows, partitions, choose).select(*names, "period")
        elif "timestamp" in rows.columns:
            rows = rows.hint("rebalance", "period")  # few files a month, and no task with a whole large one
        target = f"{self.path(table)}/version={self.version}"
        rows.write.partitionBy("period").parquet(target)
        _written.add(target)
        gone = {f"period={p}" for p in replaced or []}
        kept = [f for f in self.folders.get(table, []) if f.split("/")[1] not in gone]
        self.folders[table] = kept + [f"version={self.version}/{p}" for p in subfolders(self.spark, target) if "=" in p]


def period_of(rows: DataFrame):
    """The UTC month of a row's ``timestamp`` as a number such as 201907; 0 for tables without one."""
    if "timestamp" not in rows.columns:
        return F.lit(0)
    date = utc_date("timestamp")
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0))


def new_version() -> str:
    """A sortable, unique name for one load."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish(load: Load) -> None:
    """Append ``load`` to the manifest, making it the current one."""
    committed = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = load.spark.createDataFrame([(load.version, committed, load.folders)], _MANIFEST_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{load.warehouse_dir.rstrip('/')}/{MANIFEST}")


def _recorded(spark: SparkSession, warehouse_dir: str, log: str, schema: str) -> DataFrame:
    """The rows of a log under the warehouse folder; none before its first entry."""
    if log not in subfolders(spark, warehouse_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{warehouse_dir.rstrip('/')}/{log}")


def _loads(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """All loads ever published, the current one first."""
    loads = _recorded(spark, warehouse_dir, MANIFEST, _MANIFEST_SCHEMA)
    return loads.orderBy(F.col("committed_at").desc(), F.col("version").desc())


def published_loads(spark: SparkSession, warehouse_dir: str) -> list[Load]:
    """All published loads that have not been removed, the current one first (one small row each)."""
    removed = {r.version for r in _recorded(spark, warehouse_dir, REMOVED, "version string").collect()}
    rows = _loads(spark, warehouse_dir).collect()
    return [Load(spark, warehouse_dir, r.version, r.folders) for r in rows if r.version not in removed]


def current_load(spark: SparkSession, warehouse_dir: str) -> Load:
    """The latest published load (one row of a small manifest comes to the driver)."""
    row = _loads(spark, warehouse_dir).first()
    if row is None:
        raise FileNotFoundError(f"no published load under {warehouse_dir}")
    return Load(spark, warehouse_dir, row.version, row.folders)


def erased_customers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The ``id`` of every customer whose personal data must not be stored."""
    return _recorded(spark, warehouse_dir, ERASED, "id long").distinct()


def list_as_erased(spark: SparkSession, warehouse_dir: str, numbers: DataFrame) -> None:
    """Keep the personal data of these customers out of all later writes."""
    ids = numbers.select(F.col(numbers.columns[0]).cast("long").alias("id")).where("id IS NOT NULL").distinct()
    ids.write.mode("append").parquet(f"{warehouse_dir.rstrip('/')}/{ERASED}")


def without_erased(customers: DataFrame, erased: DataFrame) -> DataFrame:
    """The customers, with NULL in place of the personal data of erased ones."""
    marked = customers.join(erased.withColumn("__erased", F.lit(True)), "id", "left")
    hidden = {c: F.when(F.col("__erased").isNull(), F.col(c)) for c in customers.columns if c in PERSONAL}
    return marked.withColumns(hidden).select(*customers.columns)


def rewrite_customers(old: Load, partitions: int | None = None) -> Load:
    """Publish a load that differs from ``old`` only in that its customers are written anew."""
    load = Load(old.spark, old.warehouse_dir, new_version(), {t: list(f) for t, f in old.folders.items()})
    months = [int(f.rsplit("=", 1)[1]) for f in old.folders.get("customers", [])]
    load.write("customers", old.read("customers"), _partitions(old.spark, partitions), months)
    publish(load)
    return load


def remove_unused(load: Load, table: str) -> list[str]:
    """Remove the versions of ``table`` that ``load`` doesn't use; return those that other runs wrote, which stay."""
    used, left = {f.split("/")[0] for f in load.folders.get(table, [])}, []
    for folder in (f"{load.path(table)}/{v}" for v in subfolders(load.spark, load.path(table)) if v not in used):
        if folder in _written:
            remove_folder(load.spark, folder)
        else:
            left.append(folder)
    return left


def read_table(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """One stored table of the current load."""
    return current_load(spark, warehouse_dir).table(table)


def stored_star(load: Load) -> StoredStar:
    """The eight tables of a load as a star for reports and audits."""
    return StoredStar({t: load.table(t) for t in TABLES})


def read_star(spark: SparkSession, warehouse_dir: str) -> StoredStar:
    """The eight stored tables of the current load."""
    return stored_star(current_load(spark, warehouse_dir))


def register_tables(spark: SparkSession, warehouse_dir: str, database: str = "lottery_dw") -> None:
    """Expose the stored tables in the session catalog as views ``database.table``.

    The views show the load that is current now. Call again after a new load to repoint them.
    """
    load = current_load(spark, warehouse_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for t in TABLES:
        columns = load.table(t).schema
        files = ",".join(load.folders.get(t, []))
        source = f"SELECT {', '.join(columns.names)} FROM parquet.`{load.path(t)}/{{{files}}}`"
        if not files:
            source = f"SELECT {', '.join(f'CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}' for c in columns)} WHERE false"
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{t} AS {source}")


def cluster_fact(df: DataFrame, partitions: int, choose: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Range-cluster the months of a fact by customer and time, sorted within each file.

    ``choose`` keeps one row per key. It runs once the rows are clustered: if its keys include
    month, customer and time, they need not be dealt by key before.
    """
    order = ["period", "customernumber", "timestamp"]
    df = df.repartitionByRange(partitions, *order)
    return (choose(df) if choose else df).sortWithinPartitions(*order)


def run_concurrently(tasks) -> None:
    """Run independent write jobs at the same time from driver threads; re-raise the first error.

    Spark schedules the jobs side by side, so small tables do not leave the cluster idle
    while a large one is written.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        for f in [pool.submit(t) for t in tasks]:
            f.result()


def row_counts(spark: SparkSession, warehouse_dir: str, load: Load | None = None) -> DataFrame:
    """Rows per stored table of the current (or the given) load, read back from storage."""
    load = load or current_load(spark, warehouse_dir)
    frames = [
        load.read(t).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _partitions(spark: SparkSession, partitions: int | None) -> int:
    return partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))


# What a load needs of the typed logins and purchases.
_TYPED = {
    "logins": ["timestamp", "site", "customernumber"],
    "lottery": ["timestamp", "site", "customernumber", "currency", "amountineur", "feeineur", "winningsineur", "game",
                "orderidentifier", "ticketid"],
    "instant": ["timestamp", "site", "customernumber", "currency", "gamename", "priceineur", "feeineur", "winningsineur",
                "ticketexternalid", "aggregationkey"],
}


@contextmanager
def typed_star(spark: SparkSession, feeds: Feeds, epoch_unit: str) -> Iterator[Callable[..., Star]]:
    """A function that builds stars over ``feeds``, which all share one typed copy of logins and purchases.

    Several tables follow from each of these feeds. Their text is parsed once and not for
    every table and condition. The copies go at the end of the block.
    """
    typed = Star(feeds, epoch_unit=epoch_unit).typed
    rows = {feed: getattr(typed, feed).select(*columns) for feed, columns in _TYPED.items()}
    paths = {feed: fresh_dir(spark, f"typed_{feed}") for feed in rows}
    try:
        run_concurrently([lambda f=feed, df=df: df.write.parquet(paths[f]) for feed, df in rows.items()])
        copies = {feed: spark.read.schema(df.schema).parquet(paths[feed]) for feed, df in rows.items()}

        def build(**names: DataFrame) -> Star:
            star = Star(feeds, epoch_unit=epoch_unit, **names)
            star.typed = replace(star.typed, **copies)
            return star

        yield build
    finally:
        for path in paths.values():
            remove_folder(spark, path)


def write_load(
    spark: SparkSession, feeds: Feeds, warehouse_dir: str, *, epoch_unit: str = "s", partitions: int | None = None
) -> Load:
    """Build and write all eight tables from the raw feeds without publishing them.

    Dimensions are written first; facts are built against the written website and product
    tables, so their ids always agree with what is stored.
    """
    parts = _partitions(spark, partitions)
    load = Load(spark, warehouse_dir, new_version())
    with typed_star(spark, feeds, epoch_unit) as build:
        _write_tables(load, build, parts)
    return load


def _write_tables(load: Load, build: Callable[..., Star], parts: int) -> None:
    star = build()
    first = {
        "customers": dims.first_registrations(star.typed.registrations),
        "websites": star.websites,
        "tickets": dims.first_tickets(star.typed),
        "products": star.products,
        "times": star.times,
        "sales": facts.first_sales(star.typed.lottery, star.typed.instant),
    }
    run_concurrently([lambda t=t, df=df: load.write(t, df, parts) for t, df in first.items()])
    linked = build(websites=load.table("websites"), products=load.table("products"))
    last = {
        "registrations": (facts.linked_events(linked.typed.registrations, linked.websites), facts.distinct_events),
        "logins": (facts.linked_events(linked.typed.logins, linked.websites), facts.distinct_events),
        "bookings": (facts.linked_sales(load.read("sales"), linked.websites, linked.products), facts.chosen_bookings),
    }
    run_concurrently([lambda t=t, df=df, one=one: load.write(t, df, parts, choose=one) for t, (df, one) in last.items()])


def full_load(
    spark: SparkSession, feeds: Feeds, warehouse_dir: str, *, epoch_unit: str = "s", partitions: int | None = None
) -> DataFrame:
    """Write all eight tables as a new load and make it the current one; return rows per table."""
    load = write_load(spark, feeds, warehouse_dir, epoch_unit=epoch_unit, partitions=partitions)
    publish(load)
    return row_counts(spark, warehouse_dir, load)


def feeds_before(feeds: Feeds, cutoff: dt.datetime, epoch_unit: str = "s") -> Feeds:
    """Only the feed rows whose valid event time is before ``cutoff``."""
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    limit = F.lit(int(cutoff.timestamp())).cast("long")

    def before(name: str, df: DataFrame) -> DataFrame:
        if name == "lottery":
            secs = unix_to_seconds("timestampunix", epoch_unit)
            return df.where(seconds_to_datetime(secs).isNotNull() & (secs < limit))
        return df.where(F.unix_seconds(text_to_datetime("timestamp")) < limit)

    return feeds.map(before)


def new_named(candidates: DataFrame, stored: DataFrame, extra: list[str]) -> DataFrame:
    """Names absent from ``stored``, numbered after its largest id in name order."""
    fresh = candidates.select("name", *extra).join(stored.select("name"), "name", "left_anti")
    start = stored.agg(F.coalesce(F.max("id"), F.lit(-1)) + 1).scalar()
    return dense_ids(fresh, "name", "id", start=start).select("id", "name", *extra)


def periods(rows: DataFrame) -> list[int]:
    """The distinct periods of ``rows``: at most one per month, so they may come to the driver."""
    return [r[0] for r in rows.select(period_of(rows).alias("period")).distinct().collect()]


def _merge_chosen(load: Load, old: Load, table: str, rows: DataFrame, keys: list[str], order: list, replace: bool,
                  parts: int) -> tuple[DataFrame, DataFrame]:
    """Bring one row per key into a table that keeps the first row by ``order``.

    Only key columns are read from all months, to find those that hold any of the keys; full
    rows are read from these months alone. Returns the rows added and the stored rows that
    they displaced.
    """
    columns = StructType.fromDDL(SCHEMAS[table]).names
    rows = saved(rows.select(*columns), f"delivered_{table}")
    places = old.read(table).select(*keys, "period").join(rows.select(*keys), keys, "left_semi")
    held = old.read(table, [r[0] for r in places.select("period").distinct().collect()]).select(*columns)
    held = held.join(rows.select(*keys), keys, "left_semi")
    if replace:
        both = rows.withColumn("__late", F.lit(1)).unionByName(held.withColumn("__late", F.lit(0)))
        added = keep_first(both, keys, [*order, "__late"]).where("__late = 1").drop("__late")
    else:
        added = rows.join(held.select(*keys), keys, "left_anti")
    added = saved(added, f"added_{table}")
    displaced = saved(held.join(added.select(*keys), keys, "left_semi"), f"displaced_{table}")
    touched = periods(displaced)
    staying = old.read(table, touched).select(*columns).join(added.select(*keys), keys, "left_anti")
    load.write(table, added.unionByName(staying), parts, touched)
    return added, displaced


def load_delivery(
    spark: SparkSession,
    feeds: Feeds,
    warehouse_dir: str,
    *,
    replace: bool = True,
    epoch_unit: str = "s",
    partitions: int | None = None,
) -> Load:
    """Load newly delivered feed rows on top of the current load, or into an empty warehouse.

    Afterwards the eight tables hold what one full load of all rows delivered so far would:
    a late row replaces a stored one where that load would choose it. Stored website and
    product ids stay, and new names are numbered after them. Loading a delivery twice
    changes nothing. With ``replace=False`` stored rows never change: only rows with an
    unseen key are added.
    """
    parts = _partitions(spark, partitions)
    found = published_loads(spark, warehouse_dir)
    old = found[0] if found else Load(spark, warehouse_dir, "")
    load = Load(spark, warehouse_dir, new_version(), {t: list(f) for t, f in old.folders.items()})
    with typed_star(spark, feeds, epoch_unit) as build:
        _merge_tables(load, old, build, replace, parts)
    publish(load)
    return load


def _merge_tables(load: Load, old: Load, build: Callable[..., Star], replace: bool, parts: int) -> None:
    star = build()

    def websites() -> None:
        names = dims.site_names(star.typed).where(F.col("name").isNotNull()).distinct()
        load.write("websites", new_named(names, old.table("websites"), []), parts)

    def products() -> None:
        games = dims.product_names(star.typed).groupBy("name").agg(F.max("is_lottery").alias("sold"))
        games = saved(games.withColumn("type", dims.product_type(F.col("sold"))), "delivered_products")
        known = old.table("products").withColumnRenamed("type", "stored").join(games, "name", "left")
        kind = F.when((F.col("sold") == 1) & F.lit(replace), F.col("type")).otherwise(F.col("stored"))
        fresh = new_named(games, old.table("products"), ["type"])
        load.write("products", known.select("id", "name", kind.alias("type")).unionByName(fresh), parts, [0])

    merged: dict[str, tuple[DataFrame, DataFrame]] = {}

    def merge(table: str, rows: DataFrame, keys: list[str], order: list) -> None:
        merged[table] = _merge_chosen(load, old, table, rows, keys, order, replace, parts)

    run_concurrently([
        websites,
        products,
        lambda: merge("customers", dims.first_registrations(star.typed.registrations), ["id"], dims.CUSTOMER_ORDER),
        lambda: merge("tickets", dims.first_tickets(star.typed), ["id"], dims.TICKET_ORDER),
        lambda: merge("sales", facts.first_sales(star.typed.lottery, star.typed.instant), facts.SALE_KEY, facts.sale_order()),
    ])
    linked = build(websites=load.table("websites"), products=load.table("products"))

    def events(table: str, keys: list[str]) -> None:
        rows, choose = linked.times, None
        if table in FACTS:
            rows, choose = facts.linked_events(getattr(linked.typed, table), linked.websites), facts.distinct_events
        rows = saved(rows, f"delivered_{table}")
        # Stored keys first meet the delivered ones, which are few on most days: so only common keys are dealt.
        known = old.read(table, periods(rows)).select(*keys).join(rows.select(*keys), keys, "left_semi")
        load.write(table, rows.join(known, keys, "left_anti"), parts, choose=choose)

    # Bookings follow from the sales of the same second. A month is built anew where a sale
    # left it, or where a new sale meets a stored one that would make the same booking.
    def bookings() -> None:
        (added, displaced), key = merged["sales"], facts.NAMED_BOOKING_KEY
        meeting = added.join(old.read("sales", periods(added)).select(*key), key, "left_semi")
        if replace:
            anew = sorted({*periods(displaced), *periods(meeting)})
            rows = added.where(~period_of(added).isin(anew)).unionByName(load.read("sales", anew).drop("period"))
        else:
            anew, rows = [], added.join(meeting.select(*key), key, "left_anti")
        linked_rows = facts.linked_sales(rows, linked.websites, linked.products)
        load.write("bookings", linked_rows, parts, anew, facts.chosen_bookings)

    run_concurrently([*(lambda t=t, keys=keys: events(t, keys) for t, keys in EVENT_KEYS.items()), bookings])


def append_new(spark: SparkSession, feeds: Feeds, warehouse_dir: str, **options) -> dict[str, int]:
    """Add only rows whose natural key is absent to the current load; returns rows added per table.

    Stored rows are never changed: a ticket that is delivered again stays as first stored.
    """
    count = lambda load: {r.table_name: r.rows for r in row_counts(spark, warehouse_dir, load).collect()}
    before = count(current_load(spark, warehouse_dir))
    after = count(load_delivery(spark, feeds, warehouse_dir, replace=False, **options))
    return {t: after[t] - before[t] for t in TABLES}


def load_incremental(
    spark: SparkSession, feeds: Feeds, warehouse_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, **options
) -> DataFrame:
    """Load the rows before ``cutoff`` in full, then add every unseen row incrementally.

    Returns ``table_name, rows, added``: rows per table after the incremental step and
    the rows that step added.
    """
    full_load(spark, feeds_before(feeds, cutoff, options.get("epoch_unit", "s")), warehouse_dir, **options)
    added = append_new(spark, feeds, warehouse_dir, **options)
    counts = row_counts(spark, warehouse_dir)
    added_df = spark.createDataFrame([(t, n) for t, n in added.items()], "table_name string, added long")
    return counts.join(added_df, "table_name").select("table_name", "rows", "added")


def remove_old_loads(spark: SparkSession, warehouse_dir: str, keep: int = 2) -> list[Load]:
    """Remove all loads but the newest ``keep``, with the data that no kept load uses.

    The current load always stays. Only folders that this process wrote are removed: a load
    of an earlier run stays. Returns the loads that are left. Loads are marked as removed
    first, so a removal that stopped part-way is completed by the next one.
    """
    kept = published_loads(spark, warehouse_dir)[: max(keep, 1)]
    used = {f"{load.path(t)}/{f}" for load in kept for t, found in load.folders.items() for f in found}
    gone: dict[str, set[str]] = {}
    stored = {t: subfolders(spark, f"{warehouse_dir.rstrip('/')}/{t}") for t in SCHEMAS}
    for row in _loads(spark, warehouse_dir).collect():
        old = Load(spark, warehouse_dir, row.version, row.folders)
        folders = {f"{old.path(t)}/{f}" for t, found in old.folders.items() for f in found} - used
        roots = {f"{old.path(t)}/version={row.version}" for t in SCHEMAS if f"version={row.version}" in stored[t]}
        if row.version not in {load.version for load in kept} and {f.rsplit("/", 1)[0] for f in folders} | roots <= _written:
            gone[row.version] = folders
    if gone:
        marks = spark.createDataFrame([(version,) for version in gone], "version string")
        marks.coalesce(1).write.mode("append").parquet(f"{warehouse_dir.rstrip('/')}/{REMOVED}")
    for folder in set().union(*gone.values()):
        remove_folder(spark, folder)
    for version in gone:
        for root in (f"{warehouse_dir.rstrip('/')}/{t}/version={version}" for t in SCHEMAS):
            if not subfolders(spark, root):
                remove_folder(spark, root)
    return published_loads(spark, warehouse_dir)
