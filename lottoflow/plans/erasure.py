"""Erasing the personal data of customers who ask for it.

The warehouse keeps a list of erased customer numbers. Whatever is written later, be it a
load of the same feeds or their quarantined records, leaves out the personal data of the
customers on it. Their logins, bookings and registrations stay in the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.plans import warehouse as wh
from lottoflow.plans.quality import write_quarantine
from lottoflow.session import remove_folder, subfolders

RECORDS, RECORD_SETS = "_records", "_record_sets"

# Folders of record sets written by this process, which an erasure may remove.
_written: set[str] = set()


def _customer_of(record: str):
    """The customer number of a registration record: its last value."""
    return F.regexp_extract(record, r";(-?[0-9]+)$", 1).try_cast("long")


def store_records(spark: SparkSession, warehouse_dir: str, rows: DataFrame) -> DataFrame:
    """Store classified feed records (``feed, record, accepted, reasons``) beside the tables.

    They take the place of the set stored before. Registrations of erased customers are left out.
    """
    erased = wh.erased_customers(spark, warehouse_dir).select(F.col("id").alias("customer"))
    mine = rows.where("feed = 'registrations'").withColumn("customer", _customer_of("record"))
    kept = mine.join(erased, "customer", "left_anti").select(*rows.columns)
    version = wh.new_version()
    folder = f"{warehouse_dir.rstrip('/')}/{RECORDS}/{version}"
    stored = write_quarantine(rows.where("feed != 'registrations'").unionByName(kept), folder)
    _written.add(folder)
    mark = spark.createDataFrame([(version,)], "version string")
    mark.coalesce(1).write.mode("append").parquet(f"{warehouse_dir.rstrip('/')}/{RECORD_SETS}")
    return stored


def _current_set(spark: SparkSession, warehouse_dir: str) -> str | None:
    if RECORD_SETS not in subfolders(spark, warehouse_dir):
        return None
    return spark.read.parquet(f"{warehouse_dir.rstrip('/')}/{RECORD_SETS}").agg(F.max("version")).first()[0]


def stored_records(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The feed records stored last; none if there never were any."""
    kind, version = "record string, reasons array<string>, accepted boolean, feed string", _current_set(spark, warehouse_dir)
    if version is None:
        found = spark.createDataFrame([], kind)
    else:
        found = spark.read.schema(kind).parquet(f"{warehouse_dir.rstrip('/')}/{RECORDS}/{version}")
    return found.select("feed", "record", "accepted", "reasons")


def erase_customers(spark: SparkSession, warehouse_dir: str, numbers: DataFrame) -> list[str]:
    """Erase the personal data of the customers in the first column of ``numbers``.

    Rewrites the customers and the stored records, makes the result the current load, and
    removes all older loads and replaced files that this process wrote. Returns the folders
    of earlier runs that still hold a copy: whoever owns them has to remove them.

    No load may run meanwhile. An erasure that stopped part-way is completed by the next one,
    whatever its numbers. Facts and all other customers stay as they are.
    """
    wh.list_as_erased(spark, warehouse_dir, numbers)
    load = wh.rewrite_customers(wh.current_load(spark, warehouse_dir))
    wh.remove_old_loads(spark, warehouse_dir, keep=1)
    left = wh.remove_unused(load, "customers")
    if _current_set(spark, warehouse_dir):
        store_records(spark, warehouse_dir, stored_records(spark, warehouse_dir))
    current = _current_set(spark, warehouse_dir)
    root = f"{warehouse_dir.rstrip('/')}/{RECORDS}"
    for folder in (f"{root}/{version}" for version in subfolders(spark, root) if version != current):
        if folder in _written:
            remove_folder(spark, folder)
        else:
            left.append(folder)
    return left


def customers_after_erasure(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every stored customer, whether they were erased, and how many records and fact rows remain."""
    star = wh.read_star(spark, warehouse_dir)
    erased = wh.erased_customers(spark, warehouse_dir).withColumn("erased", F.lit(True))
    records = stored_records(spark, warehouse_dir).where("feed = 'registrations'").select(_customer_of("record").alias("id"))
    counts = {
        "records": records,
        "logins": star.logins.select(F.col("customernumber").alias("id")),
        "bookings": star.bookings.select(F.col("customernumber").alias("id")),
    }
    rows = star.customers.join(erased, "id", "left")
    for name, ids in counts.items():
        rows = rows.join(ids.groupBy("id").agg(F.count("*").alias(name)), "id", "left")
    return rows.select(
        *star.customers.columns, F.coalesce("erased", F.lit(False)).alias("erased"), *[F.coalesce(n, F.lit(0)).alias(n) for n in counts]
    )
