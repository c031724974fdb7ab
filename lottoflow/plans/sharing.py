"""A copy of the warehouse for analysts, without names, contacts and customer numbers.

A pseudonym takes the place of each customer number. It is a keyed hash: with the secret
the same number gets the same pseudonym in every copy; without it, even a list of all
customer numbers doesn't tell which is whose. Fact ids are hashed anew as well, because
they follow from the customer number, and rows are stored in the order of the pseudonyms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.functions import text_to_datetime
from lottoflow.plans.reports import TOTAL
from lottoflow.plans.star import FACTS, TABLES, StoredStar
from lottoflow.plans.warehouse import cluster_fact, period_of, run_concurrently


def _keyed(spark: SparkSession, secret: str):
    """A function that hashes a column with ``secret``, to 128 bits.

    The secret is read from a table of one row, so it appears in no query plan or event log.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = spark.createDataFrame([(secret,)], "secret string").scalar()

    def hashed(kind: str, value: Column) -> Column:
        inner = F.sha2(F.concat_ws("\n", key, F.lit(kind), value.cast("string")), 256)
        return F.when(value.isNotNull(), F.substring(F.sha2(F.concat_ws("\n", key, inner), 256), 1, 32))

    return hashed


def share_warehouse(star, path: str, secret: str, partitions: int | None = None) -> StoredStar:
    """Write a pseudonymous copy of all eight tables under ``path``, which must be new, and read it back.

    Reports run on the copy as on the original. Of customers it keeps the pseudonym (``id``),
    the year of birth, the federal state and the country.
    """
    spark = star.customers.sparkSession
    hashed = _keyed(spark, secret)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    person = lambda column: hashed("customer", F.col(column))
    tables = {t: star.table(t) for t in TABLES}
    tables["customers"] = tables["customers"].select(
        person("id").alias("id"), F.year(text_to_datetime("dateofbirth")).alias("birth_year"), "federalstate", "sovereignstate"
    ).repartitionByRange(parts, "id").sortWithinPartitions("id")
    for fact in FACTS:
        rows = tables[fact].withColumn("customernumber", person("customernumber"))
        # Ids are hashed after the shuffle, which reads its input twice to find the ranges.
        tables[fact] = cluster_fact(rows.withColumn("period", period_of(rows)), parts).withColumn("id", hashed(fact, F.col("id")))

    def write(table: str, rows: DataFrame) -> None:
        months = ["period"] if table in FACTS else []
        rows.write.partitionBy(*months).parquet(f"{path.rstrip('/')}/{table}")

    run_concurrently([lambda t=t, rows=rows: write(t, rows) for t, rows in tables.items()])
    return StoredStar({
        t: spark.read.schema(rows.schema).parquet(f"{path.rstrip('/')}/{t}").drop("period") for t, rows in tables.items()
    })


def shared_customers(copy) -> DataFrame:
    """Each customer of a copy with what is known of them: logins, bookings and billing."""
    logins = copy.logins.groupBy("customernumber").agg(F.count("*").alias("logins"))
    bookings = copy.bookings.groupBy("customernumber").agg(F.count("*").alias("bookings"), F.sum("amount").alias("billing"))
    rows = copy.customers.withColumnRenamed("id", "customernumber")
    rows = rows.join(logins, "customernumber", "left").join(bookings, "customernumber", "left")
    none = lambda column: F.coalesce(column, F.lit(0))
    return rows.select(
        F.col("customernumber").alias("customer"), "birth_year", "federalstate", "sovereignstate",
        none("logins").alias("logins"), none("bookings").alias("bookings"), none("billing").cast(TOTAL).alias("billing"),
    )
