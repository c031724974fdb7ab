"""Games to suggest to customers, learned from customers with the same favourites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.session import saved

DEFAULT_AS_OF = dt.datetime(2019, 11, 1, tzinfo=dt.timezone.utc)
#: So many imagined customers, who buy as everyone does, join each favourite's customers.
PRIOR_CUSTOMERS = 50.0


def recommend_products(
    bookings: DataFrame, products: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, n: int = 3, prior: float = PRIOR_CUSTOMERS
) -> DataFrame:
    """Up to ``n`` products per customer that they have not booked before ``as_of``.

    A customer's favourite is the product booked most often. Products are ranked once per
    favourite, by the share of its customers who booked them, drawn towards the share among
    all customers where a favourite has few. Each customer then gets the first ``n`` of that
    list that are new to them. Customers never meet each other: each adds one row per own
    product, and the lists are as long as the catalogue of products.
    """
    before = bookings.where(F.col("timestamp") < int(as_of.timestamp()))
    owned = saved(before.groupBy("customernumber", "product_id").agg(F.count("*").alias("times")), "owned_products")
    customers = saved(owned.groupBy("customernumber").agg(
        F.max(F.struct("times", -F.col("product_id"))).alias("most"), F.collect_set("product_id").alias("owned")
    ).select("customernumber", (-F.col("most.col2")).alias("favourite"), "owned"), "buying_customers")

    everyone = owned.groupBy("product_id").agg(F.count("*").alias("buyers"))
    total = customers.agg(F.count("*")).scalar()
    usual = everyone.select("product_id", (F.col("buyers") / total).alias("usual"))
    fans = customers.groupBy("favourite").agg(F.count("*").alias("fans"))
    both = customers.select("favourite", F.explode("owned").alias("product_id")).groupBy("favourite", "product_id").agg(
        F.count("*").alias("both")
    )
    # A favourite's list holds every product that anyone booked, also those that none of its fans has.
    catalogue = usual.agg(F.collect_list(F.struct("product_id", "usual")).alias("all"))
    listed = fans.withColumn("all", catalogue.scalar())
    listed = listed.select("favourite", "fans", F.inline("all")).join(both, ["favourite", "product_id"], "left")
    score = (F.coalesce("both", F.lit(0)) + prior * F.col("usual")) / (F.col("fans") + prior)
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product"))
    ranked = listed.withColumn("score", score).join(names, "product_id").groupBy("favourite").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "product", "product_id"))).alias("list")
    )
    found = customers.join(ranked, "favourite").select(
        "customernumber", F.slice(F.filter("list", lambda p: ~F.array_contains("owned", p["product_id"])), 1, n).alias("best")
    )
    return found.select("customernumber", F.posexplode("best").alias("place", "p")).select(
        "customernumber", (F.col("place") + 1).alias("rank"), "p.product", (-F.col("p.order")).alias("score")
    )
