"""Versions of customer details over time, where the customer dimension keeps one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lottoflow.functions import EMAIL_PATTERN
from lottoflow.operators.dedup import keep_first
from lottoflow.operators.ordered import changes, with_neighbour
from lottoflow.plans.dimensions import CUSTOMER_COLUMNS, valid_customer_rows


def customer_history(typed_registrations: DataFrame, email_pattern: str = EMAIL_PATTERN) -> DataFrame:
    """One row per version of a customer's details, valid from ``valid_from`` until ``valid_to``.

    Of several registrations in one second the one with the smallest details counts. A
    registration that repeats the details before it starts no version; details that come
    back after a change do. The latest version has no ``valid_to``.
    """
    valid = valid_customer_rows(typed_registrations, email_pattern).select(
        F.col("customernumber").alias("id"), F.col("customeremail").alias("email"), *CUSTOMER_COLUMNS[1:],
        F.col("timestamp").alias("valid_from"),
    )
    counted = keep_first(valid, ["id", "valid_from"], CUSTOMER_COLUMNS)
    versions = changes(counted, "id", "valid_from", CUSTOMER_COLUMNS)
    return with_neighbour(versions, "id", "valid_from", F.col("valid_from"), "valid_to", ahead=True).select(
        "id", *CUSTOMER_COLUMNS, "valid_from", "valid_to"
    )
