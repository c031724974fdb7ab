"""Checked publication of loads and pseudonymous copies."""

import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from lottoflow.plans import warehouse as wh
from lottoflow.plans.publishing import checked_full_load
from lottoflow.plans.reports import standing_reports
from lottoflow.plans.sharing import share_warehouse, shared_customers
from lottoflow.sources.feeds import read_feeds
from tests.oracle import assert_same_rows, data_dir, spark_rows


def test_broken_load_stays_unseen_and_copy_is_pseudonymous(spark):
    feeds, target = read_feeds(spark, data_dir("odd")), tempfile.mkdtemp(prefix="wh-")
    first = checked_full_load(spark, feeds, target).collect()
    assert len(first) == 8 and all(r.passed and r.published and r.current_rows is None for r in first)
    before = wh.current_load(spark, target).version

    lost = replace(feeds, instant=feeds.instant.where(F.lit(False)))
    second = {r.table_name: r for r in checked_full_load(spark, lost, target).collect()}
    assert not second["bookings"].passed and second["registrations"].passed
    assert not any(r.published for r in second.values())
    assert wh.current_load(spark, target).version == before

    star = wh.read_star(spark, target)
    folder = tempfile.mkdtemp(prefix="copies-")
    copy = share_warehouse(star, f"{folder}/one", "made up for the test")
    assert_same_rows(spark_rows(standing_reports(copy)), spark_rows(standing_reports(star)))
    assert copy.customers.columns == ["id", "birth_year", "federalstate", "sovereignstate"]
    people = shared_customers(copy).collect()
    numbers = star.customers.count()
    assert len(people) == len({r.customer for r in people}) == numbers
    assert sum(r.bookings for r in people) == star.bookings.join(star.customers.select(F.col("id").alias("customernumber")), "customernumber", "left_semi").count()
    for fact in ("logins", "bookings", "registrations"):
        ids = copy.table(fact).agg(F.count_distinct("id"), F.count_distinct("customernumber"), F.count("*")).first()
        assert ids == star.table(fact).agg(F.count_distinct("id"), F.count_distinct("customernumber"), F.count("*")).first()

    again = share_warehouse(star, f"{folder}/two", "made up for the test").customers
    other = share_warehouse(star, f"{folder}/three", "another").customers
    assert copy.customers.join(again, "id").count() == numbers and copy.customers.join(other, "id").isEmpty()
    assert "made up" not in again._jdf.queryExecution().toString()
