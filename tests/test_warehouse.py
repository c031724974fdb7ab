"""Full and incremental loads: rerun safety, read-back counts, stable ids."""

import collections
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from lottoflow.plans import warehouse as wh
from lottoflow.plans.conform import conform_logins
from lottoflow.plans.facts import distinct_events, fact_logins
from lottoflow.plans.reports import report_billing_by_year
from lottoflow.plans.star import FACTS, TABLES, Star
from lottoflow.sources.feeds import FEEDS, Feeds, read_feeds
from tests.oracle import assert_same_rows, data_dir, spark_rows


@pytest.fixture(scope="module")
def feeds(spark):
    return read_feeds(spark, data_dir("odd"))


def _counts(df):
    return {r.table_name: r.rows for r in df.collect()}


def test_full_load_counts_and_rerun(spark, feeds):
    target = tempfile.mkdtemp(prefix="wh-")
    first = _counts(wh.full_load(spark, feeds, target))
    star = Star(feeds)
    assert first == {t: star.table(t).count() for t in TABLES}
    again = _counts(wh.full_load(spark, feeds, target))
    assert again == first
    stored = wh.read_star(spark, target)
    wh.register_tables(spark, target, "dw_test")
    assert spark.table("dw_test.bookings").count() == first["bookings"]
    assert_same_rows(spark_rows(report_billing_by_year(stored)), spark_rows(report_billing_by_year(star)))


def test_repeated_events_go_without_dealing_rows_twice(spark):
    rows = spark.range(1000).selectExpr("id % 7 AS customernumber", "id % 1 AS website_id", "1546300800 + id % 5 AS timestamp")
    kept = wh.cluster_fact(rows.withColumn("period", wh.period_of(rows)), 4, distinct_events)
    assert kept.count() == 35
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan and "hashpartitioning" not in plan


def test_facts_are_clustered_by_customer_and_sorted_by_time(spark, feeds):
    target = tempfile.mkdtemp(prefix="wh-")
    wh.full_load(spark, feeds, target, partitions=60)
    for fact in FACTS:
        rows = wh.current_load(spark, target).read(fact).select(
            "period", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), "customernumber", "timestamp"
        ).collect()
        files = collections.defaultdict(list)
        for r in rows:
            files[r.period, r.file].append((r.row, r.customernumber, r.timestamp))
        spans = collections.defaultdict(list)
        for (period, _), found in files.items():
            order = [pair for _, *pair in sorted(found)]
            assert order == sorted(order)
            spans[period].append((order[0], order[-1]))
        assert len(files) > len(spans) > 12
        for found in spans.values():
            found.sort()
            assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


def test_incremental_equals_full_and_keeps_ids(spark, feeds):
    full_dir = tempfile.mkdtemp(prefix="wh-full-")
    inc_dir = tempfile.mkdtemp(prefix="wh-inc-")
    full = _counts(wh.full_load(spark, feeds, full_dir))
    cutoff = dt.datetime(2019, 7, 1, tzinfo=dt.timezone.utc)
    wh.full_load(spark, wh.feeds_before(feeds, cutoff), inc_dir)
    before_sites = {r.name: r.id for r in wh.read_table(spark, inc_dir, "websites").collect()}
    report = wh.load_incremental(spark, feeds, inc_dir, cutoff)
    rows = {r.table_name: (r.rows, r.added) for r in report.collect()}
    assert {t: n for t, (n, _) in rows.items()} == full
    after_sites = {r.name: r.id for r in wh.read_table(spark, inc_dir, "websites").collect()}
    assert all(after_sites[n] == i for n, i in before_sites.items())
    new_names = sorted(set(after_sites) - set(before_sites))
    if new_names:
        assert [after_sites[n] for n in new_names] == list(
            range(max(before_sites.values()) + 1, max(before_sites.values()) + 1 + len(new_names))
        )
    # Natural keys of every fact equal the full load's.
    for fact, keys in [("logins", ["customernumber", "timestamp"]), ("bookings", ["customernumber", "ticket_id",
                                                                                  "timestamp"])]:
        a = wh.read_table(spark, inc_dir, fact).select(*keys)
        b = wh.read_table(spark, full_dir, fact).select(*keys)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # Repeating the incremental step adds nothing.
    added = wh.append_new(spark, feeds, inc_dir)
    assert all(v == 0 for v in added.values())


def test_stop_part_way_leaves_previous_load_visible(spark, feeds):
    target = tempfile.mkdtemp(prefix="wh-stop-")
    first = _counts(wh.full_load(spark, feeds, target))
    published = wh.current_load(spark, target).version
    # A load that stopped after two dimensions: written but never published.
    partial, star = wh.Load(spark, target, wh.new_version()), Star(feeds)
    for t in ["websites", "products"]:
        partial.write(t, star.table(t), 4)
    assert wh.current_load(spark, target).version == published
    assert _counts(wh.row_counts(spark, target)) == first
    # The rerun publishes one complete load with the same rows.
    assert _counts(wh.full_load(spark, feeds, target)) == first
    assert wh.current_load(spark, target).version not in (published, partial.version)


def _stored(spark, target):
    """All stored rows, with names in place of ids."""
    star = wh.read_star(spark, target)
    sites = star.websites.select(F.col("id").alias("website_id"), F.col("name").alias("site"))
    games = star.products.select(F.col("id").alias("product_id"), F.col("name").alias("game"))
    named = lambda df: df.drop("id").join(sites, "website_id").drop("website_id")
    tables = {t: star.table(t) for t in ("customers", "tickets", "times")}
    tables |= {t: star.table(t).drop("id") for t in ("websites", "products")}
    tables |= {t: named(star.table(t)) for t in ("registrations", "logins")}
    tables["bookings"] = named(star.bookings).join(games, "product_id").drop("product_id")
    return {t: collections.Counter(map(tuple, df.collect())) for t, df in tables.items()}


def test_deliveries_in_any_order_equal_one_full_load(spark, feeds, tmp_path):
    """Rows dealt over four deliveries, newest first, so that stored rows must be replaced."""
    whole, daily = str(tmp_path / "whole"), str(tmp_path / "daily")
    wh.full_load(spark, feeds, whole)
    for turn in (3, 1, 0, 2):
        part = feeds.map(lambda _, df: df.where(F.pmod(F.xxhash64(*df.columns[:3]), F.lit(4)) == turn))
        wh.load_delivery(spark, part, daily)
    assert _stored(spark, daily) == _stored(spark, whole)
    sites = {r.name: r.id for r in wh.read_table(spark, daily, "websites").collect()}
    assert sorted(sites.values()) == list(range(len(sites)))
    # Once more: nothing changes, and no month of a fact is written again.
    before = wh.current_load(spark, daily).folders
    after = wh.load_delivery(spark, part, daily).folders
    assert {t: after[t] for t in after if t != "products"} == {t: before[t] for t in after if t != "products"}
    assert _stored(spark, daily) == _stored(spark, whole)


def _feeds_of(spark, lottery):
    empty = {name: spark.createDataFrame([], schema) for name, (_, schema) in FEEDS.items()}
    rows = [(t, "s", c, "eur", cents, 0, game, "o", None, ticket, 0, "{}") for t, c, cents, game, ticket in lottery]
    return Feeds(**(empty | {"lottery": spark.createDataFrame(rows, FEEDS["lottery"][1])}))


def test_redelivered_ticket_moves_its_booking(spark, tmp_path):
    """Made-up tickets: an earlier sale of a ticket replaces its booking in another month."""
    day, target = 1_560_000_000, str(tmp_path)
    wh.load_delivery(spark, _feeds_of(spark, [(day, 1, 100, "A", "t1"), (day, 2, 100, "A", "t2")]), target)
    wh.load_delivery(spark, _feeds_of(spark, [(day - 40 * 86400, 3, 300, "B", "t1"), (day + 99, 2, 500, "B", "t2")]), target)
    rows = wh.read_table(spark, target, "bookings").select("customernumber", "timestamp", "ticket_id", "amount").collect()
    assert {(r[0], r[1], r[2], int(r[3])) for r in rows} == {(3, day - 40 * 86400, "t1", 3), (2, day, "t2", 1)}
    # Appending only: the ticket is known, so its later sale is not booked again.
    added = wh.append_new(spark, _feeds_of(spark, [(day + 5, 3, 100, "A", "t1"), (day, 4, 100, "A", "t3")]), target)
    assert (added["bookings"], added["tickets"]) == (1, 1)


def test_old_loads_go_only_on_request(spark, tmp_path):
    target, loads = str(tmp_path), []
    for n in range(1, 4):
        tickets = [(1_560_000_000, c, 100, "A", f"t{c}") for c in range(n)]
        wh.full_load(spark, _feeds_of(spark, tickets), target)
        loads.append(wh.current_load(spark, target).version)
    assert [load.version for load in wh.published_loads(spark, target)] == loads[::-1]
    for keep, left in ((2, loads[:0:-1]), (0, loads[2:]), (0, loads[2:])):
        assert [load.version for load in wh.remove_old_loads(spark, target, keep)] == left
    assert [p.name for p in tmp_path.rglob("version=*") if loads[2] not in p.name] == []
    assert wh.read_table(spark, target, "bookings").count() == 3


def test_logins_are_parsed_once_and_their_copy_goes(spark, feeds):
    from lottoflow.session import subfolders, work_dir

    held = subfolders(spark, work_dir(spark, "typed_logins"))
    with wh.typed_star(spark, feeds, "s") as build:
        assert len(subfolders(spark, work_dir(spark, "typed_logins"))) == len(held) + 1
        read = build().typed.logins.inputFiles()
        assert read and all("/typed_logins/" in path for path in read)
        assert_same_rows(spark_rows(build().logins), spark_rows(Star(feeds).logins))
    assert subfolders(spark, work_dir(spark, "typed_logins")) == held


def test_purchases_are_parsed_once_and_their_copies_go(spark, feeds):
    from lottoflow.session import subfolders, work_dir

    with wh.typed_star(spark, feeds, "s") as build:
        for feed in ("lottery", "instant"):
            read = getattr(build().typed, feed).inputFiles()
            assert read and all(f"/typed_{feed}/" in path for path in read)
        assert_same_rows(spark_rows(build().tickets), spark_rows(Star(feeds).tickets))
        assert_same_rows(spark_rows(build().sales), spark_rows(Star(feeds).sales))
    assert not subfolders(spark, work_dir(spark, "typed_lottery")) + subfolders(spark, work_dir(spark, "typed_instant"))


def test_login_rows_are_dealt_before_repeats_are_sought(spark, feeds):
    sites = spark.createDataFrame([(0, "websiteA")], "id long, name string")
    plan = fact_logins(conform_logins(feeds.logins), sites)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("REPARTITION_BY_COL")
    assert "HashAggregate" in above and "HashAggregate" not in below


def test_fresh_dirs_are_new_and_under_the_checkpoint_folder(spark):
    from lottoflow.session import checkpoint_root, fresh_dir

    root = checkpoint_root(spark)
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_second_delivery_in_one_session_is_complete(spark, tmp_path):
    """Files that arrive between two runs bring new sites; no earlier lookup may hide them."""
    import pandas as pd

    from lottoflow import jobs

    for table, schema in (FEEDS[feed][:2] for feed in FEEDS):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{table}.parquet"))

    def deliver(name, site):  # made-up logins
        rows = pd.DataFrame({"timestamp": ["2019-03-20 10:00:00.5"], "site": [site], "customernumber": ["7"]})
        rows.to_parquet(tmp_path / "customer_logins.parquet" / name)

    deliver("a.parquet", "websiteB")
    assert jobs.fact_logins(spark, str(tmp_path)).count() == 1
    deliver("b.parquet", "websiteA")
    assert jobs.fact_logins(spark, str(tmp_path)).count() == 2
