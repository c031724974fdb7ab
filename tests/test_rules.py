"""Edge cases of the cleaning rules and brute-force checks of the custom operators.

All rows here are made up for the tests.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from lottoflow.functions import WEEKDAYS, ascii_lower, calendar_parts
from lottoflow.operators.ranking import count_below
from lottoflow.operators.sampling import stratified_sample
from lottoflow.operators.sessions import sessionize
from lottoflow.plans import quality, reports
from lottoflow.plans.conform import conform_logins, conform_lottery
from lottoflow.plans.star import Star
from lottoflow.sources.feeds import (
    INSTANT_SCHEMA,
    LOGINS_SCHEMA,
    LOTTERY_SCHEMA,
    REGISTRATIONS_SCHEMA,
    Feeds,
)


def reg(ts, site, email, cust, dob="1980-01-01 00:00:00.0000000", family="Doe", given="Jo", state="North"):
    return (ts, site, email, dob, family, given, "1 Road", "Town", state, "01234", "Land", "Road", ts, cust)


def lot(ts, site, cust, game, ticket, cents=200, fee=20, order="ORD1"):
    return (ts, site, cust, "eur", cents, fee, game, order, None, ticket, 1, '{"type":"none"}')


def ins(ts, site, cust, game, ext, key, price="1.00", fee="0.05", win="0.00"):
    return (ts, site, cust, "eur", game, price, fee, win, ext, key)


def make_feeds(spark, logins=(), registrations=(), lottery=(), instant=()):
    return Feeds(
        logins=spark.createDataFrame(list(logins), LOGINS_SCHEMA),
        registrations=spark.createDataFrame(list(registrations), REGISTRATIONS_SCHEMA),
        lottery=spark.createDataFrame(list(lottery), LOTTERY_SCHEMA),
        instant=spark.createDataFrame(list(instant), INSTANT_SCHEMA),
    )


def test_text_times(spark):
    rows = [("2019-03-01 10:00:00.9999999",), ("",), ("n/a",), ("2040-01-01 00:00:00",), ("2019-02-30 10:00:00",),
            ("2019-03-01 10:00:00.12",), ("2019-03-01T10:00:00Z",), (" 2019-03-01 10:00:00",), (None,),
            ("2019-03-01 10:00:00\n",)]
    df = spark.createDataFrame([(r[0], "websiteA", "1") for r in rows], LOGINS_SCHEMA)
    got = [r.timestamp for r in conform_logins(df).collect()]
    assert got == [1551434400, None, None, 2208988800, None, 1551434400, None, None, None, None]


def test_customer_number_text(spark):
    vals = ["0123", "123", "C1234567", "1234567 ", "1234567a", "-5", "", "1" * 19, None]
    df = spark.createDataFrame([("2019-03-01 10:00:00", "s", v) for v in vals], LOGINS_SCHEMA)
    assert [r.customernumber for r in conform_logins(df).collect()] == [123, 123, None, None, None, None, None,
                                                                        None, None]


def test_epoch_unit_and_cents(spark):
    df = spark.createDataFrame([lot(1546300800, "s", 1, "G", "1", cents=333, fee=-7)], LOTTERY_SCHEMA)
    ms = spark.createDataFrame([lot(1546300800123, "s", 1, "G", "1", cents=333, fee=-7)], LOTTERY_SCHEMA)
    a, b = conform_lottery(df).first(), conform_lottery(ms, "ms").first()
    assert a.timestamp == b.timestamp == 1546300800
    assert str(a.amountineur) == "3.33" and str(a.feeineur) == "-0.07" and a.winningsineur is None


def test_valid_row_wins_over_invalid_duplicate(spark):
    good = reg("2019-01-02 00:00:00", "websiteA", "jo.doe@mail.com", 7)
    bad_earlier = reg("2019-01-01 00:00:00", "websiteA", "Jo.Doe@mail.com", 7)
    for rows in ([good, bad_earlier], [bad_earlier, good]):
        star = Star(make_feeds(spark, registrations=rows))
        out = star.customers.collect()
        assert [(r.id, r.email) for r in out] == [(7, "jo.doe@mail.com")]


@pytest.mark.parametrize("email,ok", [
    ("jo.doe@mail.com", True), ("jo_doe@mail.de", True), ("Jo.doe@mail.com", False), ("jo@sub.mail.com", False),
    ("jo-doe@mail.com", False), ("jo@mail.info", False), (" jo@mail.com", False), ("jo..doe@mail.com", False),
    ("jo at mail.com", False), ("jodoe@mail.com\n", False),
])
def test_email_rule(spark, email, ok):
    star = Star(make_feeds(spark, registrations=[reg("2019-01-02 00:00:00", "websiteA", email, 1)]))
    assert (star.customers.count() == 1) is ok


def test_ids_do_not_depend_on_partitioning(spark):
    logins = [(f"2019-01-{d:02d} 10:00:00.1", f"website{c}", str(i)) for i, (d, c) in
              enumerate([(1 + i % 20, "ABCD"[i % 4]) for i in range(60)])]
    one = make_feeds(spark, logins=logins)
    many = Feeds(one.logins.repartition(7), one.registrations, one.lottery, one.instant)
    a = sorted(tuple(r) for r in Star(one).logins.collect())
    b = sorted(tuple(r) for r in Star(many).logins.collect())
    assert a == b
    assert sorted(tuple(r) for r in Star(one).websites.collect()) == sorted(tuple(r) for r in Star(many).websites
                                                                            .collect())


def test_glued_ticket_ids_collide(spark):
    instant = [ins("2019-03-01 10:00:00", "websiteA", 1, "Alpha", "T011", "23"),
               ins("2019-03-02 10:00:00", "websiteA", 1, "Alpha", "T0112", "3")]
    feeds = make_feeds(spark, instant=instant)
    star = Star(feeds)
    assert star.tickets.count() == 1
    assert star.bookings.count() == 2
    col = quality.ticket_id_collisions(feeds).collect()
    assert [(r.ticket_id, r.n_sources) for r in col] == [("T01123", 2)]


def test_calendar_floor_and_iso_week(spark):
    lottery = [lot(1514807999, "websiteA", 1, "G", "1"), lot(1514808000, "websiteA", 1, "G", "2"),
               lot(1577664000, "websiteA", 1, "G", "3")]  # 2019-12-30 00:00 UTC
    star = Star(make_feeds(spark, lottery=lottery))
    times = {r.timestamp: r for r in star.times.collect()}
    assert set(times) == {1514808000, 1577664000}
    d = times[1577664000]
    assert (d.week, d.year, d.month, d.day, d.weekday, d.hour) == (1, 2019, 12, 30, "Mon", 0)


def test_calendar_parts_before_and_after_1970(spark):
    seconds = [-62135596800, -86401, -86400, -1, 0, 86399, 1546300799, 1546300800, 253402300799, 253402300800, None]
    found = spark.createDataFrame([(s,) for s in seconds], "s long").select("s", *[c.alias(n) for n, c in calendar_parts("s").items()])
    for s, *parts in found.collect():
        if s is None or s > 253402300799:
            assert parts == [None] * 6
        else:
            at = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
            assert parts == [at.hour, at.day, at.isocalendar()[1], at.month, at.year, WEEKDAYS[at.weekday()]]


def test_only_ascii_letters_are_lowered(spark):
    texts = ["GOLDEN_SEVEN", "ÄPFEL Und K\u212a", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(ascii_lower("t")).collect()
    assert [r[0] for r in found] == ["golden_seven", "Äpfel und k\u212a", "", None]


def test_unknown_customer_in_diff_not_in_totals(spark):
    registrations = [reg("2019-09-01 00:00:00", "websiteA", "a.b@mail.com", 1)]
    lottery = [lot(1568000000, "websiteA", 1, "G", "1", cents=1000),  # 2019-09-09, registered
               lot(1570600000, "websiteA", 2, "G", "2", cents=500),  # 2019-10-09, unknown customer
               lot(1576000000, "websiteA", 1, "G", "3", cents=250)]  # 2019-12-10
    star = Star(make_feeds(spark, registrations=registrations, lottery=lottery))
    totals = [(r.year_month, str(r.total_bill)) for r in reports.report_billing_by_month(star).collect()]
    assert totals == [("2019-9", "10.00"), ("2019-12", "2.50")]
    diff = [(r.year_month, None if r.monthly_diff is None else str(r.monthly_diff))
            for r in reports.report_billing_monthly_diff(star).collect()]
    assert diff == [("2019-9", None), ("2019-10", "-5.00"), ("2019-12", "-2.50")]


def test_game_in_both_feeds_is_a_lottery_product(spark):
    feeds = make_feeds(spark, lottery=[lot(1568000000, "websiteA", 1, "ALPHA", "1")],
                       instant=[ins("2019-03-01 10:00:00", "websiteA", 1, "Alpha", "T1", "1"),
                                ins("2019-03-01 10:00:00", "websiteA", 1, "golden seven", "T2", "1"),
                                ins("2019-03-01 10:00:00", "websiteA", 1, "ÉCLAIR", "T3", "1")])
    rows = [(r.id, r.name, r.type) for r in Star(feeds).products.orderBy("id").collect()]
    assert rows == [(0, "alpha", "lottery_game"), (1, "golden seven", "instant_game"),
                    (2, "Éclair", "instant_game")]


def test_profile_numeric_sites_and_negatives(spark):
    feeds = make_feeds(
        spark,
        logins=[("t", "123", "1"), ("t", "123", "2"), ("t", "a1", "3"), ("t", " 123", "4"), ("t", "7", "5")],
        instant=[ins("t", "s", 1, "g", "T", "1", price="-0.50"), ins("t", "s", 1, "g", "T", "2", price="-0,50"),
                 ins("t", "s", 1, "g", "T", "3", price=None)],
    )
    prof = {(r.feed, r.check, r.column_name): r.n for r in quality.profile_feeds(feeds).collect()}
    assert prof[("logins", "numeric_sites", "site")] == 2
    assert prof[("instant", "negative", "priceineur")] == 1
    assert prof[("instant", "nulls", "priceineur")] == 1
    assert prof[("logins", "columns", "*")] == 3 and prof[("instant", "columns", "*")] == 10


def test_missing_weekday_is_zero(spark):
    registrations = [reg("2019-03-04 10:00:00", "websiteE", "a.b@mail.com", 1),  # a Monday
                     reg("2019-03-05 10:00:00", "websiteF", "c.d@mail.com", 2)]
    star = Star(make_feeds(spark, registrations=registrations, lottery=[lot(1568000000, "websiteG", 1, "G", "1")]))
    rows = [tuple(r) for r in reports.pivot_registrations_by_weekday(star).collect()]
    assert rows[0] == ("Mon", 1, 0, 0, 0)
    assert rows[1] == ("Tue", 0, 1, 0, 0)
    assert [r[0] for r in rows] == ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _brute_sessions(events, gap):
    out = []
    by = {}
    for k, t, v in events:
        by.setdefault(k, []).append((t, v))
    for k, evs in by.items():
        evs.sort()
        cur = [evs[0]]
        for e in evs[1:]:
            if e[0] - cur[-1][0] > gap:
                out.append((k, cur[0][0], cur[-1][0], len(cur), len({v for _, v in cur})))
                cur = [e]
            else:
                cur.append(e)
        out.append((k, cur[0][0], cur[-1][0], len(cur), len({v for _, v in cur})))
    return sorted(out)


def test_sessionize_matches_brute_force(spark):
    rng = random.Random(5)
    events = set()
    for k in range(6):
        t = 1_500_000_000 + rng.randint(0, 86400)
        for _ in range(rng.randint(1, 200 if k == 0 else 20)):
            t += rng.choice([1, 60, 1799, 1800, 1801, 5000, 86400, 90000, 200000])
            events.add((k, t, rng.randint(0, 3)))
    events = sorted(events)
    df = spark.createDataFrame(events, "k long, t long, v long")
    got = sorted(tuple(r) for r in sessionize(df, "k", "t", 1800, distinct_col="v", block_seconds=3600).collect())
    assert got == _brute_sessions(events, 1800)


def test_count_below_matches_brute_force(spark):
    rng = random.Random(9)
    vals = [rng.choice([None, 0, 1, 1, 2, 5, 5, 5, 9]) for _ in range(300)] + list(range(50))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i long, v long")
    got = {r.i: r.below for r in count_below(df, "v", partitions=5).collect()}
    for i, v in enumerate(vals):
        expected = None if v is None else sum(1 for w in vals if w is not None and w < v)
        assert got[i] == expected


def test_stratified_sample_exact_sizes(spark):
    rows = [(g, i) for g, n in [(0, 1), (1, 99), (2, 101), (3, 5000)] for i in range(n)]
    df = spark.createDataFrame(rows, "g long, i long")
    out = stratified_sample(df, "g", ["i"], 0.01, seed=1)
    sizes = {r.g: r.n for r in out.groupBy("g").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sizes == {0: 1, 1: 1, 2: 2, 3: 50}
    assert out.distinct().count() == out.count()
    other = stratified_sample(df, "g", ["i"], 0.01, seed=2)
    assert sorted(map(tuple, out.collect())) != sorted(map(tuple, other.collect()))


def test_age_band_boundaries(spark):
    from lottoflow.plans.analytics import age_band, completed_years

    rows = [("1990-06-15 08:00:00", "2015-06-14 23:59:59", "<25"), ("1990-06-15 08:00:00", "2015-06-15 00:00:00",
                                                                     "25-34"),
            ("1996-02-29 12:00:00", "2021-02-28 23:59:59", "<25"), ("1996-02-29 12:00:00", "2021-03-01 00:00:00",
                                                                     "25-34"),
            ("1950-01-01 00:00:00", "2019-01-01 00:00:00", "65+"), (None, "2019-01-01 00:00:00", "unknown")]
    df = spark.createDataFrame(rows, "b string, t string, band string")
    from lottoflow.functions import text_to_datetime

    got = df.select(age_band(completed_years(text_to_datetime("b"), text_to_datetime("t"))).alias("x"), "band")
    assert all(r.x == r.band for r in got.collect())


def test_in_calendar_is_membership_of_dim_times(spark):
    lottery = [lot(t, "websiteA", 1, "G", str(t)) for t in [1514807999, 1514808000, 1560000000, 99999999999999]]
    star = Star(make_feeds(spark, lottery=lottery))
    times = {r.timestamp for r in star.times.collect()}
    from lottoflow.functions import in_calendar

    kept = {r.timestamp for r in star.bookings.where(in_calendar("timestamp")).collect()}
    assert kept == times
    assert math.isfinite(len(times))


def test_inactive_and_rfm_as_of_time(spark):
    from lottoflow.plans.analytics import inactive_customers, rfm_scores

    registrations = [reg("2019-01-01 00:00:00", "websiteA", f"a{i}.b@mail.com", i) for i in range(1, 4)]
    logins = [("2020-01-15 00:00:00", "websiteA", "1"), ("2019-06-01 00:00:00", "websiteA", "2"),
              ("2020-02-05 00:00:00", "websiteA", "2")]
    lottery = [lot(1577836800, "websiteA", 1, "G", "1", cents=100), lot(1577836800, "websiteA", 2, "G", "2",
                                                                        cents=900),
               lot(1546300800, "websiteA", 3, "G", "3", cents=500), lot(1581000000, "websiteA", 3, "G", "4")]
    star = Star(make_feeds(spark, logins=logins, registrations=registrations, lottery=lottery))
    inactive = {r.customernumber: r.last_login for r in inactive_customers(star).collect()}
    assert inactive == {2: 1559347200, 3: None}
    rfm = {r.customernumber: (r.recency_days, r.frequency, str(r.monetary), r.r_score, r.f_score, r.m_score)
           for r in rfm_scores(star).collect()}
    assert rfm[1] == (31, 1, "1.00", 2, 1, 1)
    assert rfm[2] == (31, 1, "9.00", 2, 1, 4)
    assert rfm[3] == (396, 1, "5.00", 1, 1, 2)


def test_top_customers_ties_by_number(spark):
    from lottoflow.plans.analytics import top_customers_by_billing

    registrations = [reg("2019-01-01 00:00:00", "websiteA", f"a{i}.b@mail.com", i) for i in (5, 3, 9)]
    lottery = [lot(1560000000 + i, "websiteA", c, "G", str(i), cents=100) for i, c in enumerate([5, 3, 9, 9])]
    star = Star(make_feeds(spark, registrations=registrations, lottery=lottery))
    got = [(r.rank, r.customernumber) for r in top_customers_by_billing(star).collect()]
    assert got == [(1, 9), (2, 3), (3, 5)]


def test_default_as_of_time():
    from lottoflow.plans.analytics import DEFAULT_AS_OF

    assert DEFAULT_AS_OF == dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc)


def test_dense_ids_follow_name_order(spark):
    from lottoflow.operators.ids import dense_ids

    names = spark.createDataFrame([(n,) for n in ["b", "a", "website Z", "123", "Ä", "websiteb", "websiteB"]],
                                  "name string")
    found = sorted(tuple(r) for r in dense_ids(names, start=5).collect())
    assert [n for _, n in found] == sorted(r.name for r in names.collect())
    assert [i for i, _ in found] == list(range(5, 12))


def test_components_of_a_long_chain(spark):
    from lottoflow.operators.components import bipartite_components

    # Customer k shares one address with k - 1 and another with k + 1.
    edges = spark.range(1000).selectExpr("id * 7 % 1000 AS c", "id AS e").union(
        spark.range(999).selectExpr("(id + 1) * 7 % 1000 AS c", "id AS e")
    )
    found = bipartite_components(edges, "c", "e")
    assert found.count() == 1000
    assert found.where("label <> 0").count() == 0


def test_components_of_random_links_match_brute_force(spark):
    import random

    from lottoflow.operators.components import connected_components

    draw = random.Random(4)
    links = [(draw.randrange(150), draw.randrange(150)) for _ in range(90)]
    label = list(range(150))
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    edges = spark.createDataFrame([*links, (1, None), (200, 200)], "a long, b long")
    found = {r.node: r.label for r in connected_components(edges, "a", "b").collect()}
    assert found == {200: 200} | {x: label[x] for link in links for x in link}
    assert connected_components(edges.limit(0), "a", "b").count() == 0
