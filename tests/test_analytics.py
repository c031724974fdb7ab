"""Analytics compared with direct DuckDB formulations, and bounds for the estimates."""

import math

import pytest
from pyspark.sql import functions as F

from lottoflow.plans import analytics
from lottoflow.plans import analytics_sql as asql
from lottoflow.plans.star import Star
from tests.oracle import assert_same_rows, data_dir, duck, duck_rows, spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def built(request, spark):
    base = data_dir(request.param)
    return Star.from_dir(spark, base), duck(base)


EXACT = [
    (analytics.active_customers_by_month, asql.ACTIVE_CUSTOMERS_BY_MONTH, False),
    (analytics.login_retention_cohorts, asql.LOGIN_RETENTION_COHORTS, False),
    (analytics.hourly_login_profile, asql.HOURLY_LOGIN_PROFILE, False),
    (analytics.login_sessions, asql.LOGIN_SESSIONS, False),
    (analytics.daily_kpis, asql.DAILY_KPIS, False),
    (analytics.multi_feed_customer_activity, asql.MULTI_FEED_CUSTOMER_ACTIVITY, False),
    (analytics.login_purchase_conversion, asql.LOGIN_PURCHASE_CONVERSION, False),
    (analytics.missing_logins, asql.MISSING_LOGINS, False),
    (analytics.billing_trend_by_site, asql.BILLING_TREND_BY_SITE, False),
    (analytics.site_login_anomalies, asql.SITE_LOGIN_ANOMALIES, False),
    (analytics.login_trend_by_site, asql.LOGIN_TREND_BY_SITE, False),
    (analytics.site_share_of_billing, asql.SITE_SHARE_OF_BILLING, False),
    (analytics.product_rank_by_month, asql.PRODUCT_RANK_BY_MONTH, False),
    (analytics.rolling_30day_billing, asql.ROLLING_30DAY_BILLING, False),
    (analytics.cumulative_billing_by_year, asql.CUMULATIVE_BILLING_BY_YEAR, True),
    (analytics.yoy_billing_by_month, asql.YOY_BILLING_BY_MONTH, False),
    (analytics.fee_ratio_by_product, asql.FEE_RATIO_BY_PRODUCT, False),
    (analytics.payout_ratio_by_game, asql.PAYOUT_RATIO_BY_GAME, False),
    (lambda star: analytics.tickets_per_order(star.raw.lottery), asql.TICKETS_PER_ORDER, False),
    (analytics.customer_lifetime_value, asql.CUSTOMER_LIFETIME_VALUE, False),
    (analytics.top_customers_by_billing, asql.TOP_CUSTOMERS_BY_BILLING, True),
    (analytics.customers_without_bookings, asql.CUSTOMERS_WITHOUT_BOOKINGS, False),
    (analytics.orphan_bookings, asql.ORPHAN_BOOKINGS, False),
    (analytics.days_to_first_booking, asql.DAYS_TO_FIRST_BOOKING, False),
    (analytics.registration_conversion, asql.REGISTRATION_CONVERSION, False),
    (analytics.multi_site_customers, asql.MULTI_SITE_CUSTOMERS, False),
    (analytics.age_band_billing, asql.AGE_BAND_BILLING, False),
    (analytics.inactive_customers, asql.INACTIVE_CUSTOMERS, False),
    (analytics.rfm_scores, asql.RFM_SCORES, False),
]


@pytest.mark.parametrize("fn,sql,ordered", EXACT, ids=[str(i) for i in range(len(EXACT))])
def test_exact_analytics(built, fn, sql, ordered):
    star, con = built
    assert_same_rows(spark_rows(fn(star)), duck_rows(con, sql), ordered=ordered)


def test_approx_distinct_within_bound(built):
    star, con = built
    est = {(r.name, r.year, r.month): r.customers for r in analytics.approx_distinct_customers_by_site_month(star)
           .collect()}
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in con.execute(
            asql.star_sql("SELECT w.name, l.year, l.month, count(DISTINCT l.customernumber) FROM kept_logins l "
                          "JOIN websites w ON w.id = l.website_id GROUP BY 1, 2, 3")
        ).fetchall()
    }
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_amount_quantiles_within_rank_bound(built):
    star, con = built
    got = {r.name: r for r in analytics.amount_quantiles_by_product(star).collect()}
    rows = con.execute(
        asql.star_sql("SELECT p.name, b.amount FROM bookings_f b JOIN products p ON p.id = b.product_id "
                      "WHERE b.amount IS NOT NULL")
    ).fetchall()
    by_name = {}
    for name, amount in rows:
        by_name.setdefault(name, []).append(amount)
    assert set(got) == set(by_name)
    for name, amounts in by_name.items():
        n = len(amounts)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[name][col]
            assert v in amounts
            le = sum(1 for a in amounts if a <= v)
            lt = sum(1 for a in amounts if a < v)
            assert lt / n <= q + 0.01 and le / n >= q - 0.01


def test_top_login_customers_bounds(built):
    star, _ = built
    counts = {r[0]: r[1] for r in star.logins.groupBy("customernumber").count().collect()}
    n = sum(counts.values())
    got = {r.customernumber: r for r in analytics.approx_top_login_customers(star).collect()}
    for cust, c in counts.items():
        if c >= 0.01 * n:
            assert cust in got and abs(got[cust].logins - c) <= 0.001 * n
        if c < 0.009 * n:
            assert cust not in got


def test_sample_exact_size_and_repeatable(built):
    star, _ = built
    a = analytics.sample_bookings_by_product(star, seed=3)
    rows = a.collect()
    per = {}
    for r in rows:
        per[r.product_id] = per.get(r.product_id, 0) + 1
    sizes = {r[0]: r[1] for r in star.bookings.groupBy("product_id").count().collect()}
    assert per == {p: math.ceil(0.01 * n) for p, n in sizes.items()}
    assert len({r.id for r in rows}) == len(rows)
    again = analytics.sample_bookings_by_product(star, seed=3)
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in rows)
    full = {r.id for r in star.bookings.select("id").collect()}
    assert {r.id for r in rows} <= full


def test_linked_accounts_match_union_find(built):
    star, _ = built
    got = {r.customernumber: (r.group_id, r.group_size) for r in
           analytics.linked_customer_accounts(star.raw.registrations).collect()}
    edges = (
        star.raw.registrations.where("customernumber IS NOT NULL AND customeremail IS NOT NULL")
        .select("customernumber", F.lower(F.regexp_replace("customeremail", r"^\s+|\s+$", "")).alias("e"))
        .distinct()
        .collect()
    )
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, e in edges:
        a, b = find(("c", c)), find(("e", e))
        if a != b:
            parent[a] = b
    groups = {}
    for c, _ in edges:
        groups.setdefault(find(("c", c)), set()).add(c)
    expected = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                expected[m] = (min(members), len(members))
    assert got == expected


def test_segments_cover_buyers(built):
    star, _ = built
    seg = analytics.customer_segments(star)
    assert seg.select("customernumber").distinct().count() == seg.count()
    assert seg.select("segment").distinct().count() <= 4
    buyers = star.bookings.where(F.col("timestamp") < 1580515200).select("customernumber").distinct()
    assert seg.select("customernumber").subtract(buyers).count() == 0
    assert buyers.subtract(seg.select("customernumber")).count() == 0
    # Segments are numbered by average (log) spend and repeat for the same seed.
    spend = [r[1] for r in seg.groupBy("segment").agg(F.avg(F.log1p(F.greatest("monetary", F.lit(0))))).orderBy(
        "segment").collect()]
    assert spend == sorted(spend)
    again = analytics.customer_segments(star)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, seg.collect()))
