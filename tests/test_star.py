"""Dimensions, facts and reports compared with the DuckDB restatement of their rules."""

import pytest
from pyspark.sql import functions as F

from lottoflow.plans import reports
from lottoflow.plans import reports_sql as rsql
from lottoflow.plans import star_sql as ssql
from lottoflow.plans.conform import conform_instant, conform_lottery, conform_logins, conform_registrations
from lottoflow.plans.star import Star
from tests.oracle import assert_same_rows, data_dir, duck, duck_rows, spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def built(request, spark):
    base = data_dir(request.param)
    return Star.from_dir(spark, base), duck(base)


def test_conform(built):
    star, con = built
    cases = [
        (conform_logins(star.raw.logins), ssql.CONFORM_LOGINS),
        (conform_registrations(star.raw.registrations), ssql.CONFORM_REGISTRATIONS),
        (conform_instant(star.raw.instant), ssql.CONFORM_INSTANT),
    ]
    for df, sql in cases:
        assert_same_rows(spark_rows(df), duck_rows(con, sql))
    lottery = conform_lottery(star.raw.lottery).drop("datetime")
    assert_same_rows(spark_rows(lottery), duck_rows(con, ssql.star_sql("SELECT * FROM lottery_t")))


@pytest.mark.parametrize(
    "table,sql",
    [
        ("customers", ssql.DIM_CUSTOMERS),
        ("websites", ssql.DIM_WEBSITES),
        ("tickets", ssql.DIM_TICKETS),
        ("products", ssql.DIM_PRODUCTS),
        ("times", ssql.DIM_TIMES),
    ],
)
def test_dimensions(built, table, sql):
    star, con = built
    assert_same_rows(spark_rows(star.table(table)), duck_rows(con, sql))


@pytest.mark.parametrize(
    "table,sql",
    [
        ("registrations", ssql.FACT_REGISTRATIONS),
        ("logins", ssql.FACT_LOGINS),
        ("bookings", ssql.FACT_BOOKINGS),
    ],
)
def test_facts(built, table, sql):
    star, con = built
    fact = star.table(table)
    assert_same_rows(spark_rows(fact.drop("id")), duck_rows(con, sql))
    assert fact.select("id").distinct().count() == fact.count()


REPORTS = [
    (reports.report_billing_by_year, rsql.REPORT_BILLING_BY_YEAR, False),
    (reports.report_billing_by_month, rsql.REPORT_BILLING_BY_MONTH, True),
    (reports.report_billing_monthly_diff, rsql.REPORT_BILLING_MONTHLY_DIFF, True),
    (reports.report_items_by_type_month, rsql.REPORT_ITEMS_BY_TYPE_MONTH, False),
    (reports.report_items_by_type_year_month, rsql.REPORT_ITEMS_BY_TYPE_YEAR_MONTH, False),
    (reports.report_logins_by_site_month, rsql.REPORT_LOGINS_BY_SITE_MONTH, False),
    (reports.report_registrations_by_site_weekday, rsql.REPORT_REGISTRATIONS_BY_SITE_WEEKDAY, False),
    (reports.report_registrations_by_location, rsql.REPORT_REGISTRATIONS_BY_LOCATION, False),
    (reports.registrations_by_country_month, rsql.REGISTRATIONS_BY_COUNTRY_MONTH, False),
    (reports.pivot_items_by_type, rsql.PIVOT_ITEMS_BY_TYPE, True),
    (reports.pivot_logins_by_site, rsql.PIVOT_LOGINS_BY_SITE, True),
    (reports.pivot_registrations_by_weekday, rsql.PIVOT_REGISTRATIONS_BY_WEEKDAY, True),
    (reports.billing_by_product_type_month, rsql.BILLING_BY_PRODUCT_TYPE_MONTH, False),
    (reports.billing_by_currency_month, rsql.BILLING_BY_CURRENCY_MONTH, False),
]


@pytest.mark.parametrize("fn,sql,ordered", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_reports(built, fn, sql, ordered):
    star, con = built
    out = fn(star)
    rows = spark_rows(out)
    assert rows, "report is empty"
    assert_same_rows(rows, duck_rows(con, sql), ordered=ordered)


def test_billing_totals_only_count_registered(built):
    star, _ = built
    by_year = reports.report_billing_by_year(star).agg(F.sum("total_bill")).first()[0]
    all_months = reports.monthly_billing(star).agg(F.sum("total")).first()[0]
    assert by_year <= all_months
