"""Profile checks, duplicate keys, quarantine and the constraint audit against DuckDB."""

import pytest

from lottoflow import jobs
from lottoflow.plans import quality
from lottoflow.plans import quality_sql as qsql
from lottoflow.plans.star import TABLES, Star
from tests.oracle import assert_same_rows, data_dir, duck, duck_rows, spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def built(request, spark):
    base = data_dir(request.param)
    return Star.from_dir(spark, base), duck(base), base


CASES = [
    (quality.profile_feeds, qsql.PROFILE_FEEDS, False),
    (quality.dq_shape, qsql.DQ_SHAPE, False),
    (quality.dq_null_counts, qsql.DQ_NULL_COUNTS, False),
    (quality.dq_numeric_sites, qsql.DQ_NUMERIC_SITES, False),
    (quality.dq_nonnumeric_ids, qsql.DQ_NONNUMERIC_IDS, False),
    (quality.dq_invalid_emails, qsql.DQ_INVALID_EMAILS, False),
    (quality.dq_duplicate_count, qsql.DQ_DUPLICATE_COUNT, False),
    (quality.dq_negative_values, qsql.DQ_NEGATIVE_VALUES, False),
    (quality.duplicate_keys, qsql.DUPLICATE_KEYS, False),
    (quality.ticket_id_collisions, qsql.TICKET_ID_COLLISIONS, False),
    (lambda feeds: quality.preview_feed(feeds.logins), qsql.PREVIEW_FEED, True),
    (quality.quarantine_feeds, qsql.QUARANTINE_FEEDS, False),
    (quality.site_name_variants, qsql.SITE_NAME_VARIANTS, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[str(i) for i in range(len(CASES))])
def test_feed_checks(built, fn, sql, ordered):
    star, con, _ = built
    assert_same_rows(spark_rows(fn(star.raw)), duck_rows(con, sql), ordered=ordered)


def test_profile_sizes(built):
    star, _, _ = built
    prof = quality.profile_feeds(star.raw)
    assert prof.select("feed", "check", "column_name").distinct().count() == prof.count()
    assert quality.dq_null_counts(star.raw).count() == 25


def test_quarantine_keeps_every_row(built, spark):
    star, _, base = built
    out = jobs.quarantine_feeds(spark, base)
    for feed, df in star.raw.items():
        assert out.where(f"feed = '{feed}'").count() == df.count()
    assert out.where("accepted AND size(reasons) > 0").count() == 0
    assert out.where("NOT accepted AND size(reasons) = 0").count() == 0


def test_rows_are_classified_without_building_lists(built):
    """Nearly all rows fail no rule, so none may pay for filtering and sorting a list of reasons."""
    plan = quality.quarantine_feeds(built[0].raw)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan and "array_sort" not in plan


def test_audit_constraints(built):
    star, con, _ = built
    out = quality.audit_constraints({t: star.table(t) for t in TABLES})
    assert out.count() == 30
    assert_same_rows(spark_rows(out), duck_rows(con, qsql.AUDIT_CONSTRAINTS))
