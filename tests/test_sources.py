"""Feed readers: declared schemas, header checks, ragged lines and JSON text."""

import os
import tempfile

import pytest

from lottoflow.sources.csv import ingest_report, read_csv_feed
from lottoflow.sources.feeds import MissingColumnError, conform_to_schema, LOGINS_SCHEMA, LOTTERY_SCHEMA


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_ragged_lines_flagged_not_fatal(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up login lines: one short, one long, one with a quoted ';'.
    _write(folder, "a.csv", "timestamp;site;customernumber\n"
                            "2019-01-01 10:00:00.1234567;websiteA;1\n"
                            "2019-01-01 10:00:01.1234567;websiteB\n")
    _write(folder, "b.csv", "timestamp;site;customernumber\n"
                            "2019-01-01 10:00:02.1234567;websiteC;3;extra\n"
                            "2019-01-01 10:00:03.1234567;\"web;site\";4\n"
                            ";websiteD;\n")
    df = read_csv_feed(spark, folder, "logins")
    rows = {r.timestamp: r for r in df.collect()}
    assert len(rows) == 5
    assert rows["2019-01-01 10:00:01.1234567"]._ragged
    assert rows["2019-01-01 10:00:02.1234567"]._ragged
    assert not rows["2019-01-01 10:00:00.1234567"]._ragged
    assert rows["2019-01-01 10:00:03.1234567"].site == "web;site"
    empty = [r for r in df.collect() if r.timestamp is None][0]
    assert empty.customernumber is None and empty.site == "websiteD"


def test_json_text_stays_intact(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ";".join(f.name for f in LOTTERY_SCHEMA.fields)
    line = '1546300800;websiteA;7;eur;200;20;ALPHA;ABC1;;0000000001;1;{"discountInMinor":120,"type":"marketing"}'
    _write(folder, "a.csv", header + "\n" + line + "\n")
    r = read_csv_feed(spark, folder, "lottery").first()
    assert r.discount == '{"discountInMinor":120,"type":"marketing"}'
    assert r.paymentamountincents is None and not r._ragged


def test_header_must_name_declared_columns(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "a.csv", "site;timestamp;customernumber\nwebsiteA;2019-01-01 10:00:00;1\n")
    with pytest.raises(Exception):
        read_csv_feed(spark, folder, "logins").collect()


def test_missing_declared_column_fails(spark):
    df = spark.createDataFrame([("x", "y")], "timestamp string, site string")
    with pytest.raises(MissingColumnError):
        conform_to_schema(df, LOGINS_SCHEMA, "customer_logins")


def test_ingest_report_detects_a_changed_row(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "a.csv", "timestamp;site;customernumber\nt1;websiteA;1\nt1;websiteA;1\nt2;websiteB;\n")
    read = read_csv_feed(spark, folder, "logins")
    same = spark.createDataFrame([("t1", "websiteA", "1"), ("t1", "websiteA", "1"), ("t2", "websiteB", None)],
                                 LOGINS_SCHEMA)
    other = spark.createDataFrame([("t1", "websiteA", "1"), ("t2", "websiteB", None)], LOGINS_SCHEMA)
    assert ingest_report("logins", read, same).first().matches
    r = ingest_report("logins", read, other).first()
    assert not r.matches and r.rows == 3 and r.ragged == 0


def test_csv_delivery_gives_the_same_warehouse(spark):
    from lottoflow.plans.reports import report_billing_by_year, report_logins_by_site_month
    from lottoflow.plans.star import Star
    from lottoflow.sources.csv import as_text, read_csv_feeds
    from lottoflow.sources.feeds import FEEDS, read_feeds
    from tests.oracle import assert_same_rows, data_dir, spark_rows

    base = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="csv-delivery-")
    parquet = read_feeds(spark, base)
    for feed, df in parquet.items():
        (as_text(df).repartition(3).write.option("header", True).option("sep", ";").option("quote", '"')
         .option("escape", '"').option("escapeQuotes", False).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, FEEDS[feed][0])))
    from_csv = read_csv_feeds(spark, folder)
    for feed, df in parquet.items():
        assert_same_rows(spark_rows(getattr(from_csv, feed)), spark_rows(df))
    a, b = Star(from_csv), Star(parquet)
    for fn in (report_billing_by_year, report_logins_by_site_month):
        assert_same_rows(spark_rows(fn(a)), spark_rows(fn(b)))
