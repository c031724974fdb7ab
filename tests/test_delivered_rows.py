"""What becomes of delivered rows: versions, outcomes, rejections, repairs and damaged lines."""

import datetime as dt

import pytest

from lottoflow import jobs
from lottoflow.plans import history_sql, quality_sql, recommend, reports_sql
from lottoflow.sources import csv
from lottoflow.sources.feeds import FEEDS
from tests.oracle import assert_same_rows, data_dir, duck, duck_rows, spark_rows


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.customer_history, history_sql.CUSTOMER_HISTORY),
        (jobs.reconcile_purchases, reports_sql.RECONCILE_PURCHASES),
        (jobs.rejections_by_site, quality_sql.REJECTIONS_BY_SITE),
    ],
)
def test_job_matches_sql(spark, sf, job, sql):
    assert_same_rows(spark_rows(job(spark, data_dir(sf))), duck_rows(duck(data_dir(sf)), sql))


def test_repairs_change_notation_only(spark, tmp_path):
    """Made-up rows: each is rejected as delivered."""
    rows = {
        "logins": [
            (" 2019/05/04T10:11:12.5Z ", "s", " 7 "), ("2019-02-30 10:00:00", "s", "7"), ("2019-05-04 10:11:12", None, " 7"),
            ("2019-05-04 10:11:12", "s", "7"),
        ],
        "instant": [("2019-05-04 10:11:12", "s", 1, "eur", "G", " 2,50", "0,005", "x", "T1", "1")],
        "registrations": [("2019-05-04 10:11:12", "s", " Ab.C@X.org", "1990", "f", "g", *[None] * 7, 1)],
        "lottery": [],
    }
    for feed, (table, schema) in FEEDS.items():
        spark.createDataFrame(rows[feed], schema).write.parquet(str(tmp_path / f"{table}.parquet"))
    found = {r.record: (r.repaired, r.accepted, r.reasons) for r in jobs.repair_quarantine(spark, str(tmp_path)).collect()}
    assert found == {
        " 2019/05/04T10:11:12.5Z ;s; 7 ": ("2019-05-04 10:11:12.5;s;7", True, []),
        "2019-02-30 10:00:00;s;7": ("2019-02-30 10:00:00;s;7", False, ["time"]),
        "2019-05-04 10:11:12;; 7": ("2019-05-04 10:11:12;;7", False, ["site"]),
        "2019-05-04 10:11:12;s;1;eur;G; 2,50;0,005;x;T1;1": ("2019-05-04 10:11:12;s;1;eur;G;2.50;0,005;x;T1;1", False, ["amount"]),
        "2019-05-04 10:11:12;s; Ab.C@X.org;1990;f;g;;;;;;;;1": ("2019-05-04 10:11:12;s;ab.c@x.org;1990;f;g;;;;;;;;1", True, []),
    }


def test_damaged_lines_keep_all_their_fields(spark, tmp_path):
    """Made-up lines; quotes hold separators, line breaks and doubled quotes."""
    folder = tmp_path / "customer_logins"
    folder.mkdir()
    lines = ["timestamp;site;customernumber", "t;s;1", "t;s", 't;"a;""b""\nc";2;"x;y"', ";;", "", ';"q;r"', 't;"a;b";3', "t;a\"b;c;"]
    (folder / "a.csv").write_text("\n".join(lines) + "\n")
    found = csv.read_csv_records(spark, str(folder), "logins", multiline=True).collect()
    assert sorted((r.record, r.fields, r.accepted) for r in found if r.fields > 1) == sorted([
        ("t;s;1", 3, True), ("t;s", 2, False), ('t;a;"b"\nc;2;x;y', 4, False), (";;", 3, True), (";q;r", 2, False),
        ("t;a;b;3", 3, True), ('t;a"b;c;', 4, False),
    ])


def test_recommendations_are_new_and_full(spark):
    day = int(dt.datetime(2019, 6, 1, tzinfo=dt.timezone.utc).timestamp())
    owned = {1: "aab", 2: "ab", 3: "ac", 4: "abcd", 5: "dd"}
    rows = [(c, "abcde".index(p), day) for c, found in owned.items() for p in found] + [(1, 4, day + 300 * 86400)]
    bookings = spark.createDataFrame(rows, "customernumber long, product_id long, timestamp long")
    products = spark.createDataFrame(list(enumerate("abcde")), "id long, name string")
    found = recommend.recommend_products(bookings, products, n=2, prior=0.5).collect()
    got = {c: [r.product for r in sorted(found, key=lambda r: r.rank) if r.customernumber == c] for c in owned}
    assert {c: len(v) for c, v in got.items()} == {1: 2, 2: 2, 3: 2, 4: 0, 5: 2}
    assert got[1] == got[2] == ["c", "d"] and got[3][0] == "b"
    assert all(not set(v) & set(owned[c]) for c, v in got.items())
