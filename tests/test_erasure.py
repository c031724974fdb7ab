"""Erased customers leave no personal data behind, in files neither."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lottoflow.plans import erasure, quality
from lottoflow.plans import warehouse as wh
from lottoflow.plans.star import TABLES
from lottoflow.sources.feeds import read_feeds
from tests.oracle import assert_same_rows, data_dir, spark_rows


def test_erased_data_is_gone_and_stays_out(spark):
    feeds, target = read_feeds(spark, data_dir("odd")), tempfile.mkdtemp(prefix="wh-")
    found = quality.quarantine_feeds(feeds)
    wh.full_load(spark, feeds, target)
    erasure.store_records(spark, target, found)
    before = {t: spark_rows(wh.read_table(spark, target, t)) for t in TABLES}
    records = erasure.stored_records(spark, target).count()
    assert records == found.count()

    chosen = feeds.registrations.where("customernumber % 20 = 0")
    numbers = {r[0] for r in chosen.select("customernumber").collect()}
    emails = {r[1] for r in before["customers"] if r[0] in numbers} - {r[1] for r in before["customers"] if r[0] not in numbers}
    assert numbers and emails

    def check():
        for table in TABLES[1:]:
            assert_same_rows(spark_rows(wh.read_table(spark, target, table)), before[table])
        after = {r.id: r for r in erasure.customers_after_erasure(spark, target).collect()}
        assert len(after) == len(before["customers"])
        for row in before["customers"]:
            new = after[row[0]]
            assert new.erased == (row[0] in numbers)
            if new.erased:
                assert new.records == 0 and all(new[c] is None for c in wh.PERSONAL)
                assert (new.federalstate, new.sovereignstate) == (row[7], row[9])
            else:
                assert new[: len(row)] == row and new.records > 0
        assert erasure.stored_records(spark, target).count() == records - chosen.count()
        for folder, column in (("customers", "email"), ("_records", "record")):
            for file in glob.glob(f"{target}/{folder}/**/*.parquet", recursive=True):
                for value in pq.ParquetFile(file).read([column])[column].to_pylist():
                    assert not value or not emails & {value, *value.split(";")}, os.path.relpath(file, target)

    assert erasure.erase_customers(spark, target, chosen.select("customernumber")) == []
    check()
    assert erasure.erase_customers(spark, target, spark.range(-5, -1)) == []
    wh.full_load(spark, feeds, target)
    erasure.store_records(spark, target, found)
    check()
    assert len(wh.remove_old_loads(spark, target, keep=1)) == 1
    assert wh.erased_customers(spark, target).where(F.col("id") > 0).count() == len(numbers)
