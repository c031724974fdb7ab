"""Streaming inputs: raw feeds arriving as Parquet files, plus a control stream.

A feed stream reads files from a folder (or one stored table file) in arrival order.
Rows without a valid event time, or with an event time at or after ``as_of``, are
rejected before the watermark is computed, so a junk future-dated row can never
advance event time.

The control stream carries "feed closed" markers. Appending a marker at ``as_of``
moves the watermark past every window that can still receive rows, so windowed
results in append mode are emitted exactly once, when they can no longer change,
also at the end of a bounded feed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from lottoflow.sources.feeds import FEEDS

CONTROL_SCHEMA = StructType([StructField("close_time", TimestampType())])
DEFAULT_AS_OF = dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc)
DEFAULT_LATENESS = "691201 seconds"  # 8 days; Spark drops what is exactly as late as its limit
DAY_LATENESS = "777601 seconds"
LATENESS_SECONDS = 9 * 86400


def exact_path_glob(path: str) -> str:
    """A glob matching exactly ``path``, file or folder (file streams need a glob for one file)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def raw_feed_stream(spark: SparkSession, path: str, feed: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The raw ``feed`` as a stream of the Parquet files under ``path``, all new ones or about so many bytes at a time."""
    schema = FEEDS[feed][1]
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(exact_path_glob(path))


# Where a row stands in the delivery: files in the order they arrived, then rows in stored order.
PLACE = {"_arrived": "_metadata.file_modification_time", "_file": "_metadata.file_path", "_row": "_metadata.row_index"}


def with_place(raw: DataFrame) -> DataFrame:
    """A stream of files with the columns of ``PLACE``."""
    return raw.select("*", *[F.col(source).alias(name) for name, source in PLACE.items()])


def _first_rows(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    held = [batch for batch in batches if batch.num_rows]
    if held:
        rows = pa.Table.from_batches(held).sort_by([(name, "ascending") for name in PLACE])
        repeated = rows.select(keys).to_pandas().duplicated()
        yield from rows.filter(pa.array(~repeated)).drop_columns(list(PLACE)).to_batches()


def first_delivered(placed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of the rows that arrive together, the first of each key by place; drops the columns of ``PLACE``.

    Streams can't be sorted, so each task orders the keys it was dealt. It holds these rows
    at once: limit the bytes that the stream takes at a time.
    """
    kind = placed.drop(*PLACE).schema
    return placed.repartition(*keys).mapInArrow(partial(_first_rows, keys=list(keys)), kind)


def control_stream(spark: SparkSession, control_dir: str) -> DataFrame:
    """Close markers appended to ``control_dir``."""
    return spark.readStream.schema(CONTROL_SCHEMA).parquet(control_dir)


def close_feed(spark: SparkSession, control_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
               lateness_seconds: int = LATENESS_SECONDS, margin_seconds: int = 3 * 86400) -> None:
    """Declare the feed complete up to ``as_of`` by appending a close marker.

    The marker's time lies past ``as_of`` by the lateness plus ``margin_seconds`` (the
    longest window used), so every window before ``as_of`` closes. Appending it twice
    is harmless.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    close = int(as_of.timestamp()) + lateness_seconds + margin_seconds
    marker = spark.range(1).select(F.timestamp_seconds(F.lit(close)).alias("close_time"))
    marker.write.mode("append").parquet(control_dir)


def ensure_control_dir(spark: SparkSession, control_dir: str) -> None:
    """Create ``control_dir`` with an empty Parquet file so the control stream can start."""
    spark.createDataFrame([], CONTROL_SCHEMA).write.mode("append").parquet(control_dir)


def with_control(events: DataFrame, control: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Stack data rows and control markers; ``is_control`` tells them apart."""
    data = events.withColumn("is_control", F.lit(False))
    marks = control.select(F.col("close_time").alias(time_col), F.lit(True).alias("is_control"))
    for f in events.schema.fields:
        if f.name != time_col:
            marks = marks.withColumn(f.name, F.lit(None).cast(f.dataType))
    return data.unionByName(marks.select(*data.columns))
