"""Reading feeds delivered as ';'-separated text files with a header line.

Every column is read as text against the feed's declared column list; each file's
header must name the declared columns in order (Spark checks it per file and fails
on a mismatch). A line with fewer or more fields than the header does not fail the
read: it is kept and flagged ``_ragged`` so it can be quarantined. Quoted values may
hold ';'; unquoted values keep any inner double quotes, so JSON text stays intact.
Files are read in parallel and, without ``multiline``, split into blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lottoflow.session import fresh_dir
from lottoflow.sources.feeds import FEEDS, Feeds, conform_to_schema

CORRUPT = "_corrupt_record"


def text_schema(feed: str) -> StructType:
    """The declared columns of ``feed``, all as text."""
    return StructType([StructField(f.name, StringType()) for f in FEEDS[feed][1].fields])


def _read(spark: SparkSession, path: str, feed: str, multiline: bool) -> DataFrame:
    """The declared columns as text; ``_corrupt_record`` holds the whole record where the field count is wrong."""
    schema = StructType(text_schema(feed).fields + [StructField(CORRUPT, StringType())])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("columnPruning", False)  # else fields are only counted if all columns are read
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_feed(spark: SparkSession, path: str, feed: str, multiline: bool = False) -> DataFrame:
    """Read one feed's text files; adds ``_ragged`` for lines whose field count is wrong.

    Set ``multiline`` when quoted values may contain line breaks (files are then read
    whole, one task per file).
    """
    return _read(spark, path, feed, multiline).withColumn("_ragged", F.col(CORRUPT).isNotNull()).drop(CORRUPT)


def record_fields(record: Column) -> Column:
    """The fields of one delivered record, however many there are, with quoting undone."""
    text = F.concat(F.lit(";"), F.regexp_replace(record, r"\r?\n\z", ""))
    quoted = r'"[^"]*+(?:""[^"]*+)*+"'
    found = F.regexp_extract_all(text, F.lit(f";((?:{quoted})?[^;]*+)"), F.lit(1))
    bare = lambda f: F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda f: F.when(f.rlike(rf"^{quoted}\z"), bare(f)).otherwise(f))


def read_csv_records(spark: SparkSession, path: str, feed: str, multiline: bool = False) -> DataFrame:
    """Every delivered record of a feed, whole and damaged ones alike.

    Adds to the declared columns ``record`` (the fields found, joined by ';'), ``fields``
    (their number) and ``accepted`` (whether that is the header's). Declared columns of a
    damaged record hold what stands in their places.
    """
    names = text_schema(feed).names
    whole = F.concat_ws(";", *[F.coalesce(F.col(c), F.lit("")) for c in names])
    rows = _read(spark, path, feed, multiline).withColumn("_found", F.when(F.col(CORRUPT).isNotNull(), record_fields(F.col(CORRUPT))))
    return rows.select(
        *names,
        F.when(F.col("_found").isNull(), whole).otherwise(F.array_join("_found", ";")).alias("record"),
        F.coalesce(F.when(F.col("_found").isNotNull(), F.size("_found")), F.lit(len(names))).cast("long").alias("fields"),
        F.col("_found").isNull().alias("accepted"),
    )


def feed_folder(base_dir: str, feed: str) -> str:
    """The folder that a feed's text files are delivered in."""
    return f"{base_dir.rstrip('/')}/{FEEDS[feed][0]}"


def quarantine_ragged(spark: SparkSession, base_dir: str, quarantine: str, multiline: bool = False) -> DataFrame:
    """Write the damaged records of all four feeds to ``quarantine``, a new folder; returns every record.

    The quarantine has ``record``, ``fields`` and ``reasons`` (always 'ragged') by feed.
    """
    out = None
    for feed in FEEDS:
        records = read_csv_records(spark, feed_folder(base_dir, feed), feed, multiline)
        listed = records.select(F.lit(feed).alias("feed"), "record", "fields", "accepted")
        out = listed if out is None else out.unionByName(listed)
    damaged = out.where("NOT accepted").select("feed", "record", "fields", F.array(F.lit("ragged")).alias("reasons"))
    damaged.write.partitionBy("feed").parquet(quarantine)
    return out


def read_csv_feeds(spark: SparkSession, base_dir: str, multiline: bool = False, quarantine: str | None = None) -> Feeds:
    """The four feeds delivered as text files in folders named after their tables.

    Values get their declared types (text that does not fit becomes NULL). Damaged records
    are not part of the feeds: they go to ``quarantine``, by default a new folder
    ``ragged_lines`` in the shared one.
    """
    quarantine_ragged(spark, base_dir, quarantine or fresh_dir(spark, "ragged_lines"), multiline)

    def one(feed: str) -> DataFrame:
        table, schema = FEEDS[feed]
        raw = read_csv_feed(spark, feed_folder(base_dir, feed), feed, multiline)
        return conform_to_schema(raw.where(~F.col("_ragged")).drop("_ragged"), schema, table)

    return Feeds(**{feed: one(feed) for feed in FEEDS})


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text (integers in plain decimal)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def ingest_report(feed: str, read: DataFrame, source: DataFrame) -> DataFrame:
    """One row: rows read, ragged lines, and whether the read rows equal the source rows as text.

    A single shuffle: read rows (+1) and source rows cast to text (-1) are grouped by
    every column (NULLs compare equal in grouping); the files match the source when
    every group balances to zero. Grouping by the data columns also keeps the
    corrupt-record column from being the only one the scan reads, which Spark refuses.
    """
    cols = [c for c in read.columns if c != "_ragged"]
    tagged = read.select(*cols, F.lit(1).alias("__side"), F.col("_ragged").cast("int").alias("__ragged")).unionByName(
        as_text(source.select(*cols)).select(*cols, F.lit(-1).alias("__side"), F.lit(0).alias("__ragged"))
    )
    groups = tagged.groupBy(*cols).agg(
        F.sum("__side").alias("balance"),
        F.sum(F.when(F.col("__side") == 1, 1).otherwise(0)).alias("n_read"),
        F.sum("__ragged").alias("n_ragged"),
    )
    return groups.agg(
        F.lit(feed).alias("feed"),
        F.coalesce(F.sum("n_read"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("n_ragged"), F.lit(0)).cast("long").alias("ragged"),
        (F.count_if(F.col("balance") != 0) == 0).alias("matches"),
    )
