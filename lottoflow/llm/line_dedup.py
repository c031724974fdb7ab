"""Removal of lines that many documents share, such as notices, menus and licences.

Lines are compared by a key: the line without blanks at its ends, in lower-case ASCII. A
long enough key that occurs in several documents stays only in the newest one, the one with
the largest id.

The index of keys grows by batches of documents. Each batch is reduced to one row per key
(in how many documents, and the largest id) and written as a run sorted by the key's hash.
Before that, it is merge-joined with the runs written so far: what they have settled, a
shared key whose newest document is known already, is not written again. Once a level holds
``FAN`` runs, they are merged into one run of the next level, so a key is rewritten only as
often as there are levels.

All of it is Spark's own functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.functions import ascii_lower
from lottoflow.session import fresh_dir, saved

LEAST_CHARS, LEAST_DOCUMENTS = 40, 5
BATCHES, FAN = 4, 4
_BLANKS = " \t\n\x0b\x0c\r"
_KEY = ["hash", "check"]
_RUN = "hash long, check long, documents long, newest long"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_key(line: Column) -> Column:
    """``line`` without blanks at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(_BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(ascii_lower(bare))


class LineRuns:
    """Levels of sorted runs that hold, per key, its number of documents and the newest one."""

    def __init__(self, spark: SparkSession, least: int = LEAST_DOCUMENTS, fan: int = FAN) -> None:
        self._spark, self._least, self._fan = spark, least, fan
        self._folder = fresh_dir(spark, "line_runs")
        self._levels: list[list[str]] = [[]]
        self._written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self._folder}/{self._written}"
        self._written += 1
        rows.sortWithinPartitions(*_KEY).write.parquet(path)
        if level == len(self._levels):
            self._levels.append([])
        self._levels[level].append(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(_RUN).parquet(*paths)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = self._read(paths)
        return runs.groupBy(*_KEY).agg(F.sum("documents").alias("documents"), F.max("newest").alias("newest"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch with the columns ``hash``, ``check`` and ``doc_id``; no document may be in two batches."""
        once = lines.select(*_KEY, "doc_id").distinct()
        own = once.groupBy(*_KEY).agg(F.count("*").alias("documents"), F.max("doc_id").alias("newest"))
        paths = sum(self._levels, [])
        if paths:
            settled = self._read(paths).where(F.col("documents") >= self._least).hint("merge")
            same = [own[k] == settled[k] for k in _KEY]
            own = own.join(settled, [*same, settled["newest"] > own["newest"]], "left_anti")
        self._write(own, 0)
        level = 0
        while len(self._levels[level]) == self._fan:
            full, self._levels[level] = self._levels[level], []
            level += 1
            self._write(self._merged(full), level)

    def shared(self) -> DataFrame:
        """The keys found in enough documents, with their newest document."""
        paths = sum(self._levels, [])
        whole = self._merged(paths) if len(paths) > 1 else self._read(paths)
        return whole.where(F.col("documents") >= self._least).select(*_KEY, "newest")


def _without(lines: Column, places: Column) -> Column:
    """``lines`` without those at ``places`` (sorted, from 0), put together from the stretches between them."""
    ends = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))

    def stretches(bound: Column) -> Column:
        rows, at = bound["lines"], bound["ends"]
        return F.flatten(F.transform(
            F.sequence(F.lit(1), F.size(at) - 1),
            lambda k: F.slice(rows, F.get(at, k - 1) + 2, F.get(at, k) - F.get(at, k - 1) - 1),
        ))

    # A lambda's own variable is worked out once, not again for each stretch.
    return F.get(F.transform(F.array(F.struct(lines.alias("lines"), ends.alias("ends"))), stretches), 0)


def drop_shared_lines(
    docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS, batches: int = BATCHES,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every document without the lines that it shares with ``least_documents`` or more.

    A shared line stays in the document with the largest id that has it, as often as it
    stands there. Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``, the remaining
    lines. A NULL text counts as one empty line. Rows with equal ids are one document, and
    so are all rows without an id, which comes before all others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    key = line_key(F.col("line"))
    long_lines = (
        rows.select("doc_id", "text_hash", F.posexplode(_lines(F.col("text"))).alias("place", "line"))
        .where(F.length("line") >= least_chars)
        .select("doc_id", "text_hash", "place", key.alias("key"))
        .where(F.length("key") >= least_chars)
    )
    hashed = long_lines.select(
        "doc_id", "text_hash", "place", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"),
        F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch"),
    )
    folder = fresh_dir(docs.sparkSession, "line_keys")
    hashed.write.partitionBy("batch").parquet(folder)
    kind = "doc_id long, text_hash long, place int, hash long, check long, batch int"
    hashed = docs.sparkSession.read.schema(kind).parquet(folder)
    runs = LineRuns(docs.sparkSession, least_documents)
    for batch in range(batches):
        runs.add(hashed.where(F.col("batch") == batch))
    shared = saved(runs.shared(), "shared_lines")
    dropped = hashed.join(shared, _KEY).where(~F.col("doc_id").eqNullSafe(F.col("newest")))
    dropped = dropped.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("place")).alias("places"))
    dropped = dropped.withColumnsRenamed({"doc_id": "id", "text_hash": "of"})
    found = rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("of")), "left")
    lines = _lines(F.col("text"))
    return found.select(
        "doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(_without(lines, F.col("places")), "\n")).alias("kept"),
    )
