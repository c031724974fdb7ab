"""Quality rules for documents and for the hosts they come from.

A document fails on its own if it has too few words or repeats too much of itself. A host
is judged by the share of its documents that fail: shares of small hosts are drawn towards
the usual one by a beta prior fitted to all hosts, so a few bad pages don't condemn a host.
The verdict then holds for all documents of the host.

Everything is an expression of Spark's own functions on one row, but for one aggregation
per host and the join of the verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lottoflow.session import saved

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_FAILING = 0.5
_BLANKS = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of five that occur twice or more in ``words``.

    Windows are compared by 64-bit hashes. Sorting (hash, place) pairs puts equal windows
    side by side; the places of repeated ones then cover their words, overlaps once.
    """
    places = F.sequence(F.lit(0), F.size(words) - WINDOW)
    window = lambda at: F.xxhash64(*[F.get(words, at + k) for k in range(WINDOW)])
    hashes = F.transform(places, window)
    pairs = F.array_sort(F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
    same = lambda rows, k, other: F.get(rows, k)["hash"] == F.get(rows, other)["hash"]

    def covered(rows: Column) -> Column:
        twice = F.filter(
            rows, lambda row, k: F.coalesce(same(rows, k, k - 1), F.lit(False)) | F.coalesce(same(rows, k, k + 1), F.lit(False))
        )
        starts = F.array_sort(F.transform(twice, lambda row: row["at"]))
        state = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        add = lambda done, at: F.struct(
            (done["n"] + F.least(F.lit(WINDOW), at - done["last"])).alias("n"), at.alias("last")
        )
        return F.aggregate(starts, state, add, lambda done: done["n"])

    repeats = (F.size(words) > WINDOW) & (F.size(F.array_distinct(hashes)) <= F.size(words) - WINDOW)
    once = F.transform(F.array(pairs), covered)  # binds the sorted pairs, so they are built once
    return F.when(repeats, F.get(once, F.lit(0))).otherwise(0).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The figures of every document and whether it fails on its own.

    Returns ``doc_id``, ``host``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``. A NULL text has no words, so
    it fails.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), text.alias("text"))
    spaced = F.translate("text", _BLANKS, " " * len(_BLANKS))
    rows = rows.withColumn("words", F.array_remove(F.split(spaced, " "), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, _BLANKS, "")) > 0)
    n_words = F.size("words").cast("long")
    figures = rows.select(
        "doc_id",
        "host",
        n_words.alias("n_words"),
        F.length(F.translate("text", _BLANKS, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return figures.withColumn("base_failed", failed)


def judge_hosts(measured: DataFrame, most_failing: float = MOST_FAILING) -> DataFrame:
    """One verdict per host: ``host``, ``documents``, ``failing`` (shrunk share), ``host_kept``.

    The beta prior has the mean and the spread of the hosts' own shares, by the method of
    moments. Documents with a NULL host are judged on their own only.
    """
    hosts = measured.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")
    )
    share = F.col("failures") / F.col("documents")
    moments = hosts.agg(
        F.avg(share).alias("mean"), F.var_samp(share).alias("spread"), F.avg(1 / F.col("documents")).alias("noise")
    )
    # The spread of shares is the prior's own plus that of counting few documents.
    even = F.col("mean") * (1 - F.col("mean"))
    own = F.greatest(F.coalesce("spread", F.lit(0.0)) - even * F.col("noise"), even / 1000)
    weight = F.when(even > 0, F.greatest(even / own - 1, F.lit(1.0))).otherwise(1.0)
    prior = moments.select(F.coalesce("mean", F.lit(0.0)).alias("mean"), F.coalesce(weight, F.lit(1.0)).alias("weight"))
    mean, strength = prior.first() or (0.0, 1.0)
    failing = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.select("host", "documents", failing.alias("failing"), (failing <= most_failing).alias("host_kept"))


def apply_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    most_failing: float = MOST_FAILING,
) -> DataFrame:
    """The figures of every document, ``base_failed`` and ``kept``.

    A document is kept if it passes on its own and its host's share of failing documents
    is at most ``most_failing``. Repeated rows are judged alike and all returned.
    """
    measured = saved(measure(docs, id_col, text_col, host_col), "quality_figures")
    hosts = judge_hosts(measured, most_failing).select("host", "host_kept")
    with_host = measured.where("host IS NOT NULL").join(hosts, "host")
    without = measured.where("host IS NULL").withColumn("host_kept", F.lit(True)).select(with_host.columns)
    return with_host.union(without).withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source", most_failing: float = MOST_FAILING) -> DataFrame:
    """The documents, with all columns, that pass on their own and come from a host that does."""
    names = docs.columns
    host = "__host"
    row = F.struct(*[F.col(f"`{n}`") for n in names]).alias("row")
    held = docs.select(row, F.col(host_col).alias(host), F.col(text_col).alias("text"))
    judged = measure(held.withColumn("doc_id", F.col("row")), "doc_id", "text", host)
    judged = saved(judged.select(F.col("doc_id").alias("row"), F.col("host"), F.col("base_failed")), "quality_rows")
    bad = judge_hosts(judged, most_failing).where("NOT host_kept").select("host")
    return judged.where("NOT base_failed").join(bad, "host", "left_anti").select("row.*")
