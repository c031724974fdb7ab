"""Preparation of a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. ``run`` writes every
stage's result as Parquet in the shared folder and reads it back for the next one. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.llm import language, near_duplicates, packing, quality_rules, secret_scan
from lottoflow.llm.queries import END_ID, tokenizer_file
from lottoflow.session import arrow_batches, saved, set_arrow_batch, temporary_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Rows are whole texts, and a task holds several copies of the rows that it passes to Python.
TEXTS_AT_ONCE = 1000


def stage(work: Stage) -> Stage:
    """A stage whose intermediate tables go when the next stage starts.

    The result may be computed after the stage returns, so the session keeps the small
    batches that the stage sets; ``run`` puts the former size back.
    """
    @wraps(work)
    def in_turn(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        set_arrow_batch(spark, TEXTS_AT_ONCE)
        with temporary_tables(spark):
            return work(spark, docs, sf_dir)

    return in_turn


@stage
def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that the corpus is labelled with."""
    return language.keep_recognised(docs, language.train(docs))


@stage
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and those of sources that mostly fail."""
    return quality_rules.keep_good(docs)


@stage
def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


@stage
def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in all texts."""
    masked = secret_scan.mask_secrets(docs, secret_scan.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


@stage
def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents in training sequences of at most 1024."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)
    # Ids of documents can be missing or repeated, so pieces are numbered.
    pieces = saved(pieces.withColumn("number", F.monotonically_increasing_id()), "numbered_pieces", "zstd")
    placed = packing.pack(pieces.select("number", "length"))
    return packing.assemble(placed.select("number", "sequence_id", "offset").join(pieces, "number"))


STAGES = [
    ("known languages", known_languages),
    ("good documents", good_documents),
    ("distinct documents", distinct_documents),
    ("masked secrets", masked_secrets),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with arrow_batches(spark, TEXTS_AT_ONCE):
        for name, work in STAGES:
            docs = saved(work(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
