"""Corpus jobs over stored tables: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the tables ``documents`` and ``embeddings`` as Parquet. Vocabulary files
are read from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.llm import (
    bpe,
    fill_in_middle,
    filter_audit,
    language,
    line_dedup,
    near_duplicates,
    neighbours,
    packing,
    quality_rules,
    secret_scan,
    surrogates,
    token_store,
)
from lottoflow.session import fresh_dir

END_ID = 2


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, base_dir, "documents"), words=2, similarity=0.8)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out from training."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.train(docs.where(~held_out))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and report each one as read back."""
    docs = _table(spark, base_dir, "documents")
    folder = fresh_dir(spark, "token_files")
    shards = token_store.write_tokens(docs, folder, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_store.read_tokens(shards).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def private_data_replaced(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data.

    Surrogates follow from the secret in the environment variable ``SURROGATE_KEY``. Without
    one, every run draws its own secret, so surrogates differ from run to run.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return surrogates.replace_private_data(_table(spark, base_dir, "documents"), key=key)


def secrets_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of every document: counts per pattern and all places."""
    docs = _table(spark, base_dir, "documents")
    found = secret_scan.scan(docs, secret_scan.train(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    patterns = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(patterns), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces, placed in sequences of at most 1024 tokens."""
    docs = _table(spark, base_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)
    small = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(small)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality figures of every document, and whether it and its source pass."""
    return quality_rules.apply_rules(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def coded_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids_text", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def middles_filled_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fill-in-the-middle example of every document, and the text restored from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, base_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove per language, at every step of all their orders."""
    found = filter_audit.combinations(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
    return filter_audit.audit_orders(found)


def shared_lines_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the long lines that five or more of them share."""
    found = line_dedup.drop_shared_lines(_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
