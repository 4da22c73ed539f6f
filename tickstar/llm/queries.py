"""One function of (spark, data_dir) for each text operator, applied to its whole table.

Each returns compact columns (ids, counts, digests, spans) made from the
operator's own output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstar.llm import backoff_model, credentials, exact_copies, line_dedup, near_copies, packing, page_text, personal_data, quality, subwords
from tickstar.llm.texts import lower_ascii
from tickstar.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_line_model(docs, read_table(spark, data_dir, "labels"))
    return quality.judge_quality(docs.select("doc_id", "text"), model).select("doc_id", "quality_verdict.*")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document; counts and digest cover what stands there undisguised."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("personal_data", lambda s: ~s["disguised"])
    counts = [count_kind(plain, kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(spans_text(plain), 256).alias("base_sha256"),
        spans_text(F.col("personal_data")).alias("spans"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after dropping the lines that ten documents or more hold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(docs, min_documents=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document; counts and digest cover the strong kinds."""
    found = credentials.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    strong = F.filter("secrets", lambda s: s["kind"].isin(*credentials.STRONG))
    return found.select(
        "doc_id", *[count_kind(strong, kind).alias(f"n_{kind}") for kind in credentials.STRONG],
        F.sha2(spans_text(strong), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = page_text.extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document, by shingles of four words and a similarity of 0.85."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"), size=4, percent=85)


def subword_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document with merge dropout, and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = subwords.decode_documents(subwords.encode_documents(docs, model, dropout=0.1, seed=7), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_ids"), F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == F.col("text")).alias("lossless"), "ids",
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document by a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return backoff_model.score_documents(read_table(spark, data_dir, "documents"), held_out)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal ones, and the digest of every text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    return exact_copies.mark_copies(docs.withColumn("text_sha256", digest)).select("doc_id", "copies.*", "text_sha256")
