"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps, with the columns of ``documents``; the last returns the places of their
tokens in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstar.llm import credentials, line_dedup, near_copies, packing, quality
from tickstar.llm.queries import tokenizer_file
from tickstar.llm.texts import stored
from tickstar.sources.tables import read_table


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with n_chars that of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = quality.fit_line_model(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return quality.judge_quality(docs, model).where("quality_verdict.kept").select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that ten documents or more hold."""
    return _measured(line_dedup.drop_repeated_lines(docs, min_documents=10), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near copies, and all without an id."""
    first = near_copies.near_copies(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    chosen = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.union(docs.where(F.col("doc_id").isNull())).select(*docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return _measured(credentials.mask_secrets(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near copies", keep_one_of_each_group),
    ("secret scans", mask_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over ``documents``, each one's result stored before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
