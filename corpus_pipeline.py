"""The path from raw documents to packed training sequences.

Each stage reads what the one before it kept, as a table, and its result is
written before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import exact_dedup, jaccard_join, packing, quality_rules, toxicity
from ledgerlake.llm.jobs import fit_toxicity, tokenizer_file
from ledgerlake.llm.text import join_few, read_documents, read_labels, stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that every quality rule lets pass."""
    return quality_rules.quality_cascade(docs).where("kept").select(*docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    return toxicity.score(docs, fit_toxicity(docs, read_labels(spark, sf_dir))).where("score < 0.5").select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    found = exact_dedup.exact_duplicates(docs.withColumn("_body", F.col("text"))).where("kept")
    return found.withColumnRenamed("_body", "text").select(*docs.columns)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    found = jaccard_join.similarity_components(docs.select("doc_id", "text"))
    copies = stored(found.where("component_id <> doc_id").select("doc_id").distinct(), "near-copies")
    return join_few(docs, copies, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, in pieces placed in sequences of 1,024."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", good_quality),
    ("toxicity", not_toxic),
    ("exact_dedup", distinct_texts),
    ("near_duplicates", dissimilar_texts),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder; returns the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
