"""The text operators applied to a folder of tables, one job per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    balanced_shards,
    byte_bpe,
    compression_quality,
    exact_dedup,
    hard_negatives,
    html_extraction,
    jaccard_join,
    line_dedup,
    packing,
    page_layouts,
    quality_rules,
    tokenizer_alignment,
    toxicity,
)
from ledgerlake.llm.text import id_remainder, labelled_sample, read_documents, read_labels

TRAINING_DOCS = 2000  # labelled texts of each class that a classifier is fitted on, at most
TRAINING_CHARS = 50_000  # longest text it is fitted on; scoring has no such bound

LAYOUT_PAGES = 200  # pages that lend their words to the layouts for main text


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality_rules.quality_cascade(read_documents(spark, base_dir), measures=True)
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def text_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; ids of one fold in three are held out from the fit."""
    docs, held_out = read_documents(spark, base_dir), id_remainder("doc_id", 3) == 1
    samples = labelled_sample(docs, read_labels(spark, base_dir), "quality", held_out, TRAINING_DOCS, TRAINING_CHARS)
    scored = compression_quality.score(docs.select("doc_id", "text"), compression_quality.fit(samples))
    return _verdicts(scored, held_out)


def text_toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; ids of one fold in five are held out from the fit."""
    docs, held_out = read_documents(spark, base_dir), id_remainder("doc_id", 5) == 0
    model = fit_toxicity(docs, read_labels(spark, base_dir))
    return _verdicts(toxicity.score(docs.select("doc_id", "text"), model), held_out)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model of the corpus, fitted outside the held-out fold."""
    samples = labelled_sample(docs, labels, "toxic", id_remainder("doc_id", 5) == 0, TRAINING_DOCS, TRAINING_CHARS)
    return toxicity.fit(samples, toxicity.letter_counts(docs))


def _verdicts(scored: DataFrame, held_out) -> DataFrame:
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def text_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    sharded = balanced_shards.shard_by_bytes(read_documents(spark, base_dir).select("doc_id", "text"), shards=24)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def text_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of every document encoded to BPE ids and decoded again."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    decoded = byte_bpe.round_trip(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", byte_bpe.bytes_digest("decoded").alias("decoded_sha256"))


def exact_text_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the document that stays of those with the same text."""
    return exact_dedup.exact_duplicates(read_documents(spark, base_dir).select("doc_id", "text"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    docs = read_documents(spark, base_dir)
    pieces = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def similar_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its component of documents that share 80% of their five-word shingles."""
    return jaccard_join.similarity_components(read_documents(spark, base_dir).select("doc_id", "text"))


def texts_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of several lines that an earlier one holds."""
    return line_dedup.remove_repeated_passages(read_documents(spark, base_dir).select("doc_id", "text"))


def tokenizer_alignment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer align in every document."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    aligned = tokenizer_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = tokenizer_alignment.link_strength(aligned.select("doc_id", "n_a", "n_b", digest, "links"))
    return found.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page.

    The model is fitted on generated layouts, worded by ``LAYOUT_PAGES`` of the
    pages at most.
    """
    pages = spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet")
    sample = pages.select("html").where(F.length("html") <= TRAINING_CHARS).limit(LAYOUT_PAGES).collect()
    texts = [text for r in sample for text in html_extraction.parse(r["html"]).texts if text]
    model = html_extraction.fit(page_layouts.labelled_pages(texts))
    extracted = html_extraction.extract_main_text(pages.select("page_id", "url", "html"), model)
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding and its five best positives.

    Every seventh row moves on to the next of ten labels, as if mislabelled.
    Components are rounded down to 1/256, so scores are whole numbers.
    """
    rows = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.where(finite).select("vec_id", label.alias("label"), whole.alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0, id_column="vec_id")
