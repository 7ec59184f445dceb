"""Queries that run each corpus operator on a full input table, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.embedding_dedup import cluster_embeddings
from tillstar.llm.frames import read_table
from tillstar.llm.html_text import extract_main_text
from tillstar.llm.minhash import cluster_near_duplicates
from tillstar.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from tillstar.llm.packing import pack_pieces
from tillstar.llm.quality import train_quality_model
from tillstar.llm.repeats import find_repeated_spans, bytes_outside_spans
from tillstar.llm.tokens import tokenize_and_chunk
from tillstar.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    flag_toxic,
    train_toxicity_model,
)
from tillstar.llm.training import held_out
from tillstar.llm.url_filter import ALLOW, BLOCK, filter_urls

PASSAGE_WORDS = 51
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token sequences and return their positions and checksums."""
    pieces = tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, _read_training_labels(spark, data_dir))
    return _select_predictions(model.score(docs), QUALITY_THRESHOLD)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and its number of near duplicates with the same label."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"))
    mixed_docs = mix_sources(doc_sizes, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed_docs.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeated spans of at least 400 bytes, and hash the remaining text.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, so it also covers
    duplicated passages that are below the byte threshold for removal.
    """
    docs = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .fillna({"text": ""})
    )
    return find_repeated_spans(docs, min_words=PASSAGE_WORDS).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        _total_span_length("repeated_spans").alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans(spark), 256).alias("kept_sha256"),
        _total_span_length("repeated_word_spans").alias("n_repeated_words"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its language's threshold rejects it."""
    flagged_docs = classify_toxicity(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    return _select_predictions(flagged_docs, DEFAULT_THRESHOLD, "threshold", "rejected")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to similarity to rule-matched URLs."""
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "score")


def classify_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Flag ``docs`` with a model trained and calibrated on the labelled data in ``data_dir``."""
    training_docs = read_table(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir)
    model = train_toxicity_model(training_docs, labels)
    return flag_toxic(docs, model, calibrate_thresholds(training_docs, labels, model))


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~held_out())


def _select_predictions(
    scored_docs: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *extra_cols
    )
