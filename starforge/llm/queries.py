"""Queries that run each corpus operator with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.decontamination import find_contamination
from starforge.llm.embeddings import find_near_duplicate_vectors
from starforge.llm.licenses import scan_licenses
from starforge.llm.packing import tokenize_and_chunk, pack_chunks
from starforge.llm.recompression import remove_repeated_passages
from starforge.llm.sharding import assign_shards, build_maglev_table
from starforge.llm.simhash import find_near_duplicate_groups
from starforge.llm.suffix_arrays import remove_duplicate_substrings
from starforge.llm.tokens import TextEncoder
from starforge.llm.toxicity import ToxicityModel, score_toxicity
from starforge.llm.toxicity_training import fit_toxicity_model
from starforge.llm.wrappers import extract_main_text
from starforge.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.5


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in benchmark 13-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 35-word passages that occur more than once."""
    normalized_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def shard_placement(spark: SparkSession, data_dir: str, shards: int = 512) -> DataFrame:
    """Assign each document a slot and shard using Maglev hashing."""
    lookup_table = build_maglev_table(f"shard-{index:05d}" for index in range(shards))
    return assign_shards(read_table(spark, data_dir, "documents"), lookup_table)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and notices that match all or part of each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in 4096-token training sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the 20% holdout labels."""
    docs = _read_documents(spark, data_dir)
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component.

    Documents within Hamming distance 3 are linked. A component is identified by its first document.
    """
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's same-label matches (cosine similarity >= 0.98) and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed chunks without token IDs. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = tokenize_and_chunk(
        docs, TextEncoder(tokenizer_path, by_word=True), SEQUENCE_TOKENS, with_ids=False
    )
    return pack_chunks(chunks_df, SEQUENCE_TOKENS)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model using the labels in ``data_dir``, excluding the 20% holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
