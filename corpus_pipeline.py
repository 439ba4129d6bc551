"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last returns only the ``documents``
columns. Null text is treated as empty, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.decontamination import find_contamination
from starforge.llm.queries import (
    TOXICITY_THRESHOLD,
    packing_layout,
    train_toxicity_model,
)
from starforge.llm.simhash import drop_near_duplicates
from starforge.llm.suffix_arrays import remove_duplicate_substrings
from starforge.llm.toxicity import score_toxicity
from starforge.sources.scratch import materialize
from starforge.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below the toxicity threshold. Without labels, all are kept."""
    scored_df = score_toxicity(docs, train_toxicity_model(docs, sf_dir))
    return scored_df.filter(F.col("score") < TOXICITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate to the first document per SimHash cluster. Wordless texts form one cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), max_distance=3, shingle_words=3
    )


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings seen in earlier documents, and drop documents emptied by the removal."""
    deduped_df = remove_duplicate_substrings(
        docs.select(DOCUMENT_COLUMNS), min_bytes=50
    )
    filtered_df = deduped_df.filter("n_removed = 0 OR text != ''")
    return filtered_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark n-grams cover at least 5% of the words."""
    flagged_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~F.col("contaminated")).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_strings),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
