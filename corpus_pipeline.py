"""Pipeline that turns raw documents into training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a Spark session, the previous stage's output, and the directory containing the `documents`, `labels`
and `benchmark` tables. The four filter stages return rows unchanged, including any extra columns. All stages
accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from changeflow.llm.decontamination import drop_contaminated
from changeflow.llm.fertility import apply_quality_rules
from changeflow.llm.pieces import encode_pieces
from changeflow.llm.quality_classifier import score_quality
from changeflow.llm.queries import quality_model, read_table
from changeflow.llm.simhash import drop_near_duplicates
from changeflow.llm.tasks import stored


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows that fail the fertility rules, including null and empty texts. A null `lang` falls back to script."""
    flagged_df = apply_quality_rules(
        docs.select("text", "lang", struct("*").alias("row")), language="lang"
    )
    return flagged_df.filter("kept").select("row.*")


def keep_by_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows the quality classifier rejects. Null text is scored as empty; duplicates get the same prediction.

    The classifier is trained on the unfiltered labelled documents, so it also sees the lowest-quality examples.
    """
    scored_df = score_quality(
        docs.select("text", struct("*").alias("row")), quality_model(spark, folder)
    )
    return scored_df.filter(col("predicted") == 1).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Rows with a null ID are always kept."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item. Rows with a null text or ID are kept."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each row as SentencePiece IDs (none for null text) and flag whether the text round-trips."""
    return encode_pieces(docs).select(
        "doc_id", "n_pieces", "n_byte_pieces", "round_trip", "piece_ids"
    )


STAGES = [
    ("quality_rules", keep_by_rules),
    ("quality_classifier", keep_by_classifier),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run `STAGES` on the documents, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
