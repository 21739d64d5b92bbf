"""Predefined corpus queries. Each takes a session and a folder of `TABLE_SCHEMAS` tables, which it reads in full."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, lpad, octet_length

from changeflow.llm.decontamination import flag_contamination
from changeflow.llm.fertility import apply_quality_rules
from changeflow.llm.language_id import identify_languages, train_language_model
from changeflow.llm.pieces import encode_pieces
from changeflow.llm.quality_classifier import score_quality, train_quality_model
from changeflow.llm.selection import hash_fold
from changeflow.llm.sharding import write_shards
from changeflow.llm.simhash import find_near_duplicate_groups
from changeflow.llm.token_counts import count_tokens
from changeflow.llm.url_filter import ALLOW, BLOCK, filter_urls
from changeflow.sources.folders import create_scratch_folder

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
    "conversations": "conv_id long, turn long, role string, text string",
}

SHARDS = range(64)

URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)

# DuckDB equivalent of `evaluate_url_rules`.
URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), located AS (
    SELECT row_number() OVER () AS place, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, located.host, located.path,
       arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule,
       coalesce(arg_max(verdict, length(rules.host || rules.path)), 'allow') AS verdict
FROM located
LEFT JOIN rules ON ends_with('.' || located.host, '.' || rules.host) AND starts_with(located.path, rules.path)
GROUP BY place, page_id, located.host, located.path
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or folder `{folder}/{name}.parquet` using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def check_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and tokeniser fertility, and whether it passes the quality rules."""
    evaluated = apply_quality_rules(
        read_table(spark, folder, "documents"), language="lang"
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fertility_cols = [
        "script",
        "chars_per_token",
        "byte_fallback_share",
        "token_entropy",
    ]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejection", *fertility_cols
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those that exceed a 2,048-token context window."""
    return count_tokens(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def evaluate_url_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host and path, its longest match in `URL_RULES`, and whether the page is allowed."""
    return filter_urls(
        read_table(spark, folder, "pages"),
        spark.createDataFrame(pa.Table.from_pylist(URL_RULES)),
    )


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and spans. The 25% flagged `held_out` are excluded from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", hash_fold("doc_id", 4) == 2
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def predict_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score and label. The 20% flagged `held_out` are excluded from training."""
    scored = score_quality(
        read_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def quality_model(spark: SparkSession, folder: str) -> np.ndarray:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~_is_quality_holdout())
    return train_quality_model(read_table(spark, folder, "documents"), labels)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and report the best match for each."""
    return flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids, and report whether they decode to the original text."""
    encoded = encode_pieces(read_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id", "n_pieces", "n_byte_pieces", "round_trip", "piece_ids"
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to `SHARDS`, and return each one's slot, shard and text size in bytes as read back."""
    written = write_shards(
        read_table(spark, folder, "documents"),
        f"{create_scratch_folder(spark)}/shards",
        SHARDS,
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return written.select("doc_id", "slot", "shard", n_bytes.alias("n_bytes"))


def _is_quality_holdout() -> Column:
    return hash_fold("doc_id", 5) == 0
