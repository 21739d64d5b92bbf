"""Contract tests for operators that add columns: nulls, duplicate rows, column name collisions and empty tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from changeflow.llm import crf
from changeflow.llm.fertility import apply_quality_rules
from changeflow.llm.language_id import identify_languages
from changeflow.llm.pieces import encode_pieces
from changeflow.llm.quality_classifier import FEATURES, score_quality
from changeflow.llm.sharding import assign_shards
from changeflow.llm.simhash import with_fingerprint
from changeflow.llm.token_counts import count_tokens
from tests.llm.corpus import collect_sorted_by_id, make_documents_df

OPERATORS = {
    "quality_rules": apply_quality_rules,
    "token_counts": count_tokens,
    "fingerprints": with_fingerprint,
    "languages": lambda docs: identify_languages(
        docs, crf.fit(pa.array(["word"]), np.array([0]), ["aa"])
    ),
    "quality_scores": lambda docs: score_quality(docs, np.ones(FEATURES, np.float32)),
    "pieces": encode_pieces,
    "shards": lambda docs: assign_shards(docs, range(3), table_size=101),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_overwrites_conflicting_columns_and_preserves_others(spark, operator):
    docs = make_documents_df(
        spark, ["same text", "same text", None, "no id"], [1, 1, 2, None]
    )
    baseline_df = operator(docs)
    added_columns = [name for name in baseline_df.columns if name not in docs.columns]
    passthrough_columns = ["computed", "table_slot", "col", "a.b c"]
    result_df = operator(
        docs.select(
            *(lit("mine").alias(name) for name in added_columns + passthrough_columns),
            "*",
        )
    )
    assert collect_sorted_by_id(result_df) == [
        row | dict.fromkeys(passthrough_columns, "mine")
        for row in collect_sorted_by_id(baseline_df)
    ]
    assert result_df.count() == 4


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_handles_empty_tables_and_null_blank_or_malformed_text(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
    # The last text is deliberately invalid UTF-8.
    docs = spark.range(3, numPartitions=3).selectExpr(
        "id AS doc_id", "array(NULL, ' ', string(X'FFC3'))[id] AS text"
    )
    assert len(operator(docs).drop("text").collect()) == 3
