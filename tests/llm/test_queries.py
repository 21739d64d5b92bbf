"""Test the built-in corpus queries and the pipeline on the sample tables."""

from __future__ import annotations

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, lit

import corpus_pipeline
from changeflow.llm import queries
from changeflow.llm.queries import read_table
from changeflow.llm.tasks import stored
from tests.comparison import assert_same_rows, run_sql, sample_tables_dir
from tests.event_log import recorded
from tests.llm.corpus import collect_sorted_by_id, words_of
from tests.llm.test_simhash import plain_fingerprint, reference_groups

SAMPLE_TABLES_DIR = sample_tables_dir("sf0.001")


@pytest.fixture(scope="module")
def docs(spark) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in collect_sorted_by_id(
            read_table(spark, SAMPLE_TABLES_DIR, "documents")
        )
    }


@pytest.fixture(scope="module")
def leaks(spark, docs) -> set[int]:
    benchmark_items = [
        " ".join(words_of(row.text))
        for row in read_table(spark, SAMPLE_TABLES_DIR, "benchmark").collect()
    ]
    return {
        doc_id
        for doc_id, doc in docs.items()
        if any(item in " ".join(words_of(doc["text"])) for item in benchmark_items)
    }


def test_url_verdicts_match_reference_sql(spark):
    assert_same_rows(
        queries.evaluate_url_rules(spark, SAMPLE_TABLES_DIR),
        run_sql(queries.URL_VERDICTS_SQL, SAMPLE_TABLES_DIR),
    )


def test_url_verdicts_match_reference_sql_with_duplicate_pages(spark, tmp_path):
    pages = read_table(spark, SAMPLE_TABLES_DIR, "pages").toArrow()
    data_dir = str(tmp_path)
    pq.write_table(pa.concat_tables([pages, pages]), tmp_path / "pages.parquet")
    expected = run_sql(queries.URL_VERDICTS_SQL, data_dir)
    assert expected.num_rows == 2 * pages.num_rows
    assert_same_rows(queries.evaluate_url_rules(spark, data_dir), expected)


def test_language_accuracy_on_held_out_documents(spark, docs):
    rows = collect_sorted_by_id(queries.predict_languages(spark, SAMPLE_TABLES_DIR))
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs
    ]
    is_correct = [
        row["lang_pred"] == docs[row["doc_id"]]["lang"]
        for row in rows
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_quality_recall_on_held_out_documents(spark):
    data_dir = sample_tables_dir("sf0.01")
    labels_df = read_table(spark, data_dir, "labels")
    held_out_df = (
        queries.predict_quality(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall_df = held_out_df.groupBy("quality").agg(
        avg((col("predicted") == col("quality")).cast("int"))
    )
    assert dict(recall_df.collect()) == {
        0: pytest.approx(1, abs=0.15),
        1: pytest.approx(1, abs=0.02),
    }


def test_flags_exactly_the_documents_containing_benchmark_items(spark, leaks):
    contaminated_df = queries.find_benchmark_leaks(spark, SAMPLE_TABLES_DIR).filter(
        "contaminated"
    )
    assert leaks and {row.doc_id for row in contaminated_df.collect()} == leaks


def test_fingerprints_are_sixteen_hex_digits(spark, docs):
    actual = [
        row["fingerprint"]
        for row in collect_sorted_by_id(
            queries.group_near_duplicates(spark, SAMPLE_TABLES_DIR)
        )
    ]
    assert actual == [f"{plain_fingerprint(doc['text']):016x}" for doc in docs.values()]


@pytest.mark.parametrize(
    "query", [queries.count_document_tokens, queries.shard_documents]
)
def test_byte_counts_match_utf8_length_of_every_document(spark, docs, query):
    actual = [
        (row["doc_id"], row["n_bytes"])
        for row in collect_sorted_by_id(query(spark, SAMPLE_TABLES_DIR))
    ]
    assert actual == [
        (doc_id, len(doc["text"].encode())) for doc_id, doc in docs.items()
    ]


def test_pipeline_encodes_documents_that_pass_all_filters(spark, docs, leaks, tmp_path):
    passed_rule_ids = {
        row.doc_id
        for row in queries.check_fertility(spark, SAMPLE_TABLES_DIR)
        .filter("kept")
        .collect()
    }
    passed_classifier_ids = {
        row.doc_id
        for row in queries.predict_quality(spark, SAMPLE_TABLES_DIR)
        .filter("predicted = 1")
        .collect()
    }
    valid_ids = sorted(passed_rule_ids & passed_classifier_ids)
    representative_indices = reference_groups(
        [plain_fingerprint(docs[doc_id]["text"]) for doc_id in valid_ids], 2
    )
    deduplicated_ids = {valid_ids[index] for index in representative_indices}
    assert (
        len(docs)
        > len(passed_rule_ids)
        > len(valid_ids)
        > len(deduplicated_ids)
        > len(deduplicated_ids - leaks)
        > len(docs) / 2
    )

    expected = [
        row
        for row in collect_sorted_by_id(
            queries.encode_documents(spark, SAMPLE_TABLES_DIR)
        )
        if row["doc_id"] in deduplicated_ids - leaks
    ]
    with recorded(spark, tmp_path) as metrics:
        assert (
            collect_sorted_by_id(corpus_pipeline.run(spark, SAMPLE_TABLES_DIR))
            == expected
        )
    assert all(row["round_trip"] for row in expected)
    assert "Scan parquet" in metrics.steps
    assert not metrics.steps & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filter_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, docs, name, stage
):
    sample_df = read_table(spark, SAMPLE_TABLES_DIR, "documents").filter("doc_id < 12")
    null_dfs = [
        sample_df.filter(f"doc_id = {index}").withColumn(column, lit(None))
        for index, column in enumerate(docs[0])
    ]
    input_df = sample_df.union(sample_df.filter("doc_id = 7"))
    for null_df in null_dfs:
        input_df = input_df.union(null_df)
    conflicting_columns = dict.fromkeys(
        ["row", "kept", "score", "fingerprint", "id"], lit("mine")
    )
    input_df = stored(input_df.withColumns(conflicting_columns).coalesce(1))
    filtered_df = stage(spark, input_df, SAMPLE_TABLES_DIR)
    assert filtered_df.dtypes == input_df.dtypes
    assert set() < set(filtered_df.collect()) <= set(input_df.collect())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, name, stage):
    assert (
        stage(
            spark,
            read_table(spark, SAMPLE_TABLES_DIR, "documents").limit(0),
            SAMPLE_TABLES_DIR,
        ).collect()
        == []
    )
