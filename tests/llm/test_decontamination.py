"""Tests for alignment against a Smith-Waterman reference, and for detecting leaked synthetic benchmark items."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from changeflow.llm import alignment, decontamination
from changeflow.llm.alignment import GAP, MATCH, MISMATCH, align, align_deduplicated
from changeflow.llm.arrays import from_list_array
from changeflow.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from changeflow.plans.settings import BROADCAST_BYTES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
)

ITEM_SCHEMA = "item_id long, text string"


def plain_score(passage: list, item: list) -> int:
    previous_row = [0] * (len(passage) + 1)
    best_score = 0
    for item_word in item:
        row = [0]
        for column, word in enumerate(passage):
            diagonal = previous_row[column] + (MATCH if word == item_word else MISMATCH)
            row.append(max(0, diagonal, previous_row[column + 1] + GAP, row[-1] + GAP))
        previous_row = row
        best_score = max(best_score, *row)
    return best_score


def test_scores_match_smith_waterman_reference():
    rng = random.Random(0)
    passages = [rng.choices(range(4), k=rng.randint(1, 40)) for _ in range(300)]
    items = [rng.choices(range(4), k=rng.randint(1, 15)) for _ in range(300)]
    scores, starts, ends = align(
        *from_list_array(pa.array(passages)), *from_list_array(pa.array(items))
    )
    assert scores.tolist() == list(map(plain_score, passages, items))
    aligned_spans = [
        passage[start:end] for passage, start, end in zip(passages, starts, ends)
    ]
    assert scores.tolist() == list(map(plain_score, aligned_spans, items))


def test_deduplicated_alignment_preserves_scores_and_offsets():
    rng = random.Random(0)
    passages = rng.choices(
        [rng.choices(range(-2, 3), k=rng.randint(1, 30)) for _ in range(20)], k=3000
    )
    items = [rng.choices(range(-4, 5), k=rng.randint(1, 12)) for _ in passages]
    args = (*from_list_array(pa.array(passages)), *from_list_array(pa.array(items)))
    assert [result.tolist() for result in align_deduplicated(*args)] == [
        result.tolist() for result in align(*args)
    ]


def test_span_shared_by_many_items_is_aligned_once(monkeypatch):
    batch_sizes, shared_span = [], list(range(20))
    monkeypatch.setattr(
        alignment,
        "align",
        lambda *args: batch_sizes.append(len(args[1]) - 1) or align(*args),
    )
    items = [
        [i] * (i % 3) + shared_span[:10] + [i] + shared_span[10:] + [i] * (i % 5)
        for i in range(100, 200)
    ]
    actual = align_deduplicated(
        *from_list_array(pa.array([[50, *shared_span, 51]] * 100)),
        *from_list_array(pa.array(items)),
    )
    assert list(zip(*actual)) == [(20 * MATCH + GAP, 1, 21)] * 100
    assert batch_sizes == [1]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_flags_edited_copies_but_not_clean_documents(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES.name, broadcast_bytes)
    item = generate_prose(100, 40).split()
    frequent_item = generate_prose(101, 30)
    copies = [
        item,
        [f"“{word.upper()},”\n" for word in item],
        ["other" if i % 4 == 3 else word for i, word in enumerate(item)],
        [word for i, word in enumerate(item) if i % 6],
        [f"{word} indeed" if i % 5 == 0 else word for i, word in enumerate(item)],
        item[25:] + item[:25],
        item[10:24],
    ]
    contaminated = [
        f"{generate_prose(seed, 100)} {' '.join(words)} {generate_prose(seed + 50, 60)}"
        for seed, words in enumerate(copies)
    ]
    contaminated += [
        f"{generate_prose(8, 40_000)} {frequent_item}",
        *(f"{frequent_item} {generate_prose(seed, 20)}" for seed in range(200, 260)),
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        " ".join(item[:7]),
        " ".join(reversed(item)),
        *(generate_prose(seed, 300) for seed in range(300, 340)),
    ]
    items = [
        (1, " ".join(item)),
        (2, frequent_item),
        (2, frequent_item),
        (3, frequent_item),
        (4, None),
        (5, "Two Words"),
    ]
    docs_df = make_documents_df(spark, contaminated + clean).withColumns(
        {"score": lit("x"), "item_id": lit(9)}
    )

    rows = collect_sorted_by_id(
        flag_contamination(docs_df, spark.createDataFrame(items, ITEM_SCHEMA))
    )
    assert [row["item_id"] for row in rows] == [1] * 7 + [2] * 61 + [None] * len(clean)
    assert [row["contaminated"] for row in rows] == [True] * len(contaminated) + [
        False
    ] * len(clean)
    assert [row["n_copies"] for row in rows] == [1] * 7 + [2] * 61 + [0] * len(clean)
    exact_matches = [
        (row["score"], row["first_word"], row["n_words"]) for row in (rows[0], rows[7])
    ]
    assert exact_matches == [(1, 100, 40), (1, 40_000, 30)]
    assert rows[2]["score"] == plain_score(contaminated[2].split(), item) / (
        MATCH * len(item)
    )


def test_finds_every_match_when_document_contains_benchmark_twice(spark):
    items = [generate_prose(seed, 40) for seed in range(2000)]
    docs_df = make_documents_df(spark, ["\n".join(items * 2)])
    matches = (
        find_contamination(
            docs_df, spark.createDataFrame(enumerate(items), ITEM_SCHEMA)
        )
        .orderBy("first_word")
        .collect()
    )
    assert matches == [(0, i % 2000, 1.0, 40 * i, 40) for i in range(4000)]


def test_item_with_many_ids_is_aligned_once_and_detected_in_each_excerpt(
    spark, monkeypatch
):
    words = generate_prose(7, 300).split()
    captured_dfs = []
    align_pairs = decontamination._aligned
    monkeypatch.setattr(
        decontamination,
        "_aligned",
        lambda pairs: captured_dfs.append(pairs) or align_pairs(pairs),
    )
    items_df = spark.createDataFrame(
        [(item_id, " ".join(words) + "?" * (item_id % 3)) for item_id in range(5, 105)],
        ITEM_SCHEMA,
    )
    excerpts_df = make_documents_df(
        spark, [" ".join(words[start : start + 15]) for start in range(0, 300, 15)]
    )
    rows = collect_sorted_by_id(flag_contamination(excerpts_df, items_df))
    assert [(row["item_id"], row["n_copies"]) for row in rows] == [(5, 100)] * 20
    assert captured_dfs[0].count() == 20
    pairs = (
        find_contamination(excerpts_df, items_df).select("doc_id", "item_id").collect()
    )
    assert sorted(pairs) == list(product(range(20), range(5, 105)))


@pytest.mark.parametrize(("n_items", "broadcast_bytes"), [(17, 1 << 20), (300, 0)])
def test_detects_shared_passage_without_its_questions(
    spark, configure, n_items, broadcast_bytes
):
    configure(BROADCAST_BYTES.name, broadcast_bytes)
    passage = generate_prose(1, 60).split()
    questions = [generate_prose(1000 + i, 14).split() for i in range(n_items)]
    item_words = [
        question[: i % 15] + passage + question[i % 15 :]
        for i, question in enumerate(questions)
    ]
    edited_passage = [
        "other" if position % 5 == 4 else word for position, word in enumerate(passage)
    ]
    copies = [passage, edited_passage, passage[20:33], item_words[7], passage[:6]]
    texts = [
        f"{generate_prose(2, 20, 'bb')} {' '.join(words)} {generate_prose(3, 20, 'bb')}"
        for words in copies
    ]
    docs_df = make_documents_df(spark, texts)
    items_df = spark.createDataFrame(enumerate(map(" ".join, item_words)), ITEM_SCHEMA)

    matches = (
        find_contamination(docs_df, items_df)
        .select("doc_id", "item_id", "score")
        .collect()
    )
    assert sorted(matches) == [
        (
            doc_id,
            item_id,
            plain_score(texts[doc_id].split(), words) / (MATCH * len(words)),
        )
        for doc_id, (item_id, words) in product(range(4), enumerate(item_words))
    ]
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(drop_contaminated(docs_df, items_df))
    ] == [4]


def test_detects_common_word_question_without_its_shared_passage(spark):
    question = "to be or not to be that is the question or is that not the question"
    item_texts = [
        f"{generate_prose(1, 60)} so then {suffix}"
        for suffix in [question, *(generate_prose(seed, 9) for seed in range(2, 22))]
    ]
    docs_df = make_documents_df(
        spark,
        [question, generate_prose(1, 60), " ".join(sorted(question.split() * 3000))],
    )
    rows = collect_sorted_by_id(
        flag_contamination(
            docs_df, spark.createDataFrame(enumerate(item_texts), ITEM_SCHEMA)
        )
    )
    assert [row["n_copies"] for row in rows] == [1, 21, 0]


def test_drops_rows_matching_common_word_item_and_preserves_columns(spark):
    rng = random.Random(0)
    common_words = "to be or not that is the question".split()
    item = "to be or not to be that is the question"
    texts = (
        [item] * 3
        + [" ".join(rng.choices(common_words, k=4)) for _ in range(2)]
        + [" ".join(sorted(common_words * 5000))]
    )
    docs_df = make_documents_df(spark, texts, [1, 1, None, 2, 2, 3]).select(
        "text", "doc_id", lit(0).alias("id")
    )
    filtered_df = drop_contaminated(
        docs_df, spark.createDataFrame([(None, item)], ITEM_SCHEMA)
    )
    assert filtered_df.columns == docs_df.columns
    assert [row["doc_id"] for row in collect_sorted_by_id(filtered_df)] == [
        2,
        2,
        3,
        None,
    ]


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contamination(
        make_documents_df(spark, ["some text", None], [1, None]),
        spark.createDataFrame([], ITEM_SCHEMA),
    )
    assert [
        (row["doc_id"], row["contaminated"]) for row in collect_sorted_by_id(flagged_df)
    ] == [(1, False), (None, False)]
