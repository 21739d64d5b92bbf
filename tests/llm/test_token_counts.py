"""Test the counting transducer and its prefix scan against the reference tokenizer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from changeflow.llm.counting_transducer import CountingTransducer
from changeflow.llm.token_counts import (
    TOKENIZER,
    count_tokens_per_text,
    count_tokens,
    prefix_scan,
)
from changeflow.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    random_texts,
    vocabulary_path,
)

REFERENCE_TOKENIZER = Tokenizer.from_file(vocabulary_path(TOKENIZER))
FRAGMENTS = [
    *"''' \nsStrevmld1٣!é\u0301İΣ漢😀-",
    "ing",
    "the",
    "tion",
    "<|endoftext|>",
    "\u0338",
    "\u1100",
    "\u1161",
]


@pytest.fixture(scope="module")
def transducer() -> CountingTransducer:
    return CountingTransducer(read_vocabulary(TOKENIZER))


def reference_token_counts(texts: list[str | None]) -> list[int]:
    return list(
        map(
            len,
            REFERENCE_TOKENIZER.encode_batch(
                [text or "" for text in texts], add_special_tokens=False
            ),
        )
    )


def test_counts_match_reference_tokenizer(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 20_000), "1" * 2048, "1" * 2049]
    rows = collect_sorted_by_id(count_tokens(make_documents_df(spark, texts)))
    assert [row["n_tokens"] for row in rows] == reference_token_counts(texts)
    assert [row["n_bytes"] for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert [row["over_limit"] for row in rows[-3:]] == [True, False, True]


@pytest.mark.parametrize("chunk_length", [1, 7, 128])
def test_counts_are_independent_of_chunk_boundaries(transducer, chunk_length):
    texts = random_texts(FRAGMENTS, 1500, 30)
    assert count_tokens_per_text(
        transducer, pa.array(texts), chunk_length
    ).tolist() == reference_token_counts(texts)


def test_counts_match_reference_for_concatenated_vocabulary_tokens(transducer):
    tokens = sorted(
        token.removesuffix("</w>")
        for token in REFERENCE_TOKENIZER.get_vocab()
        if token.isascii()
    )
    texts = random_texts(tokens, 1500, 4)
    assert count_tokens_per_text(
        transducer, pa.array(texts)
    ).tolist() == reference_token_counts(texts)


def test_counts_match_reference_across_unicode_range(transducer):
    code_points = [
        *range(0x500),
        *range(0x500, 0xD800, 37),
        *range(0xE000, 0x20000, 41),
        *range(0x20000, 0x110000, 9973),
    ]
    texts = [f"a{chr(code_point)}b {chr(code_point)}!" for code_point in code_points]
    assert count_tokens_per_text(
        transducer, pa.array(texts), 16
    ).tolist() == reference_token_counts(texts)


@pytest.mark.parametrize("chunk_length", [37, 128])
def test_handles_long_runs_with_non_converging_entry_states(transducer, chunk_length):
    texts = [
        "x " + "a" * 300_001,
        "a" + "!" * 40_003,
        "q" + "ha" * 20_000,
        "o" + "abc" * 15_000,
    ]
    assert count_tokens_per_text(
        transducer, pa.array(texts), chunk_length
    ).tolist() == reference_token_counts(texts)


def test_scan_uses_shorter_windows_when_entry_state_limit_is_exceeded(
    transducer, monkeypatch
):
    monkeypatch.setattr("changeflow.llm.token_counts._MAX_ENTRY_STATES", 2)
    texts = ["x " + "a" * 3001, generate_prose(3, 100)]
    assert count_tokens_per_text(
        transducer, pa.array(texts)
    ).tolist() == reference_token_counts(texts)


def test_resetting_transition_table_mid_text_preserves_counts(monkeypatch):
    monkeypatch.setattr("changeflow.llm.token_counts._CHUNKS_PER_SCAN", 32)
    small_cache_transducer = CountingTransducer(
        read_vocabulary(TOKENIZER), max_transitions=10
    )
    texts = [generate_prose(2, 8000)]
    assert count_tokens_per_text(
        small_cache_transducer, pa.array(texts)
    ).tolist() == reference_token_counts(texts)


def test_prefix_scan_matches_sequential_composition():
    transitions, counts = np.random.default_rng(0).integers(4, size=(2, 45, 4))
    scanned_transitions, scanned_counts = prefix_scan(transitions, counts)
    states, totals = np.arange(4), np.zeros(4, int)
    for chunk in range(45):
        states, totals = transitions[chunk, states], totals + counts[chunk, states]
        assert (scanned_transitions[chunk] == states).all() and (
            scanned_counts[chunk] == totals
        ).all()


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(make_documents_df(spark, []), tokenizer="byte_bpe_50k.json")
