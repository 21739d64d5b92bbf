"""Tests for the array helpers and word tokenizers against pure-Python references."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from changeflow.llm.arrays import (
    IntMap,
    to_list_array,
    code_points,
    ngram_hashes,
    iter_slices,
)
from changeflow.llm.words import split_on_whitespace, tokenize
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of


def tokenize_to_lists(texts: list[str], **options: bool) -> list[list[str]]:
    tokens = tokenize(pa.array(texts), **options)
    words = [
        "".join(map(chr, tokens.points[start:end]))
        for start, end in zip(tokens.starts, tokens.ends)
    ]
    return to_list_array(pa.array(words, pa.string()), tokens.offsets).to_pylist()


def test_int_map_lookups_are_correct_after_resizing():
    keys = np.random.default_rng(0).permutation(50_000) << 21
    int_map = IntMap()
    for indices in np.array_split(np.arange(40_000), 7):
        int_map.add(keys[indices], indices)
    assert int_map.get(keys).tolist() == [*range(40_000), *[IntMap.ABSENT] * 10_000]


def test_iter_slices_covers_all_rows_and_isolates_oversized_rows():
    assert list(iter_slices(np.array([3, 0, 4, 50, 1, 9]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_code_points_handles_sliced_array():
    points, offsets = code_points(pa.array(["skipped", "é😀", "", "x"])[1:])
    assert (points.tolist(), offsets.tolist()) == ([0xE9, 0x1F600, 0x78], [0, 2, 2, 3])


def test_splits_only_on_ascii_whitespace():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert to_list_array(*split_on_whitespace(pa.array(texts))).to_pylist() == list(
        map(words_of, texts)
    )


def test_tokenize_respects_character_classes_and_text_boundaries():
    texts = ["Don’t STOP", "now!! 42 x9", "", "漢字かな"]
    assert tokenize_to_lists(texts) == [
        ["don", "t", "stop"],
        ["now", "42", "x9"],
        [],
        ["漢", "字", "かな"],
    ]
    assert tokenize_to_lists(texts[:3], numbers=False, symbols=True) == [
        ["don", "’", "t", "stop"],
        ["now", "!!", "x9"],
        [],
    ]


def test_word_and_ngram_hashes_are_position_independent():
    tokens = tokenize(pa.array(["a bc A BC", "bc a", "a"]))
    hashes, starts = ngram_hashes(tokens.hashes, tokens.offsets, 2)
    assert starts.tolist() == [0, 1, 2, 4]
    assert hashes[0] == hashes[2] != hashes[1] == hashes[3]
