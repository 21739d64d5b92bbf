"""Word, symbol and repetition counts, and dominant script detection, for a batch of texts."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changeflow.llm.arrays import (
    code_points,
    mix64,
    ngram_hashes,
    row_indices,
    row_sums,
)
from changeflow.llm.words import split_on_whitespace

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

# Inclusive Unicode ranges for each script's letters. `none` covers digits, symbols and emoji.
SCRIPT_RANGES = {
    "none": [
        (0x0000, 0x036F),
        (0x2000, 0x2BFF),
        (0x3000, 0x303F),
        (0xFE00, 0xFFFF),
        (0x1F000, 0x1FAFF),
    ],
    "other": [],
    "latin": [(0x0041, 0x005A), (0x0061, 0x007A), (0x00C0, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "indic": [(0x0900, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "cjk": [(0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}

# Script label for private-use and unassigned code points, regardless of range. Broken fonts produce such text.
UNASSIGNED = "unassigned"
_UNASSIGNED_CATEGORIES = ("Co", "Cn")


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts: `ids` index into `distinct`, and `offsets` groups them by text."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split the texts on ASCII whitespace and dictionary-encode the words."""
        words, offsets = split_on_whitespace(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one value per distinct word, over the words of each text."""
        return row_sums(word_values.take(self.ids), self.offsets)


def compute_text_statistics(
    texts: pa.Array, words: Words
) -> dict[str, np.ndarray | pa.Array]:
    """Compute the per-text statistics that do not require a vocabulary."""
    codepoints, word_offsets = code_points(words.distinct)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": words.total(np.diff(word_offsets)),
        "n_symbols": words.total(
            row_sums(np.isin(codepoints, list(map(ord, SYMBOLS))), word_offsets)
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "script": _dominant_scripts(words, codepoints, word_offsets),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    encoded_lines = lines_per_text.flatten().dictionary_encode()
    line_ids = encoded_lines.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(encoded_lines.dictionary)).to_numpy()
        > 0
    )
    keys = np.sort(
        (row_indices(lines_per_text.offsets.to_numpy()) << 32 | line_ids)[
            has_word[line_ids]
        ]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_words_in_repeated_windows(words: Words) -> np.ndarray:
    """Count each text's words in repeated n-grams, compared by a 64-bit hash of the text index and word ids."""
    hashes, starts = ngram_hashes(
        mix64(row_indices(words.offsets) << 32 | words.ids), words.offsets, WINDOW_WORDS
    )
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    starts = starts[is_repeated.to_numpy(zero_copy_only=False)]
    in_repeated_window = np.zeros(len(words.ids), bool)
    for offset in range(WINDOW_WORDS):
        in_repeated_window[starts + offset] = True
    return row_sums(in_repeated_window, words.offsets)


def _dominant_scripts(
    words: Words, codepoints: np.ndarray, word_offsets: np.ndarray
) -> pa.Array:
    """Return the script whose words cover the most characters in each text; `none` only if it has no letters.

    `UNASSIGNED` characters are counted individually, so that a single one cannot reclassify a long run of text
    without spaces.
    """
    script_names = [*SCRIPT_RANGES, UNASSIGNED]
    script_lookup = np.full(
        int(codepoints.max(initial=0)) + 1, script_names.index("other"), np.uint8
    )
    for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            script_lookup[first : last + 1] = script_id
    unique_codepoints = pc.unique(codepoints).to_pylist()
    unassigned = [
        cp
        for cp in unique_codepoints
        if unicodedata.category(chr(cp)) in _UNASSIGNED_CATEGORIES
    ]
    script_lookup[unassigned] = script_names.index("none")
    n_unassigned = row_sums(np.isin(codepoints, unassigned), word_offsets)
    word_scripts = np.maximum.reduceat(
        script_lookup.take(codepoints), word_offsets[:-1]
    )
    char_counts = (np.diff(word_offsets) - n_unassigned) * (
        word_scripts != script_names.index("none")
    )
    bin_indices = row_indices(words.offsets) * len(script_names) + word_scripts.take(
        words.ids
    )
    totals = np.bincount(
        bin_indices,
        char_counts.take(words.ids),
        (len(words.offsets) - 1) * len(script_names),
    )
    totals = totals.reshape(-1, len(script_names))
    totals[:, script_names.index(UNASSIGNED)] = words.total(n_unassigned)
    return pa.array(script_names).take(totals.argmax(axis=1))
