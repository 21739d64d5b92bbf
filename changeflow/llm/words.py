"""Split a batch of texts into words, either on ASCII whitespace or at Unicode character class boundaries."""

from __future__ import annotations

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changeflow.llm.arrays import (
    GOLDEN_RATIO_64,
    code_points,
    mix64,
    lengths_to_offsets,
)

# Character classes. Adjacent characters belong to the same token if their classes match, ignoring the lowest bit.
_UNSEEN = 0
_SPACE = 2
_SYMBOL = 4
_DIGIT_OR_MARK = 6
_LETTER = 7
_IDEOGRAPH = 8

# Lazily filled per-process cache, indexed by code point: lowercase form in the high bits, class in the low eight.
_CHAR_INFO_CACHE = np.zeros(sys.maxunicode + 1, np.uint32)

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class Tokens(NamedTuple):
    """Tokens for a batch of texts. Token `i` is `points[starts[i]:ends[i]]`, and `offsets` groups them by text."""

    points: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on spaces and U+0009 to U+000D. Return the non-empty words and the offsets that group them by text."""
    parts = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.binary_length(parts.flatten()).to_numpy() > 0
    return (
        parts.flatten().filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[parts.offsets.to_numpy()],
    )


def tokenize(texts: pa.Array, *, numbers: bool = True, symbols: bool = False) -> Tokens:
    """Split texts into lowercase tokens: runs of letters, digits and marks, and single ideographs.

    `numbers` keeps words with no letters, and `symbols` includes runs of punctuation and other symbols.
    """
    codepoints, text_starts = code_points(texts)
    char_info = _lookup_char_info(codepoints)
    codepoints = char_info >> 8
    classes = char_info.astype(np.uint8)

    is_token_start = classes == _IDEOGRAPH
    is_token_start[1:] |= (classes[1:] ^ classes[:-1]) > 1
    is_token_start[text_starts[text_starts < len(codepoints)]] = True
    starts = np.flatnonzero(is_token_start)
    ends = np.append(starts, len(codepoints))[1:]

    start_classes = classes[starts]
    selected = (
        start_classes >= _DIGIT_OR_MARK
        if numbers
        else np.maximum.reduceat(classes, starts) >= _LETTER
    )
    selected = np.flatnonzero(selected | (symbols & (start_classes == _SYMBOL)))
    starts, ends = starts[selected], ends[selected]
    hashes = _span_hashes(codepoints, starts, ends)
    return Tokens(
        codepoints,
        text_starts,
        starts,
        ends,
        hashes,
        np.searchsorted(starts, text_starts),
    )


def _lookup_char_info(codepoints: np.ndarray) -> np.ndarray:
    char_info = _CHAR_INFO_CACHE.take(codepoints)
    if char_info.all():
        return char_info
    for cp in np.unique(codepoints[char_info == _UNSEEN]).tolist():
        _CHAR_INFO_CACHE[cp] = ord(chr(cp).lower()[0]) << 8 | _character_class(chr(cp))
    return _CHAR_INFO_CACHE.take(codepoints)


def _character_class(character: str) -> int:
    if character.isalpha():
        return (
            _IDEOGRAPH if unicodedata.name(character, "").startswith("CJK") else _LETTER
        )
    if unicodedata.category(character)[0] in "NM":
        return _DIGIT_OR_MARK
    return _SPACE if character.isspace() else _SYMBOL


def _span_hashes(
    codepoints: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each span's polynomial hash as a difference of prefix sums, normalized to the span's start."""
    prefix_sums = np.full(len(codepoints) + 1, GOLDEN_RATIO_64).cumprod()
    prefix_sums[1:] *= codepoints + 1
    prefix_sums.cumsum(out=prefix_sums)
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * np.full(len(codepoints), _GOLDEN_RATIO_64_INVERSE).cumprod()[starts]
    )
