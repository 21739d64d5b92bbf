"""Compile a BPE tokenizer with end-of-word suffixes into a deterministic transducer that counts tokens.

A state consists of the current word's class and its pending bytes, whose tokenization may still change. A
transition consumes one character and outputs the number of tokens it finalizes. Lowercasing, pre-tokenization and
BPE merges are all encoded in the transitions. The state space is finite but too large to enumerate, so transitions
are compiled lazily on first use, as in regex engines, and cached in a lookup table.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from changeflow.llm.arrays import IntMap

START = 0

# The normalization and pre-tokenization that the transitions implement, in tokenizer JSON format.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")

# Classes of characters and of the current word. A quote is an apostrophe that may start a contraction.
_SPACE = " "
_LETTER = "L"
_NUMBER = "N"
_SIGN = "S"
_QUOTE = "'"
_CHAR_CLASS_PATTERNS = {_SPACE: r"\s", _LETTER: r"\p{L}", _NUMBER: r"\p{N}"}

# Bytes are stored as code points 0 to 255; the last byte of a word is offset by 256.
_WORD_END = 256

_CODE_POINT_BITS = 21
_COUNT_BITS = 16


class CountingTransducer:
    """A token counter for a `tokenizers` JSON file. `trim` clears its cache once it exceeds `max_transitions`."""

    def __init__(self, tokenizer_json: bytes, max_transitions: int = 1_000_000) -> None:
        config = json.loads(tokenizer_json)
        check_supported(config)
        self._ranks = _merge_ranks(config["model"])
        self._tokens = {left + right for left, right in self._ranks} | set(
            map(chr, range(2 * _WORD_END))
        )
        unsuffixed_tokens = {
            token[:-1] + chr(ord(token[-1]) % _WORD_END) for token in self._tokens
        }
        self._beginnings = {
            token[:end]
            for token in unsuffixed_tokens
            for end in range(1, len(token) + 1)
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = "|".join(map(re.escape, special_tokens))
        # Unicode tables differ between versions, so classify characters with the tokenizer library's own tables.
        self._erasers = {
            char_class: normalizers.Replace(Regex(pattern), "")
            for char_class, pattern in _CHAR_CLASS_PATTERNS.items()
        }
        self._max_transitions = max_transitions
        self._forget()

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Replace each special token with a digit, which also counts as one token, and normalize to NFC."""
        if self._specials:
            texts = pc.replace_substring_regex(texts, self._specials, " 0 ")
        to_nfc = normalizers.NFC().normalize_str
        normalized = [
            text if unicodedata.is_normalized("NFC", text) else to_nfc(text)
            for text in texts.to_pylist()
        ]
        return pa.array(normalized, pa.large_string())

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state over its row of code points, in lockstep. Return the final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for code_points in np.ascontiguousarray(chunks.T) if len(states) else ():
            keys = states << _CODE_POINT_BITS | code_points
            transitions = self._transitions.get(keys)
            cache_misses = np.flatnonzero(transitions == IntMap.ABSENT)
            if len(cache_misses):
                new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
                compiled = np.fromiter(map(self._compile, new_keys.tolist()), np.int64)
                self._transitions.add(new_keys, compiled)
                transitions[cache_misses] = compiled[inverse]
            states = transitions >> _COUNT_BITS
            counts += transitions & (1 << _COUNT_BITS) - 1
        return states, counts

    def trim(self, state_id: int) -> int:
        """Clear the transition cache if it exceeds its limit, and return the given state's possibly new ID."""
        state = self._descriptions[state_id]
        if len(self._transitions) > self._max_transitions:
            self._forget()
        return self._number(state)

    def _forget(self) -> None:
        self._transitions = IntMap()
        self._descriptions, self._numbers = [_SPACE], {_SPACE: START}
        self._characters: dict[int, list[tuple[str, str]]] = {}
        self._known_cuts = {"": 1}
        self._last_lengths: dict[str, int] = {}

    def _number(self, state: str) -> int:
        state_id = self._numbers.setdefault(state, len(self._descriptions))
        if state_id == len(self._descriptions):
            self._descriptions.append(state)
        return state_id

    def _compile(self, key: int) -> int:
        state_id, code_point = divmod(key, 1 << _CODE_POINT_BITS)
        state, count = self._descriptions[state_id], 0
        for char_class, char_bytes in self._lower_case(code_point):
            state, emitted = self._step(state[0], state[1:], char_class, char_bytes)
            count += emitted
        return self._number(state) << _COUNT_BITS | count

    def _lower_case(self, code_point: int) -> list[tuple[str, str]]:
        """Lowercase a code point and return the class and UTF-8 bytes of each resulting character."""
        if code_point not in self._characters:
            lowered = normalizers.Lowercase().normalize_str(chr(code_point))
            self._characters[code_point] = [
                (self._kind(char), char.encode().decode("latin-1")) for char in lowered
            ]
        return self._characters[code_point]

    def _kind(self, char: str) -> str:
        return next(
            (
                char_class
                for char_class, normalizer in self._erasers.items()
                if not normalizer.normalize_str(char)
            ),
            _SIGN,
        )

    def _step(
        self, word_class: str, pending: str, char_class: str, char_bytes: str
    ) -> tuple[str, int]:
        """Consume one character and return the next state and the number of tokens finalized."""
        if word_class == _QUOTE:
            candidate = pending + char_bytes
            if candidate in _CONTRACTIONS:
                return _SPACE, self._finish(candidate)
            if any(contraction.startswith(candidate) for contraction in _CONTRACTIONS):
                return _QUOTE + candidate, 0
            if pending == "'":
                return self._step(_SIGN, pending, char_class, char_bytes)
            state, count = self._step(_LETTER, pending[1:], char_class, char_bytes)
            return state, count + self._finish("'")
        if char_class == _SPACE:
            return _SPACE, self._finish(pending)
        if char_class == _NUMBER:
            return _SPACE, self._finish(pending) + self._finish(char_bytes)
        if char_class == word_class:
            return self._settle(word_class, pending + char_bytes)
        return (_QUOTE if char_bytes == "'" else char_class) + char_bytes, self._finish(
            pending
        )

    def _finish(self, pending: str) -> int:
        """Count the tokens in the pending bytes at the end of a word."""
        return (
            self._cuts(pending[:-1] + chr(ord(pending[-1]) + _WORD_END)).bit_count() - 1
            if pending
            else 0
        )

    def _settle(self, word_class: str, pending: str) -> tuple[str, int]:
        """Finalize the tokens that further input cannot change, and return the next state and their count.

        For any continuation, the last pending byte belongs to a token that starts with some suffix of `pending`,
        and the bytes before that suffix tokenize as they would alone. Boundaries common to all such splits are final.
        """
        final_boundaries = -1
        for start in range(len(pending)):
            if pending[start:] in self._beginnings:
                final_boundaries &= self._remembered_cuts(pending[:start])
        return (
            word_class + pending[final_boundaries.bit_length() - 1 :],
            final_boundaries.bit_count() - 1,
        )

    def _remembered_cuts(self, symbols: str) -> int:
        return self._known_cuts.get(symbols) or self._known_cuts.setdefault(
            symbols, self._cuts(symbols)
        )

    def _cuts(self, symbols: str) -> int:
        """Return a bitmask of the token boundaries, including the start and end positions.

        A token sequence is a valid BPE encoding if and only if every adjacent pair is, so only one last token
        is compatible with the boundaries of the preceding symbols.
        """
        for start in range(len(symbols) - 1):
            if symbols[start:] in self._tokens:
                prefix_boundaries = self._remembered_cuts(symbols[:start])
                prev_start = max((prefix_boundaries ^ 1 << start).bit_length() - 1, 0)
                if (
                    self._last_token_length(symbols[prev_start:])
                    == len(symbols) - start
                ):
                    return prefix_boundaries | 1 << len(symbols)
        return self._remembered_cuts(symbols[:-1]) | 1 << len(symbols)

    def _last_token_length(self, symbols: str) -> int:
        if symbols not in self._last_lengths:
            tokens = list(symbols)
            while len(tokens) > 1:
                ranks = [self._ranks.get(pair, math.inf) for pair in pairwise(tokens)]
                merge_idx = ranks.index(min(ranks))
                if ranks[merge_idx] == math.inf:
                    break
                tokens[merge_idx : merge_idx + 2] = [
                    tokens[merge_idx] + tokens[merge_idx + 1]
                ]
            self._last_lengths[symbols] = len(tokens[-1])
        return self._last_lengths[symbols]


def check_supported(config: dict) -> None:
    """Raise ValueError if the transducer cannot reproduce this tokenizer's token counts."""
    model = config["model"]
    if (
        (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or not model.get("end_of_word_suffix")
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "only lower-casing byte-level BPE tokenizers with word ends can be compiled"
        )


def _merge_ranks(model: dict) -> dict[tuple[str, str], int]:
    """Map each BPE merge to its rank. The file encodes printable bytes as themselves and the rest from U+0100 up."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable, 0x100))
    suffix = model["end_of_word_suffix"]

    def decode_token(token: str) -> str:
        decoded = token.removesuffix(suffix).translate(byte_decoder)
        return (
            decoded[:-1] + chr(ord(decoded[-1]) + _WORD_END)
            if token.endswith(suffix)
            else decoded
        )

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {
        (decode_token(left), decode_token(right)): rank
        for rank, (left, right) in enumerate(pairs)
    }
