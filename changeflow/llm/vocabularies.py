"""Vocabulary files for public tokenizers. They are read once and broadcast, so executors need no local copy."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FOLDER_VARIABLE = "TOKENIZER_DIR"

# Caps the size of operator broadcasts; far larger than any published vocabulary.
MAX_VOCABULARY_BYTES = 64 << 20


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file. Relative paths are resolved against `TOKENIZER_DIR`, if set."""
    file = Path(os.environ.get(FOLDER_VARIABLE, ""), path)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    return file.read_bytes()


class WordTokenCache:
    """Per-worker LRU cache of token ids by word. Most words in a batch have already appeared in earlier batches."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = 1 << 18
    ) -> None:
        self._spell, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct words, encoding only the cache misses."""
        words = words.cast(pa.string())
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_token_ids = (
            [self._spell(words.take(miss_indices))] if len(miss_indices) else []
        )
        token_ids = pa.concat_arrays([self._ids, *new_token_ids]).take(cache_indices)

        self._words = pa.concat_arrays([words, self._words.filter(batch_indices < 0)])[
            : self._capacity
        ]
        self._ids = pa.concat_arrays([token_ids, self._ids.filter(batch_indices < 0)])[
            : self._capacity
        ]
        return token_ids
