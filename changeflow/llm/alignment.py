"""Vectorised Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changeflow.llm.arrays import (
    to_list_array,
    to_string_array,
    from_list_array,
    mix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)

MATCH, MISMATCH, GAP = 2, -1, -1


def align(
    passages: np.ndarray,
    passage_offsets: np.ndarray,
    items: np.ndarray,
    item_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage-item pair's best local alignment score, and its start and end positions in the passage.

    The scoring matrices of all pairs are concatenated horizontally and filled row by row, so memory use is linear.
    Each cell is packed as `score * scale + start_column`. Ties go to the alignment with the latest start.
    """
    order = np.argsort(-np.diff(item_offsets), kind="stable")
    item_starts = item_offsets[order]
    item_lengths = np.diff(item_offsets)[order]
    widths = np.diff(passage_offsets)[order] + 1
    pair_offsets = lengths_to_offsets(widths)
    pair_idx = row_indices(pair_offsets)
    col_idx = concat_ranges(0, widths)
    words = np.insert(passages, 0, 0)[passage_offsets[order][pair_idx] + col_idx]

    scale = int(widths.max(initial=1))
    # Adding this bias lets a cumulative maximum extend gaps along a row without crossing into the next pair.
    bias = (
        -GAP * np.arange(len(pair_idx))
        + (MATCH * int(item_lengths.max(initial=0)) + 1) * pair_idx
    ) * scale
    row, best = col_idx.copy(), col_idx.copy()
    for step in range(int(item_lengths.max(initial=0))):
        num_active = np.count_nonzero(item_lengths > step)
        size = pair_offsets[num_active]
        is_match = words[:size] == np.repeat(
            items[item_starts[:num_active] + step], widths[:num_active]
        )
        diagonal = np.roll(row[:size], 1) + np.where(
            is_match, MATCH * scale, MISMATCH * scale
        )
        row = np.maximum(np.maximum(diagonal, row[:size] + GAP * scale), col_idx[:size])
        row[pair_offsets[:num_active]] = 0
        row = np.maximum.accumulate(row + bias[:size]) - bias[:size]
        np.maximum(best[:size], row, out=best[:size])

    pair_maxima = np.maximum.reduceat(best, pair_offsets[:-1])
    ends = np.minimum.reduceat(
        np.where(best == pair_maxima[pair_idx], col_idx, scale), pair_offsets[:-1]
    )
    inverse = np.argsort(order)
    return *np.divmod(pair_maxima[inverse], scale), ends[inverse]


def align_deduplicated(
    passages: np.ndarray,
    passage_offsets: np.ndarray,
    items: np.ndarray,
    item_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the same result as `align`, deduplicating items that differ only in words absent from their passage."""
    inputs = [
        (passages, passage_offsets),
        _trim_to_matching_spans(passages, passage_offsets, items, item_offsets),
    ]
    keys = _factorize_rows(*inputs[0]) << 32 | _factorize_rows(*inputs[1])
    _, unique_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
    distinct_passages, distinct_spans = (
        from_list_array(to_list_array(*ragged).take(unique_idx)) for ragged in inputs
    )
    scores, starts, ends = align(*distinct_passages, *distinct_spans)
    return scores[inverse], starts[inverse], ends[inverse]


def _trim_to_matching_spans(
    passages: np.ndarray,
    passage_offsets: np.ndarray,
    items: np.ndarray,
    item_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Trim words absent from the passage off both ends of each item, and replace those in between with a sentinel.

    Results are unaffected because an optimal alignment starts and ends on a match, and all mismatches cost the same.
    """
    pair_idx = row_indices(item_offsets)
    passage_keys = pa.array(
        mix64(row_indices(passage_offsets)).view(np.int64) ^ passages
    )
    in_passage = pc.is_in(
        mix64(pair_idx).view(np.int64) ^ items, passage_keys
    ).to_numpy(zero_copy_only=False)
    cumsum = lengths_to_offsets(in_passage)
    in_span = (cumsum[1:] > cumsum[item_offsets[:-1]][pair_idx]) & (
        cumsum[:-1] < cumsum[item_offsets[1:]][pair_idx]
    )
    sentinel = passages.min(initial=0) - 1
    return (
        np.where(in_passage, items, sentinel)[in_span],
        lengths_to_offsets(in_span)[item_offsets],
    )


def _factorize_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a ragged array, so that two rows share a code only if they are equal."""
    rows = to_string_array(values.view(np.uint8), offsets * values.itemsize).view(
        pa.binary()
    )
    return rows.dictionary_encode().indices.to_numpy().astype(np.int64)
