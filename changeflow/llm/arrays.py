"""Ragged arrays and hashing for work inside tasks. Row `i` of a ragged array is `values[offsets[i]:offsets[i + 1]]`."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2 ** 64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows that have these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(len(numbers))
    return numbers


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of integers or flags; 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def iter_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows whose sizes add up to `limit` at most. A larger row stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of an Arrow array of lists. A null list is empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Ragged UTF-8 bytes as an Arrow array of strings, without copying or checking them."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings that are not null."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, positions, data = strings.buffers()
    offsets = np.frombuffer(positions, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points and offsets of strings that are not null."""
    points = np.frombuffer(
        str(utf8_bytes(strings)[0].data, "utf-8").encode("utf-32-le"), np.uint32
    )
    return points, lengths_to_offsets(pc.utf8_length(strings).to_numpy())


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers, in which every bit depends on every other."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first position of every run of `length` values within a row."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    combined = np.full(max(len(hashes) - length + 1, 0), length, np.uint64)
    for step in range(length):
        combined *= GOLDEN_RATIO_64
        combined += hashes[step : step + len(combined)]
    return mix64(combined[starts]), starts


class IntMap:
    """A growing map between non-negative 64-bit integers that answers for a whole array of keys at once."""

    ABSENT = -1

    def __init__(self, entries: dict[int, int] | None = None) -> None:
        self._allocate(10)
        if entries:
            self.add(
                np.fromiter(entries, np.int64), np.fromiter(entries.values(), np.int64)
            )

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or `ABSENT`."""
        slots = self._home(keys)
        found, values = self._slots.take(slots, axis=0).T
        waiting = np.flatnonzero((found != keys) & (found != self.ABSENT))
        slots = slots[waiting]
        while len(waiting):
            slots += 1
            found, values[waiting] = self._slots.take(slots, axis=0, mode="wrap").T
            taken = (found != keys[waiting]) & (found != self.ABSENT)
            waiting, slots = waiting[taken], slots[taken]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store keys that are distinct and new."""
        if 2 * (self._size + len(keys)) > len(self._slots):
            stored = self._slots[self._slots[:, 0] != self.ABSENT]
            self._allocate((3 * (self._size + len(keys))).bit_length())
            self.add(*stored.T)
        self._size += len(keys)
        entries = np.column_stack([keys, values])
        slots = self._home(keys)
        while len(slots):
            free = self._slots[slots, 0] == self.ABSENT
            self._slots[slots[free]] = entries[free]
            displaced = self._slots[slots, 0] != entries[:, 0]
            entries = entries[displaced]
            slots = (slots[displaced] + 1) % len(self._slots)

    def _allocate(self, bits: int) -> None:
        self._bits, self._size = bits, 0
        self._slots = np.full((1 << bits, 2), self.ABSENT, np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.view(np.uint64) * GOLDEN_RATIO_64
        spread ^= spread >> 32
        spread *= GOLDEN_RATIO_64
        spread >>= 64 - self._bits
        return spread.view(np.int64)
