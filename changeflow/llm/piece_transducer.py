"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

The transducer is the composition of four parts, with weights in the tropical semiring (add along a path, take
the minimum over paths):

1. The normaliser adds the dummy prefix, removes extra spaces if the model requires it, and maps a space to `▁`.
2. The lexicon is the closure of a trie of the pieces. The weight of a piece is its negated score.
3. The byte fallback has an arc for each out-of-vocabulary character, which emits its UTF-8 bytes.
4. For a BPE model, a grammar gives two adjacent pieces weight 0 if merging their characters yields exactly that
   pair, and infinity otherwise. Exactly one path then has a finite weight, and it is the BPE segmentation.

An input is composed with the first three parts to form a lattice. The grammar is applied lazily during the lattice
search, so only reachable pairs are evaluated.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changeflow.llm.arrays import (
    GOLDEN_RATIO_64,
    IntMap,
    to_list_array,
    to_string_array,
    code_points,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    utf8_bytes,
)
from changeflow.llm.piece_model import BYTE, NORMAL, UNKNOWN, Piece, PieceModel
from changeflow.llm.vocabularies import WordTokenCache

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "

# Added to the weight of the rarest piece to get the weight of a fallback arc.
_FALLBACK_PENALTY = 10.0

_ROOT = 0
_LABEL_BITS = 21
_CACHE_BITS = 19
_BYTES_PER_SEARCH = 1 << 17

# Beyond this many characters, too few segments remain for vectorization to pay off.
_VECTORIZED_STEPS = 2048


class PieceTransducer:
    """A compiled SentencePiece model. Its size stays bounded regardless of the input it encodes."""

    def __init__(self, model: PieceModel) -> None:
        self._adds_prefix = model.adds_prefix
        self._squeezes_spaces = model.squeezes_spaces
        kinds = np.array([piece.kind for piece in model.pieces])
        self._surfaces = pa.array(list(map(_surface_bytes, model.pieces)), pa.binary())
        self._opens_word = np.array(
            [piece.text.startswith(SPACE_MARK) for piece in model.pieces]
        )
        self._fallback = int(np.argmax(kinds == UNKNOWN))
        self.is_byte = kinds == BYTE
        self._byte_ids = np.zeros(256, np.int32)
        self._byte_ids[utf8_bytes(self._surfaces.filter(self.is_byte))[0]] = (
            np.flatnonzero(self.is_byte)
        )

        self._lengths = np.where(
            kinds == NORMAL, [len(piece.text) for piece in model.pieces], 1
        )
        self._weights = -np.array([piece.score for piece in model.pieces])
        self._weights[self._fallback] = self._weights.max() + _FALLBACK_PENALTY

        normal_ids = np.flatnonzero(kinds == NORMAL).tolist()
        ids = {
            model.pieces[piece_id].text.replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        if not set("".join(ids)) <= set(ids) or any(
            " " in text.lstrip(" ") for text in ids
        ):
            raise ValueError(
                "pieces must not span words, and each of their characters must be a piece"
            )
        self._grammar = _MergeGrammar(ids, self._weights) if model.merges else None
        self._trie, self._outputs = _build_trie(
            self._grammar.reachable if self._grammar else ids
        )
        self._joined = IntMap(
            {
                _label(ord(left), ord(right)): 0
                for text in ids
                for left, right in pairwise(text)
            }
        )
        self._spellings = WordTokenCache(self._spell)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids and their per-text offsets. Each distinct word is encoded once."""
        words, text_offsets = _split_words(self._normalize(texts))
        words = words.dictionary_encode()
        ids, word_offsets = from_list_array(
            self._spellings.of(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[text_offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of piece ids to text by inverting the transducer."""
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._fallback
        ).astype(np.int32, copy=False)
        data, piece_offsets = utf8_bytes(self._surfaces.take(ids))
        text_offsets = piece_offsets[offsets]
        if self._adds_prefix or self._squeezes_spaces:
            text_starts = text_offsets[:-1][np.diff(text_offsets) > 0]
            prefixes = text_starts[
                self._opens_word[
                    ids[np.searchsorted(piece_offsets, text_starts, "right") - 1]
                ]
            ]
            data = np.delete(data, prefixes)
            text_offsets = text_offsets - np.searchsorted(prefixes, text_offsets)
        return _replace_invalid_utf8(to_string_array(data, text_offsets))

    def _normalize(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        if self._squeezes_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                f" {SPACE_MARK}",
            )
        if self._adds_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return pc.replace_substring_regex(texts, SPACE_MARK, " ")

    def _spell(self, words: pa.Array) -> pa.ListArray:
        chunks = iter_slices(pc.binary_length(words).to_numpy(), _BYTES_PER_SEARCH)
        return pa.concat_arrays([self._transduce(words[chunk]) for chunk in chunks])

    def _transduce(self, words: pa.Array) -> pa.ListArray:
        """Return the output labels along the shortest path of each word."""
        chars, word_offsets = code_points(words)
        path_pieces = self._shortest_paths(chars, word_offsets)
        ends = np.flatnonzero(path_pieces != IntMap.ABSENT)
        arcs = path_pieces[ends]

        oov = np.flatnonzero(arcs == self._fallback)
        oov_bytes, char_offsets = utf8_bytes(
            pa.array(list(map(chr, chars[ends[oov] - 1].tolist())), pa.string())
        )
        id_counts = np.ones(len(arcs), np.int64)
        id_counts[oov] = np.diff(char_offsets)
        ids = np.repeat(arcs, id_counts).astype(np.int32)
        arc_offsets = lengths_to_offsets(id_counts)
        ids[concat_ranges(arc_offsets[oov], id_counts[oov])] = self._byte_ids[oov_bytes]
        return to_list_array(
            ids, arc_offsets[np.searchsorted(ends, word_offsets, "right")]
        )

    def _shortest_paths(
        self, chars: np.ndarray, word_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the shortest-path piece that ends at each position, or `IntMap.ABSENT` if there is none.

        Every path has a boundary between two characters that are never adjacent in a piece. The segments between
        these boundaries are searched in lockstep, one character at a time.
        """
        is_split = np.ones(len(chars) + 1, bool)
        is_split[1:-1] = (
            self._joined.get(_label(chars[:-1].astype(np.int64), chars[1:]))
            == IntMap.ABSENT
        )
        is_split[word_offsets] = True
        split_points = np.flatnonzero(is_split)
        ends, pieces = self._compose(chars, is_split)

        arc_steps = np.minimum(
            concat_ranges(0, np.diff(split_points)), _VECTORIZED_STEPS
        ).astype(np.uint16)[ends - 1]
        order = np.argsort(arc_steps, kind="stable")
        distance = np.full(len(is_split), np.inf)
        best_piece = np.full(len(is_split), self._fallback)
        for step, arcs in enumerate(
            np.split(order, np.cumsum(np.bincount(arc_steps))[:-1])
        ):
            relax = (
                self._relax_at_once if step < _VECTORIZED_STEPS else self._relax_in_turn
            )
            relax(ends[arcs], pieces[arcs], is_split, distance, best_piece)

        path_pieces = np.full(len(is_split), IntMap.ABSENT)
        ends = split_points[1:]
        while len(ends):
            path_pieces[ends] = pieces = best_piece[ends]
            ends = ends - self._lengths[pieces]
            ends = ends[~is_split[ends]]
        return path_pieces

    def _compose(
        self, chars: np.ndarray, is_split: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the lattice and return the end position and piece id of every arc, longest pieces first."""
        ends = np.arange(len(chars))
        nodes = np.full(len(chars), _ROOT)
        matches = []
        while len(ends):
            nodes = self._trie.get(_label(nodes, chars[ends]))
            ends = ends + 1
            pieces = self._outputs[nodes]
            if not matches:
                pieces[pieces == IntMap.ABSENT] = self._fallback
            arcs = np.flatnonzero(pieces != IntMap.ABSENT)
            matches.append((ends[arcs], pieces[arcs]))
            active = np.flatnonzero((nodes != IntMap.ABSENT) & ~is_split[ends])
            ends, nodes = ends[active], nodes[active]
        return tuple(map(np.concatenate, zip(*reversed(matches))))

    def _relax_at_once(
        self,
        ends: np.ndarray,
        pieces: np.ndarray,
        is_split: np.ndarray,
        distance: np.ndarray,
        best_piece: np.ndarray,
    ) -> None:
        """Relax a batch of arcs, updating each end's `distance` from its segment start and its `best_piece` in place.

        One piece per position is enough: without a grammar the previous piece does not affect later arcs, and with
        a grammar only one piece can reach each position.
        """
        starts = ends - self._lengths[pieces]
        interior = np.flatnonzero(~is_split[starts])
        weights = self._weights[pieces]
        starts = starts[interior]
        weights[interior] += distance[starts]
        if self._grammar:
            weights[
                interior[self._grammar.forbids(best_piece[starts], pieces[interior])]
            ] = np.inf
        np.minimum.at(distance, ends, weights)
        # Longer pieces come first and the last write wins, so reverse to break ties in favour of the longest.
        best_arcs = np.flatnonzero(weights == distance[ends])[::-1]
        best_piece[ends[best_arcs]] = pieces[best_arcs]

    def _relax_in_turn(
        self,
        ends: np.ndarray,
        pieces: np.ndarray,
        is_split: np.ndarray,
        distance: np.ndarray,
        best_piece: np.ndarray,
    ) -> None:
        """Like `_relax_at_once`, but sequential, for the interdependent arcs in the tail of a long segment."""
        forbids = cache(
            lambda *pair: self._grammar
            and self._grammar.forbids(*np.array(pair)[:, None])[0]
        )
        order = np.argsort(ends, kind="stable")
        columns = (ends - self._lengths[pieces], ends, pieces, self._weights[pieces])
        distance = memoryview(distance)
        best_piece = memoryview(best_piece)
        for start, end, piece, weight in zip(
            *(memoryview(column[order]) for column in columns)
        ):
            if distance[start] + weight < distance[end] and not forbids(
                best_piece[start], piece
            ):
                distance[end], best_piece[end] = distance[start] + weight, piece


class _MergeGrammar:
    """Determines whether two pieces can be adjacent under BPE by replaying the merges that built them."""

    def __init__(self, ids: dict[str, int], weights: np.ndarray) -> None:
        self._weights = np.append(weights, np.inf)
        splits = ((text[:i], text[i:]) for text in ids for i in range(1, len(text)))
        self._merged = IntMap(
            {
                _label(ids[a], ids[b]): ids[a + b]
                for a, b in splits
                if a in ids and b in ids
            }
        )

        # Indexed by piece and merge step: the first and last symbols, and the weight of the next merge.
        shape = (len(weights), max(map(len, ids)))
        self._first, self._last = (np.indices(shape, np.int32)[0] for _ in range(2))
        self._next = np.full(shape, np.inf, np.float32)
        self.reachable = {}
        weight_by_text = dict(zip(ids, weights[list(ids.values())].tolist()))
        for text, piece in ids.items():
            symbols = list(text)
            for step in range(len(text) - 1):
                merge_weights = [
                    weight_by_text.get(left + right, np.inf)
                    for left, right in pairwise(symbols)
                ]
                best_idx = merge_weights.index(min(merge_weights))
                if merge_weights[best_idx] == np.inf:
                    break
                self._first[piece, step], self._last[piece, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                self._next[piece, step] = merge_weights[best_idx]
                symbols[best_idx : best_idx + 2] = [
                    symbols[best_idx] + symbols[best_idx + 1]
                ]
            else:
                self.reachable[text] = piece
        self._recent = np.full(1 << _CACHE_BITS, IntMap.ABSENT)

    def forbids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether a merge would cross the boundary between each pair of pieces. Recent results are cached."""
        pairs = _label(left, right)
        slots = (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _CACHE_BITS).view(
            np.int64
        )
        cached = self._recent[slots]
        misses = np.flatnonzero(cached >> 1 != pairs)
        if len(misses):
            self._recent[slots[misses]] = cached[misses] = pairs[
                misses
            ] << 1 | self._replay(left[misses], right[misses])
        return (cached & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay merges, lowest weight first and leftmost on ties, until one crosses the boundary or none remain."""
        forbidden = np.zeros(len(left), bool)
        pair_idx = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), np.int64)
        while len(pair_idx):
            boundary_pair = _label(
                self._last[left, left_step].astype(np.int64),
                self._first[right, right_step],
            )
            boundary_weight = self._weights[self._merged.get(boundary_pair)]
            left_weight = self._next[left, left_step]
            right_weight = self._next[right, right_step]
            forbidden[pair_idx] = crosses = (boundary_weight < left_weight) & (
                boundary_weight <= right_weight
            )
            left_step = left_step + (left_weight <= right_weight)
            right_step = right_step + (left_weight > right_weight)
            active = np.flatnonzero(
                ~crosses & (np.minimum(left_weight, right_weight) < np.inf)
            )
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            left_step = left_step[active]
            right_step = right_step[active]
        return forbidden


def _label(high: np.ndarray | int, low: np.ndarray | int) -> np.ndarray | int:
    return high << _LABEL_BITS | low


def _build_trie(ids: dict[str, int]) -> tuple[IntMap, np.ndarray]:
    """Return the (node, character) transitions and each node's piece id. The last entry is a missing-node sentinel."""
    transitions, terminals = {}, {}
    for text, piece in ids.items():
        node = _ROOT
        for character in text:
            node = transitions.setdefault(
                _label(node, ord(character)), len(transitions) + 1
            )
        terminals[node] = piece
    outputs = np.full(len(transitions) + 2, IntMap.ABSENT)
    outputs[list(terminals)] = list(terminals.values())
    return IntMap(transitions), outputs


def _surface_bytes(piece: Piece) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    return (
        {NORMAL: piece.text.replace(SPACE_MARK, " "), UNKNOWN: UNKNOWN_SURFACE}
        .get(piece.kind, "")
        .encode()
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces. Return the words and their per-text offsets."""
    data, text_offsets = utf8_bytes(texts)
    is_space = data == ord(" ")
    is_word_start = np.ones(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] > is_space[:-1]
    is_word_start[text_offsets] = True
    starts = np.flatnonzero(is_word_start)
    return to_string_array(data, starts), np.searchsorted(starts, text_offsets)


def _replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace each invalid UTF-8 byte with U+FFFD."""
    try:
        texts.validate(full=True)
        return texts
    except pa.ArrowInvalid:
        escaped = (
            raw.decode(errors="surrogateescape")
            for raw in texts.view(pa.binary()).to_pylist()
        )
        return pa.array([re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped])
