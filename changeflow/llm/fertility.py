"""Quality rules based on tokeniser fertility: text that public vocabularies tokenise abnormally is rarely good prose.

Noise and broken encodings split into short tokens or raw bytes, and spam uses few distinct tokens.
Normal values depend on the language and script, so each has its own band of thresholds. The job is a single pass
with no shuffle, and each document is evaluated independently.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from itertools import chain
from pathlib import PurePath
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    log2,
    sqrt,
    try_divide,
    when,
)

from changeflow.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    row_indices,
)
from changeflow.llm.tasks import (
    LazyValue,
    Columns,
    with_computed_columns,
    text_or_empty,
)
from changeflow.llm.text_statistics import Words, compute_text_statistics
from changeflow.llm.vocabularies import WordTokenCache, read_vocabulary

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    "chars_per_token double, byte_fallback_share double, token_entropy double"
)

# Each distinct word is tokenised once per slice, so larger slices mean less work.
_SLICE_BYTES = 4 << 20

# The standard byte-level BPE pre-tokeniser pattern, for words that are each preceded by exactly one space.
_PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"""
)


class FertilityBand(NamedTuple):
    """Metric thresholds for long prose, averaged over `VOCABULARIES`. Other vocabularies need their own bands."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_fallback_share: float
    min_token_entropy: float


# The `none` and `unassigned` scripts contain no prose. They have no band, so they are always rejected.
SCRIPT_BANDS = {
    "latin": FertilityBand(1.2, 7.0, 0.2, 6.0),
    "cyrillic": FertilityBand(1.2, 6.0, 0.2, 5.5),
    "greek": FertilityBand(0.9, 4.0, 0.3, 4.5),
    "hebrew": FertilityBand(0.8, 4.0, 0.3, 4.5),
    "arabic": FertilityBand(0.8, 4.0, 0.3, 4.5),
    "thai": FertilityBand(0.7, 4.0, 0.4, 4.5),
    "cjk": FertilityBand(0.6, 3.0, 0.5, 6.0),
    "hangul": FertilityBand(0.6, 3.0, 0.5, 5.5),
    "indic": FertilityBand(0.25, 3.0, 1.0, 3.0),
    "other": FertilityBand(0.2, 4.0, 1.0, 3.0),
}

# Languages that the vocabularies cover well can use stricter thresholds than their script's defaults.
LANGUAGE_BANDS = {
    (language, "latin"): FertilityBand(1.8, 7.0, 0.05, 6.0)
    for language in ("de", "en", "es", "fr")
}


def measure_fertility(
    docs: DataFrame, text: str = "text", vocabularies: Sequence[str] = VOCABULARIES
) -> DataFrame:
    """Add metrics computed over the full text of each row. Words are delimited by ASCII whitespace.

    - `n_words`, `word_chars` (code points in words), `n_symbols` (characters among `#*$%&|<>`), and `script`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a word 5-gram that occurs more than once in the text.
    - `chars_per_token`, `byte_fallback_share` (fraction of raw byte tokens) and `token_entropy` (in bits), each
      averaged over `vocabularies`, which are SentencePiece `.model` or `.tiktoken` files. Every word is
      tokenised as if preceded by a space, so text layout has no effect.

    Null text is treated as empty, and all numeric metrics are 0 for text without words. Duplicate rows are kept.
    Existing columns with the names above are overwritten and all others are preserved.
    """
    tokenizers = [
        LazyValue(_READERS[PurePath(path).suffix], read_vocabulary(path))
        for path in vocabularies
    ]
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def compute_metrics(texts: pa.Array) -> Columns:
        words = Words.of(texts)
        stats = compute_text_statistics(texts, words)
        vocab_metrics = [
            _compute_fertility(words, stats["word_chars"], tokenizer.built)
            for tokenizer in broadcast_tokenizers.value
        ]
        return stats | dict(
            zip(
                ("chars_per_token", "byte_fallback_share", "token_entropy"),
                np.mean(vocab_metrics, axis=0),
            )
        )

    return with_computed_columns(
        docs, text_or_empty(text), compute_metrics, _METRICS_SCHEMA, _SLICE_BYTES
    )


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    language: str | None = None,
    vocabularies: Sequence[str] = VOCABULARIES,
    script_bands: Mapping[str, FertilityBand] = SCRIPT_BANDS,
    language_bands: Mapping[tuple[str, str], FertilityBand] = LANGUAGE_BANDS,
) -> DataFrame:
    """Add the columns of `measure_fertility`, plus `base_failed`, `rejection` (the first failed rule) and `kept`.

    `base_failed` flags texts with fewer than `MIN_WORDS` words, including null and empty ones, and texts with
    over `MAX_REPEAT_PERCENT` percent of their words in repeated 5-grams. The rest are checked against the band for
    their (language, script). If the `language` column is not given, is null or has no band, the script's band applies;
    a script without a band is rejected. A language with bands also keeps its byte-fallback threshold (the highest,
    if it has several) in every other script. A metric exactly equal to a threshold passes.

    Thresholds are relaxed for short texts: the standard error of a mean over n words scales as 1 / sqrt(n), and a
    small token count limits the observable entropy.
    """
    script = col("script")
    language_col = col(language).cast("string") if language else lit(None)
    band_rules = [
        ((language_col == lang) & (script == script_name), band)
        for (lang, script_name), band in language_bands.items()
    ]
    band_rules += [
        (script == script_name, band) for script_name, band in script_bands.items()
    ]

    def get_threshold(field: str) -> Column:
        thresholds = [
            when(condition, float(getattr(band, field)))
            for condition, band in band_rules
        ]
        return coalesce(*thresholds, lit(None).cast("double"))

    max_fallback = get_threshold("max_byte_fallback_share")
    for configured_lang in dict.fromkeys(lang for lang, _ in language_bands):
        lang_max_fallback = max(
            band.max_byte_fallback_share
            for (lang, _), band in language_bands.items()
            if lang == configured_lang
        )
        max_fallback = least(
            max_fallback,
            when(language_col == configured_lang, float(lang_max_fallback)),
        )

    too_short = col("n_words") < MIN_WORDS
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    tolerance = try_divide(lit(1), sqrt("n_words"))
    inverse_token_count = try_divide("chars_per_token", "word_chars")
    min_entropy = -log2(
        F.pow(2, -get_threshold("min_token_entropy")) + 2 * inverse_token_count
    )
    rejection = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(get_threshold("min_chars_per_token").isNull(), "no_band")
        .when(col("byte_fallback_share") > max_fallback + tolerance, "byte_fallback")
        .when(
            col("chars_per_token")
            < get_threshold("min_chars_per_token") * (1 - tolerance),
            "short_tokens",
        )
        .when(
            col("chars_per_token")
            > get_threshold("max_chars_per_token") * (1 + tolerance),
            "long_tokens",
        )
        .when(col("token_entropy") < min_entropy, "low_entropy")
    )
    result_columns = {
        "base_failed": too_short | repetitive,
        "rejection": rejection,
        "kept": rejection.isNull(),
    }
    return measure_fertility(docs, text, vocabularies).withColumns(result_columns)


class _PieceVocabulary:
    """A SentencePiece model that falls back to byte pieces for out-of-vocabulary characters."""

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        piece_ids = range(self._model.get_piece_size())
        self.is_fallback = np.array(
            [
                self._model.is_byte(piece_id) or self._model.is_unknown(piece_id)
                for piece_id in piece_ids
            ]
        )
        self.spellings = WordTokenCache(self._encode)

    def _encode(self, words: pa.Array) -> pa.ListArray:
        encoded = self._model.encode(
            words.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        lengths = np.fromiter(map(len, encoded), np.int64)
        return to_list_array(
            np.fromiter(chain.from_iterable(encoded), np.int32),
            lengths_to_offsets(lengths),
        )


class _RankVocabulary:
    """A byte-level BPE vocabulary. Tokens that are not valid UTF-8 on their own count as byte fallback."""

    def __init__(self, content: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "fertility",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._lengths = np.zeros(self._encoding.n_vocab, np.int64)
        self.is_fallback = np.zeros(self._encoding.n_vocab, bool)
        for token, rank in ranks.items():
            self._lengths[rank] = len(token)
            self.is_fallback[rank] = token.decode(errors="ignore").encode() != token
        self.spellings = WordTokenCache(self._encode)

    def _encode(self, words: pa.Array) -> pa.ListArray:
        joined_text = " ".join(["", *words.to_numpy(zero_copy_only=False)])
        tokens = self._encoding.encode_to_numpy(
            joined_text, disallowed_special=()
        ).astype(np.int32)
        word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        return to_list_array(
            tokens,
            np.searchsorted(lengths_to_offsets(self._lengths[tokens]), word_starts),
        )


_READERS = {".model": _PieceVocabulary, ".tiktoken": _RankVocabulary}


def _compute_fertility(
    words: Words,
    char_counts: np.ndarray,
    vocabulary: _PieceVocabulary | _RankVocabulary,
) -> np.ndarray:
    """Compute characters per token, byte-fallback share and token entropy for each text using one vocabulary."""
    tokens, word_offsets = from_list_array(
        vocabulary.spellings.of(words.distinct).take(words.ids)
    )
    doc_offsets = word_offsets[words.offsets]
    n_tokens = np.maximum(np.diff(doc_offsets), 1)

    doc_token_keys, counts = np.unique(
        row_indices(doc_offsets) << 32 | tokens, return_counts=True
    )
    doc_indices = doc_token_keys >> 32
    token_ids = doc_token_keys.astype(np.int32)
    probs = counts / n_tokens[doc_indices]
    fallback_share = np.bincount(
        doc_indices, probs * vocabulary.is_fallback[token_ids], len(n_tokens)
    )
    return np.array(
        [
            char_counts / n_tokens,
            fallback_share,
            np.bincount(doc_indices, -probs * np.log2(probs), len(n_tokens)),
        ]
    )
