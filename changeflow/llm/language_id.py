"""Word-level language identification with support for code-switched text.

The model is trained on single-label documents: short snippets sampled from anywhere in their texts are concatenated
into mixed-language sequences. The model has a fixed size, so it is broadcast and inference is one pass with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from changeflow.llm import crf
from changeflow.llm.arrays import to_list_array, row_indices
from changeflow.llm.selection import sample_by_hash
from changeflow.llm.tasks import (
    Columns,
    with_computed_columns,
    map_slices,
    text_or_empty,
)
from changeflow.llm.words import Tokens, tokenize
from changeflow.plans.skew import lookup_join

UNDETERMINED = "und"

# Together with `docs_per_language`, these three limits bound the training data collected to the driver.
MAX_LANGUAGES = 256
RUNS_PER_DOCUMENT = 16
RUN_CHARACTERS = 96

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"

# Size budget for one inference slice, as text bytes times number of languages.
_SLICE_CELLS = 12 << 20


def train_language_model(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    docs_per_language: int = 500,
) -> crf.LanguageModel:
    """Fit a model on up to `docs_per_language` documents per label, sampled by key hash.

    Rows with a null key, a null label or no letters are ignored, and duplicate texts count once. With no examples, the
    model has no languages. More than `MAX_LANGUAGES` labels raises `ValueError`. Row order does not affect the result.
    """
    labelled = docs.select(
        col(key).alias("key"),
        col(label).cast("string").alias("lang"),
        text_or_empty(text).alias("text"),
    ).dropna(subset=["key", "lang"])
    sampled_keys = sample_by_hash(
        labelled.select("key", "lang"), "key", docs_per_language, col("lang")
    )
    if sampled_keys.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    sample = lookup_join(labelled, sampled_keys, ["key", "lang"], ["text"], "left_semi")
    sample = sample.groupBy("key", "lang").agg(F.max("text").alias("text"))

    snippets = map_slices(
        sample.withColumn("seed", crc32("text")),
        "text",
        _sample_runs,
        "lang string, run string",
    )
    snippets = (
        snippets.distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("run", "ascending")])
    )
    labels = snippets["lang"].combine_chunks().dictionary_encode()
    return crf.fit(
        snippets["run"].combine_chunks(),
        labels.indices.to_numpy(),
        labels.dictionary.to_pylist(),
    )


def identify_languages(
    docs: DataFrame, model: crf.LanguageModel, text: str = "text"
) -> DataFrame:
    """Predict the language of every word and add the `lang_pred`, `score` and `spans` columns.

    Each text is labelled as one sequence, regardless of length. `lang_pred` is the language with the largest expected
    fraction of the words, with ties broken by name, and `score` is that fraction. Each span has the `lang` and the
    `start` and `end` (zero-based code point offsets) of consecutive words in the same language.

    Null texts and texts without letters get `und`, a score of 0 and no spans, as do all texts if the model has no
    languages. Duplicate rows are kept. Existing columns with these three names are overwritten; others are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = _SLICE_CELLS // max(len(model.languages), 4)
    return with_computed_columns(
        docs,
        text_or_empty(text),
        lambda texts: _label(texts, broadcast_model.value),
        _PREDICTION_SCHEMA,
        slice_bytes,
    )


def _sample_runs(batch: pa.RecordBatch) -> Columns:
    """Sample snippets of random length from each document, starting at random words."""
    tokens = tokenize(batch["text"], numbers=False)
    languages = []
    snippets = []
    for doc_index, row in enumerate(batch.to_pylist()):
        word_slice = slice(*tokens.offsets[doc_index : doc_index + 2])
        starts, ends = (
            positions[word_slice] - tokens.text_starts[doc_index]
            for positions in (tokens.starts, tokens.ends)
        )
        rng = np.random.default_rng(row["seed"])
        for first_word in rng.permutation(len(starts))[:RUNS_PER_DOCUMENT]:
            last_word = max(
                np.searchsorted(
                    ends, starts[first_word] + rng.integers(RUN_CHARACTERS), "right"
                )
                - 1,
                first_word,
            )
            snippet = row["text"][
                starts[first_word] : min(
                    ends[last_word], starts[first_word] + RUN_CHARACTERS
                )
            ]
            if any(map(str.isalpha, snippet)):
                languages.append(row["lang"])
                snippets.append(snippet)
    return {
        "lang": pa.array(languages, pa.string()),
        "run": pa.array(snippets, pa.string()),
    }


def _label(texts: pa.Array, model: crf.LanguageModel) -> Columns:
    tokens = tokenize(
        texts if model.languages else pa.repeat("", len(texts)), numbers=False
    )
    languages = pa.array([UNDETERMINED, *model.languages])
    doc_indices = row_indices(tokens.offsets)
    marginals = model.marginals(tokens) if len(doc_indices) else np.zeros((1, 0))
    # The leading row of zeros represents `und` and is the argmax only for texts without words.
    expected_counts = np.array(
        [
            np.zeros(len(texts)),
            *(np.bincount(doc_indices, probs, len(texts)) for probs in marginals),
        ]
    )
    return {
        "lang_pred": languages.take(expected_counts.argmax(axis=0)),
        "score": np.minimum(
            expected_counts.max(axis=0) / np.maximum(np.diff(tokens.offsets), 1), 1.0
        ),
        "spans": _build_spans(
            tokens, doc_indices, languages[1:], marginals.argmax(axis=0)
        ),
    }


def _build_spans(
    tokens: Tokens, doc_indices: np.ndarray, languages: pa.Array, labels: np.ndarray
) -> pa.Array:
    first_words = np.flatnonzero(
        np.diff(labels, prepend=-1) | np.diff(doc_indices, prepend=-1)
    )
    last_words = np.append(first_words, len(labels))[1:] - 1
    text_starts = tokens.text_starts[doc_indices[first_words]]
    fields = [
        languages.take(labels[first_words]),
        tokens.starts[first_words] - text_starts,
        tokens.ends[last_words] - text_starts,
    ]
    spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    return to_list_array(spans, np.searchsorted(first_words, tokens.offsets))
