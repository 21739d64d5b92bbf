"""Test the SentencePiece transducer against the reference library, using a BPE model and its unigram variants."""

from __future__ import annotations

import random
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece

from changeflow.llm.arrays import to_list_array
from changeflow.llm.piece_model import parse_model
from changeflow.llm.piece_transducer import PieceTransducer
from changeflow.llm.pieces import MODEL, decode_pieces, encode_pieces
from changeflow.llm.vocabularies import WordTokenCache, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    random_texts,
)

MODEL_PROTO = read_vocabulary(MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_proto=MODEL_PROTO)
FRAGMENTS = [*"   \n\r\taeinrst.-=*é漢😀𓀀▁", "the", "ing", "tion", "    "]

# Serialized protobuf fields that each override one option when appended to a model file.
AS_UNIGRAM = b"\x12\x02\x18\x01"
WITHOUT_PREFIX = b"\x1a\x02\x18\x00"
SQUEEZING = b"\x1a\x02\x20\x01"
WITH_CHARACTER_MAP = b"\x1a\x03\x12\x01x"


def test_piece_ids_match_reference_tokenizer_and_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 50_000),
        "x" + "a" * 200_000,
        "ratio" * 900,
        " " * 5000 + "x",
        "a▁b",
    ]
    rows = collect_sorted_by_id(
        decode_pieces(encode_pieces(make_documents_df(spark, texts)))
    )
    expected = REFERENCE_TOKENIZER.encode([text or "" for text in texts])
    assert [row["piece_ids"] for row in rows] == expected
    assert [row["n_pieces"] for row in rows] == list(map(len, expected))
    assert [row["n_byte_pieces"] for row in rows] == [
        sum(map(REFERENCE_TOKENIZER.is_byte, ids)) for ids in expected
    ]
    assert [row["decoded"] for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert [row["text"] for row in rows if not row["round_trip"]] == ["a▁b"]


@pytest.mark.parametrize("options", [b"", WITHOUT_PREFIX, SQUEEZING])
def test_bpe_encoding_matches_reference_tokenizer(options):
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=MODEL_PROTO + options)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ]
    texts = [
        *random_texts(FRAGMENTS, 3000, 25),
        *random_texts(pieces, 5000, 5),
        *pieces,
    ]
    encoded = PieceTransducer(parse_model(MODEL_PROTO + options)).encode(
        pa.array(texts)
    )
    assert to_list_array(*encoded).to_pylist() == tokenizer.encode(texts)


def test_unigram_encoding_selects_most_likely_segmentation():
    scores = {
        REFERENCE_TOKENIZER.id_to_piece(piece_id): REFERENCE_TOKENIZER.get_score(
            piece_id
        )
        for piece_id in range(259, 32_000)
    }

    @cache
    def compute_best_score(text: str) -> float:
        prefix_ends = (end for end in range(1, len(text) + 1) if text[:end] in scores)
        return max(
            (
                scores[text[:end]] + compute_best_score(text[end:])
                for end in prefix_ends
            ),
            default=0.0,
        )

    texts = [generate_prose(seed, 8) for seed in range(300)]
    transducer = PieceTransducer(parse_model(MODEL_PROTO + AS_UNIGRAM))
    ids, offsets = transducer.encode(pa.array([f"{text}𓀀" for text in texts]))
    path_scores = [
        sum(map(REFERENCE_TOKENIZER.get_score, path))
        for path in to_list_array(ids, offsets).to_pylist()
    ]
    assert path_scores == [
        compute_best_score(f" {text}".replace(" ", "▁")) for text in texts
    ]
    assert transducer.decode(ids, offsets).to_pylist() == [f"{text}𓀀" for text in texts]


def test_cache_reuses_recent_words_and_retokenizes_evicted_words():
    cache_misses = []

    def tokenize(words: pa.Array) -> pa.ListArray:
        cache_misses.append("".join(words.to_pylist()))
        return pa.array(
            [[ord(word)] for word in cache_misses[-1]], pa.list_(pa.int32())
        )

    token_cache = WordTokenCache(tokenize, capacity=3)
    for words in ("abc", "dc", "ca", "", "bcd"):
        assert token_cache.of(
            pa.array(list(words), pa.string())
        ).flatten().to_pylist() == list(map(ord, words))
    assert cache_misses == ["abc", "d", "b"]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(0)
    valid_ids = [
        [],
        [1, 272, 2],
        *([272, *rng.choices(range(400), k=12)] for _ in range(200)),
    ]
    invalid_ids = [None, [272, None, -5, 32_000]]
    rows = collect_sorted_by_id(
        decode_pieces(
            spark.createDataFrame(
                enumerate(valid_ids + invalid_ids), "doc_id long, piece_ids array<int>"
            )
        )
    )
    assert [row["decoded"] for row in rows] == [
        *map(REFERENCE_TOKENIZER.decode, valid_ids),
        "",
        "the ⁇  ⁇  ⁇ ",
    ]


def test_rejects_model_with_unsupported_character_map():
    with pytest.raises(ValueError, match="character map"):
        parse_model(MODEL_PROTO + WITH_CHARACTER_MAP)
