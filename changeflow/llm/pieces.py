"""SentencePiece encoding and decoding as shortest paths through a weighted transducer. Neither needs a shuffle."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from changeflow.llm.arrays import to_list_array, from_list_array, row_sums
from changeflow.llm.piece_model import parse_model
from changeflow.llm.piece_transducer import PieceTransducer
from changeflow.llm.tasks import Columns, with_computed_columns, text_or_empty
from changeflow.llm.vocabularies import read_vocabulary

MODEL = "piece_bpe_32k.model"

_ENCODED_SCHEMA = (
    "piece_ids array<int>, n_pieces long, n_byte_pieces long, round_trip boolean"
)

# Each distinct word is encoded once per slice, so larger slices mean less work.
_SLICE_BYTES = 4 << 20


def encode_pieces(docs: DataFrame, text: str = "text", model: str = MODEL) -> DataFrame:
    """Encode each text without truncation, adding `piece_ids`, `n_pieces`, `n_byte_pieces` and `round_trip`.

    The ids match those of the `sentencepiece` library for the file `model`, without BOS and EOS tokens.
    `round_trip` indicates whether decoding the ids reproduces the text. It is true unless normalisation is lossy,
    as it is for a literal `▁`, which decodes to a space.

    Null text is treated as empty and has no pieces. Ties between paths go to the one with the longer last piece.
    Duplicate rows are preserved. Existing output columns are overwritten and all other columns are preserved.
    """
    transducer = _broadcast_transducer(docs, model)

    def encode(texts: pa.Array) -> Columns:
        ids, offsets = transducer.value.encode(texts)
        return {
            "piece_ids": to_list_array(ids, offsets),
            "n_pieces": offsets[1:] - offsets[:-1],
            "n_byte_pieces": row_sums(transducer.value.is_byte.take(ids), offsets),
            "round_trip": pc.equal(transducer.value.decode(ids, offsets), texts),
        }

    return with_computed_columns(
        docs, text_or_empty(text), encode, _ENCODED_SCHEMA, _SLICE_BYTES
    )


def decode_pieces(
    df: DataFrame, ids: str = "piece_ids", model: str = MODEL
) -> DataFrame:
    """Decode each list of piece ids to text, adding or replacing the `decoded` column.

    Null lists, empty lists and control pieces decode to an empty string. A null or out-of-vocabulary id decodes
    to ` ⁇ `, and a byte piece that is not part of a valid UTF-8 sequence decodes to U+FFFD.
    """
    transducer = _broadcast_transducer(df, model)

    def decode(id_lists: pa.Array) -> Columns:
        return {"decoded": transducer.value.decode(*from_list_array(id_lists))}

    return with_computed_columns(df, col(ids), decode, "decoded string")


def _broadcast_transducer(df: DataFrame, model: str) -> Broadcast[PieceTransducer]:
    return df.sparkSession.sparkContext.broadcast(
        _compile_transducer(read_vocabulary(model))
    )


@lru_cache(maxsize=1)
def _compile_transducer(content: bytes) -> PieceTransducer:
    return PieceTransducer(parse_model(content))
