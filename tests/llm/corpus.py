"""Synthetic texts and DataFrame helpers for the corpus tests."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka ri to mu sen dal por vi ne lo stra quo".split(),
    "bb": "sch ung ei ach keit zü ber lich en tz ö ge".split(),
    "cc": "жи ра ко ми ста вол ну те пре ды ля бо".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "  leading and\ttrailing\n\nspace \r\n",
    "no\u00a0break\u2003wide\x1cseparator\x85next\x00nul",
    "ÀÉÎ İstanbul ΟΔΟΣ straße e\u0301 \u212b",
    "日本語の文章と한국어 😀👩\u200d👩\u200d👧 \U0010ffff",
    "12345 !!! ### $$$ <a|b> 100% & *",
    "it's we'll THEY'RE 'r 'lx ''s !'s <|endoftext|>x<|startoftext|><|ENDOFTEXT|> <s></s>",
    "same line\nsame line\n \n \nsame line \nother\nsame line",
    "spam " * 300,
    "a" * 3000,
]


def generate_prose(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate text from synthetic words, a few of which are frequent while most are rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def random_texts(fragments: Iterable[str], count: int, max_fragments: int) -> list[str]:
    """Generate texts by concatenating randomly sampled fragments."""
    rng, fragments = random.Random(0), list(fragments)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession,
    texts: list[str | None],
    ids: list[int | None] | None = None,
    **extra_columns: list,
) -> DataFrame:
    """Create a two-partition DataFrame with `doc_id`, `text` and any extra columns."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"doc_id": doc_ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table).repartition(2)


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect rows as dicts sorted by `id_column`, with nulls last."""
    return df.toArrow().sort_by(id_column).to_pylist()


def vocabulary_path(filename: str) -> str:
    """Return the path to a public tokenizer vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
