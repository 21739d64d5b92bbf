"""Test quality metrics against Python reference implementations and tokenizer libraries, and each rejection reason."""

from __future__ import annotations

import base64
import math
import random
from collections import Counter

import pytest
import sentencepiece
import tiktoken

from changeflow.llm.fertility import (
    SCRIPT_BANDS,
    VOCABULARIES,
    apply_quality_rules,
    measure_fertility,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    random_texts,
    vocabulary_path,
    words_of,
)
from tests.llm.paragraphs import PARAGRAPHS

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentences written for this test.
SAMPLE_TEXTS = {
    (
        "en",
        "latin",
    ): "The ferry left the harbour shortly after dawn, and most passengers went below for coffee.",
    (
        "de",
        "latin",
    ): "Die Fähre verließ den Hafen kurz nach Sonnenaufgang, und die Gäste suchten unten nach Kaffee.",
    (
        "vi",
        "latin",
    ): "Chiếc phà rời bến ngay sau bình minh, và hầu hết hành khách đi xuống dưới để tìm cà phê.",
    (
        "ru",
        "cyrillic",
    ): "Паром вышел из гавани вскоре после рассвета, и почти все пассажиры спустились вниз за кофе.",
    (
        "el",
        "greek",
    ): "Το πλοίο έφυγε από το λιμάνι λίγο μετά την αυγή και οι περισσότεροι επιβάτες κατέβηκαν για καφέ.",
    (
        "ar",
        "arabic",
    ): "غادرت السفينة الميناء بعد الفجر بقليل ونزل معظم الركاب إلى الأسفل بحثا عن القهوة.",
    (
        "hi",
        "indic",
    ): "नाव सुबह होते ही बंदरगाह से चल पड़ी और ज़्यादातर यात्री चाय की तलाश में नीचे चले गए।",
    (
        "ko",
        "hangul",
    ): "배는 해가 뜬 직후에 항구를 떠났고 대부분의 승객은 커피를 찾으러 아래로 내려갔다.",
}


def plain_counts(text: str | None) -> dict[str, int]:
    words = words_of(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def reference_fertility(
    text: str, tokens: list[int], fallback_count: int
) -> list[float]:
    probabilities = [count / len(tokens) for count in Counter(tokens).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return [
        sum(map(len, words_of(text))) / len(tokens),
        fallback_count / len(tokens),
        entropy,
    ]


def test_counts_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 60_000),
        *random_texts(["a ", "b ", "é#\n", "\n", " "], 200, 40),
    ]
    rows = collect_sorted_by_id(measure_fertility(make_documents_df(spark, texts)))
    assert [{name: row[name] for name in plain_counts("")} for row in rows] == list(
        map(plain_counts, texts)
    )


def test_fertility_matches_mean_of_reference_tokenizers(spark):
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path(VOCABULARIES[0])
    )
    with open(vocabulary_path(VOCABULARIES[1]), "rb") as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    bpe_tokenizer = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row in collect_sorted_by_id(
        measure_fertility(
            make_documents_df(spark, [*SAMPLE_TEXTS.values(), "𓀀𓀁 it's 2026"])
        )
    ):
        text = row["text"]
        sp_ids, bpe_ids = sp_tokenizer.encode(text), bpe_tokenizer.encode_ordinary(
            f" {text}"
        )
        sp_metrics = reference_fertility(
            text, sp_ids, sum(map(sp_tokenizer.is_byte, sp_ids))
        )
        bpe_metrics = reference_fertility(
            text,
            bpe_ids,
            sum("\ufffd" in bpe_tokenizer.decode([token]) for token in bpe_ids),
        )
        actual = [
            row["chars_per_token"],
            row["byte_fallback_share"],
            row["token_entropy"],
        ]
        assert actual == pytest.approx(
            [(a + b) / 2 for a, b in zip(sp_metrics, bpe_metrics)]
        )


def test_keeps_prose_in_every_script(spark):
    docs = make_documents_df(
        spark,
        list(SAMPLE_TEXTS.values()),
        lang=[language for language, _ in SAMPLE_TEXTS],
    )
    rows = collect_sorted_by_id(apply_quality_rules(docs, language="lang"))
    assert [(row["lang"], row["script"], row["rejection"]) for row in rows] == [
        (*key, None) for key in SAMPLE_TEXTS
    ]


def test_every_script_band_keeps_a_paragraph_of_unknown_language(spark):
    rows = collect_sorted_by_id(
        apply_quality_rules(make_documents_df(spark, [text for _, text in PARAGRAPHS]))
    )
    assert [(row["script"], row["rejection"]) for row in rows] == [
        (script, None) for script, _ in PARAGRAPHS
    ]
    assert {row["script"] for row in rows} == set(SCRIPT_BANDS)


def test_low_quality_texts_get_expected_rejection_reasons(spark):
    rng = random.Random(0)

    def generate_noise(alphabet: list[str] | str, word_length: int) -> str:
        return " ".join(
            "".join(rng.choices(alphabet, k=word_length)) for _ in range(400)
        )

    # Synthetic, deliberately low-quality texts.
    encoded_text = generate_noise(
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 12
    )
    long_words = "international responsibility administration infrastructure communication opportunities environmental"
    long_words += " organizations relationships understanding characteristics"
    long_words += " representatives transportation significantly"
    cases = [
        (None, "en", "too_short"),
        ("one two three four five six seven eight nine", "en", "too_short"),
        ("buy these cheap pills now " * 9, "en", "repetitive"),
        (generate_noise("0123456789", 4), "en", "no_band"),
        (generate_noise("ǅǈǋǲȸȹɀɂɇɉɋɍɏ", 4), "en", "byte_fallback"),
        (encoded_text, "en", "short_tokens"),
        (encoded_text, None, None),
        (generate_noise(long_words.split(), 1), "en", "long_tokens"),
        (
            generate_noise(
                "red blue green cheap shoes hats best sale free new top buy".split(), 1
            ),
            "en",
            "low_entropy",
        ),
    ]
    texts, languages, reasons = map(list, zip(*cases))
    rows = collect_sorted_by_id(
        apply_quality_rules(
            make_documents_df(spark, texts, lang=languages), language="lang"
        )
    )
    assert [row["rejection"] for row in rows] == reasons
    assert [row["kept"] for row in rows] == [reason is None for reason in reasons]
    assert [row["base_failed"] for row in rows] == [
        reason in ("too_short", "repetitive") for reason in reasons
    ]


def generate_garbled_text(min_code_point: int, max_code_point: int) -> str:
    """Generate deliberately garbled text from an inclusive range of code points."""
    rng = random.Random(0)
    return " ".join(
        "".join(chr(rng.randint(min_code_point, max_code_point)) for _ in range(5))
        for _ in range(400)
    )


def test_rejects_private_use_and_unassigned_characters_unless_isolated(spark):
    code_point_ranges = [
        (0xE000, 0xF8FF),
        (0xF0000, 0xFFFFD),
        (0x40000, 0x4FFFF),
        (0x0DF5, 0x0DFF),
    ]
    garbled_texts = [generate_garbled_text(*bounds) for bounds in code_point_ranges]
    # Valid paragraphs, each with one private-use character deliberately inserted.
    mostly_valid_texts = [f"{text[:3]}\ue000{text[3:]}" for _, text in PARAGRAPHS]
    rows = collect_sorted_by_id(
        apply_quality_rules(
            make_documents_df(spark, garbled_texts + mostly_valid_texts)
        )
    )
    expected = [("unassigned", False)] * len(garbled_texts) + [
        (script, True) for script, _ in PARAGRAPHS
    ]
    assert [(row["script"], row["kept"]) for row in rows] == expected


def test_known_language_byte_fallback_limit_applies_in_any_script(spark):
    docs = make_documents_df(
        spark, [generate_garbled_text(0xA000, 0xA48C)] * 3, lang=["en", "ii", None]
    )
    rows = collect_sorted_by_id(apply_quality_rules(docs, language="lang"))
    assert [row["rejection"] for row in rows] == ["byte_fallback", None, None]
