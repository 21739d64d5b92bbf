"""Render conversations with a chat template and validate by round trip that no turn was injected or dropped.

The grammar is `(turn_open role role_close text turn_close)*`, where a role or text contains no control string.
Each conversation is rendered unescaped, parsed back and compared with its source. On a mismatch, it is rendered
again at the next escape level. Only built-in Spark functions are used, and the turns are shuffled once.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from changeflow.llm.tasks import text_or_empty
from changeflow.plans.reuse import with_pushdown_barrier
from changeflow.plans.skew import lookup_join

TURNS_PER_PART = 256

# Characters are escaped as numeric entities, e.g. `&#60;`.
_ENTITY_PREFIX = "&#"
_UNESCAPED, _CONTROLS, _CONTROLS_AND_ENTITIES = _ESCAPE_LEVELS = range(3)

_SPANS_SCHEMA = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn. Each starts with one of the `controls`, which content must never contain."""

    turn_open: str
    role_close: str
    turn_close: str
    controls: tuple[str, ...]
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(
            marker.startswith(self.controls)
            for marker in (self.turn_open, self.role_close, self.turn_close)
        ):
            raise ValueError("every marker must start with a control string")
        if any(
            not control or re.search(r"[&#;\d]", control) for control in self.controls
        ):
            raise ValueError(
                "a control string must not be empty or hold a character that escapes are made of"
            )
        if any(
            other[0] in control[1:]
            for control, other in product(self.controls, repeat=2)
        ):
            raise ValueError(
                "the first character of a control string must not occur inside one"
            )


INSTRUCTION_TEMPLATE = ChatTemplate(
    "<s>[INST]", "[/INST]\n", "</s>\n", ("<s>", "</s>", "[INST]", "[/INST]")
)

HEADER_TEMPLATE = ChatTemplate(
    "<|start_header_id|>",
    "<|end_header_id|>\n\n",
    "<|eot_id|>",
    ("<|begin_of_text|>", "<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>"),
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    Each output row is one `part` of a conversation and covers `turns_per_part` turn numbers, so a very long
    conversation is distributed across tasks. Most conversations have only part 0; the rest can be reassembled
    by concatenating their parts. Each row contains:

    - `formatted` and `loss_spans`: the rendered text, and the zero-based `start` and `length`, in code points,
      of each text from the trained role.
    - `escape_level`: 0 if nothing was escaped, 1 if control strings were, 2 if entity prefixes were as well.
    - `round_trip`: whether parsing `formatted` reproduces the source turns, which is guaranteed by level 2.

    A null role or text is treated as empty. A null turn sorts last, in a null part. Ties on turn are broken by
    role and text, and duplicate rows are preserved. Rows with a null `conv_id` form one conversation. Empty
    input produces empty output.
    """
    part = floor(col("turn") / turns_per_part).alias("part")
    row = struct(
        col("turn").isNull(),
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    sorted_turns = transform(
        sort_array(collect_list(row)),
        lambda turn: _turn_struct(turn["role"], turn["text"]),
    )
    parts_df = turns_df.groupBy("conv_id", part).agg(sorted_turns.alias("source"))

    source = col("source")
    is_valid = col("round_trip")
    parts_df = parts_df.withColumns(
        {"written": source, "escape_level": lit(_UNESCAPED), "round_trip": lit(False)}
    )
    for level in _ESCAPE_LEVELS:
        escaped = when(is_valid, col("written")).otherwise(
            _map_fields(source, _make_escaper(template, level))
        )
        attempt_cols = {
            "written": escaped,
            "escape_level": when(is_valid, col("escape_level")).otherwise(level),
        }
        parts_df = parts_df.select(
            "conv_id",
            "part",
            "source",
            "round_trip",
            with_pushdown_barrier(attempt_cols),
        )
        matches = is_valid | parse_turns(
            _render(col("written"), template), template
        ).eqNullSafe(source)
        parts_df = parts_df.select(
            "conv_id",
            "part",
            "source",
            *attempt_cols,
            with_pushdown_barrier({"round_trip": matches}),
        )

    escaped = col("written")
    output_cols = {
        "formatted": _render(escaped, template),
        "loss_spans": _loss_spans(escaped, template),
    }
    return parts_df.select(
        "conv_id",
        "part",
        with_pushdown_barrier(output_cols),
        "escape_level",
        "round_trip",
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Parse each turn's unescaped `role` and `text`, left to right without backtracking, up to the first error."""
    first_chars = re.escape(
        "".join(sorted({control[0] for control in template.controls}))
    )
    field_regex = (
        f"((?:[^{first_chars}]++|(?!{'|'.join(map(re.escape, template.controls))}).)*+)"
    )
    turn_regex = r"(?s)\G" + field_regex.join(
        map(re.escape, (template.turn_open, template.role_close, template.turn_close))
    )
    roles, texts = (
        regexp_extract_all(formatted, lit(turn_regex), group) for group in (1, 2)
    )
    return _map_fields(zip_with(roles, texts, _turn_struct), _make_unescaper(template))


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    unescape = _make_unescaper(template)
    return transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )


def audit_formatting(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the conversations and compute each one's size metrics and digests from the formatted output alone.

    `turns_sha256` hashes the role, newline, text and newline of each turn; `loss_sha256` hashes the texts in the
    loss spans. Per-part digests cannot be combined, so multi-part conversations are reassembled after rendering
    and parsing. All other conversations skip that second shuffle.
    """
    keyed_df = turns_df.select(
        "conv_id", "turn", "role", "text", array("conv_id").alias("key")
    )
    long_keys_df = (
        keyed_df.filter(~col("turn").between(0, turns_per_part - 1).eqNullSafe(True))
        .select("key")
        .distinct()
    )
    flagged_df = lookup_join(
        keyed_df,
        long_keys_df.withColumn("is_long", lit(True)),
        ["key"],
        ["turn"],
        "left",
    )
    short_df, long_df = (
        _measure_formatted_parts(
            format_conversations(
                flagged_df.filter(condition), template, turns_per_part
            ),
            template,
        )
        for condition in (col("is_long").isNull(), col("is_long"))
    )

    def concat_parts(name: str) -> Column:
        sorted_parts = sort_array(
            collect_list(struct(col("part").isNull(), "part", name))
        )
        return array_join(sorted_parts[name], "").alias(name)

    reassembled_df = long_df.groupBy("conv_id").agg(
        *map(concat_parts, ("transcript", "trained")),
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        F.max("escape_level").alias("escape_level"),
        bool_and("round_trip").alias("round_trip"),
    )
    return reassembled_df.unionByName(short_df.drop("part")).select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "escape_level",
        "round_trip",
    )


def _measure_formatted_parts(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    formatted = col("formatted")
    lines = transform(
        "parsed", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    metric_cols = {
        "n_turns": size("parsed").cast("long"),
        "transcript": array_join(lines, ""),
        "trained": array_join(
            extract_loss_texts(formatted, col("loss_spans"), template), ""
        ),
        "formatted_chars": length(formatted).cast("long"),
    }
    parsed_df = parts_df.select(
        "*", with_pushdown_barrier({"parsed": parse_turns(formatted, template)})
    )
    return parsed_df.select(
        "conv_id",
        "part",
        "escape_level",
        "round_trip",
        with_pushdown_barrier(metric_cols),
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _map_fields(turns: Column, func: Callable[[Column], Column]) -> Column:
    return transform(
        turns, lambda turn: _turn_struct(func(turn["role"]), func(turn["text"]))
    )


def _render(turns: Column, template: ChatTemplate) -> Column:
    turn_open, role_close, turn_close = map(
        lit, (template.turn_open, template.role_close, template.turn_close)
    )
    rendered = transform(
        turns,
        lambda turn: concat(
            turn_open, turn["role"], role_close, turn["text"], turn_close
        ),
    )
    return array_join(rendered, "")


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = (
            acc["end"]
            + len(template.turn_open)
            + length(turn["role"])
            + len(template.role_close)
        )
        span = struct(start.alias("start"), length(turn["text"]).alias("length"))
        spans = when(
            turn["role"] == template.trained_role, array_append(acc["spans"], span)
        )
        end = start + length(turn["text"]) + len(template.turn_close)
        return struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    return aggregate(
        turns,
        struct(lit(0).alias("end"), array().cast(_SPANS_SCHEMA).alias("spans")),
        add_turn,
    )["spans"]


def _make_escaper(template: ChatTemplate, level: int) -> Callable[[Column], Column]:
    """Return a function that escapes the first character of each string reserved at this escape level."""
    reserved = [_ENTITY_PREFIX] if level >= _CONTROLS_AND_ENTITIES else []
    reserved += template.controls if level >= _CONTROLS else ()
    return _make_replacer(
        [(token, _entity(token[0]) + token[1:]) for token in reserved]
    )


def _make_unescaper(template: ChatTemplate) -> Callable[[Column], Column]:
    first_chars = dict.fromkeys(
        token[0] for token in (*template.controls, _ENTITY_PREFIX)
    )
    return _make_replacer([(_entity(char), char) for char in first_chars])


def _entity(char: str) -> str:
    return f"{_ENTITY_PREFIX}{ord(char)};"


def _make_replacer(replacements: list[tuple[str, str]]) -> Callable[[Column], Column]:
    return lambda content: reduce(
        lambda text, pair: replace(text, *map(lit, pair)), replacements, content
    )
