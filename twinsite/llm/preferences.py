"""Format preference pairs for training as a shared prompt and two completions with loss masks.

The input has one row per turn: ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role`` and ``text``.
The longest common prefix of the two sides' turns is rendered once as the prompt. The remaining turns of each side form
its completion, in which only assistant messages contribute to the loss.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    expr,
    length,
    lit,
    md5,
    size,
    struct,
    transform,
    when,
)

from twinsite.llm.batches import (
    make_arrow_udf,
    list_sizes,
    make_list_array,
    sizes_to_offsets,
    to_python_strings,
    make_struct_array,
)
from twinsite.operators.scans import Measure, ordered_scan
from twinsite.operators.skew import salted_join
from twinsite.workspace import materialize

SIDES = ("chosen", "rejected")

_SECTIONS = ("prompt", *SIDES)
# Pre-tokenization pattern for byte-level BPE.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, newline, text, ``end``, newline.

    Only the text and ``end`` marker of ``trained_role`` turns contribute to the loss. Everything else is masked.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column | str) -> Column:
        """Render an array of turns as a single string."""
        texts = transform(
            turns, lambda turn: concat(self._head(turn), self._body(turn), lit("\n"))
        )
        return array_join(texts, "")

    def trained_spans(self, turns: Column | str) -> Column:
        """Return the 0-based ``start`` and ``end`` character offsets of each unmasked span in the rendered text."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self._head(turn))
            end = start + length(self._body(turn))
            extended_spans = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return struct((end + 1).alias("length"), spans.alias("spans"))

        initial = expr(
            "CAST(struct(0, array()) AS struct<length: int, spans: array<struct<start: int, end: int>>>)"
        )
        return aggregate(turns, initial, accumulate_spans)["spans"]

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.start), turn["role"], lit("\n"))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.end))


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    ranks_file: Path | str | None = None,
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render each pair as ``prompt``, ``chosen`` and ``rejected``, with the unmasked spans of both completions.

    Concatenating the prompt and a completion gives that side's full conversation. ``prompt_turns`` counts the shared
    turns. ``usable`` is true if both completions have a turn to train on, so it is false if the sides are identical,
    one is missing, or one is a prefix of the other. Given a byte-level BPE ``ranks_file``, the output also includes
    token ids and a 0/1 loss mask for each completion. The start and end markers get the first two ids after the
    vocabulary, so input text cannot inject them.

    A null text or role is treated as empty, a null turn number sorts first, and a null ``pair_id`` is a valid key.
    Duplicate rows are dropped. Distinct turns with the same number are all kept, ordered by role and then by the MD5
    of their text. Rows with an unknown side and extra columns are ignored. A pair with more than ``turns_per_row``
    turns on a side is split across rows with a 0-based ``part``; concatenate their texts and ids to reassemble it.
    """
    sections_df = split_at_divergence(turns, turns_per_row)
    spans = {f"{side}_spans": template.trained_spans(side) for side in SIDES}
    has_trained_turn = [
        exists(side, lambda turn: turn["role"] == template.trained_role)
        for side in SIDES
    ]
    columns = {
        "prompt_turns": size("prompt"),
        "usable": has_trained_turn[0] & has_trained_turn[1],
    }
    columns |= {section: template.render(section) for section in _SECTIONS} | spans
    if ranks_file:
        tokenize = _tokenizer(Path(ranks_file).read_bytes(), template.trained_role)
        sections_df = sections_df.withColumns(
            {f"{section}_tokens": tokenize(section) for section in _SECTIONS}
        )
        columns |= {
            f"{section}_ids": col(f"{section}_tokens.ids") for section in _SECTIONS
        }
        columns |= {f"{side}_mask": col(f"{side}_tokens.mask") for side in SIDES}
    return sections_df.select(
        "pair_id", "part", *(column.alias(name) for name, column in columns.items())
    )


def split_at_divergence(turns: DataFrame, turns_per_row: int = 1024) -> DataFrame:
    """Return ``prompt``, ``chosen`` and ``rejected`` as arrays of turns for each ``pair_id`` and ``part``."""
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    # Wrap the id in a struct to make the join key null-safe.
    pair_key = struct("pair_id").alias("pair")
    turns = turns.filter(col("side").isin(*SIDES)).select(
        pair_key, "side", "turn", role, text
    )
    long_pairs = materialize(
        turns.groupBy("pair").count().filter(col("count") > turns_per_row), "long-pairs"
    )
    parts = _align_sides(
        turns.join(long_pairs, "pair", "left_anti").withColumn("part", lit(0))
    )
    if not long_pairs.isEmpty():
        parts = parts.unionByName(
            _split_long_pairs(
                turns.join(long_pairs, "pair", "left_semi"), turns_per_row
            )
        )
    completions = (
        F.slice(side, col("shared") + 1, size(side)).alias(side) for side in SIDES
    )
    return parts.select(
        "pair.pair_id",
        "part",
        F.slice("chosen", 1, col("shared")).alias("prompt"),
        *completions,
    )


def _align_sides(turns: DataFrame) -> DataFrame:
    """Collect both sides' sorted turns for each part, with the length of their common prefix as ``shared``."""
    sort_expr = "array_sort(transform(turns, t -> struct(t.turn, t.role, md5(t.text) AS digest, t.text, t.side)))"
    side_exprs = (
        f"transform(filter(turns, t -> t.side = '{side}'), t -> struct(t.role, t.text)) AS {side}"
        for side in SIDES
    )
    matches_expr = (
        "array_append(zip_with(chosen, rejected, (one, other) -> one <=> other), false)"
    )
    return (
        turns.groupBy("pair", "part")
        .agg(collect_set(struct("side", "turn", "role", "text")).alias("turns"))
        .withColumn("turns", expr(sort_expr))
        .selectExpr("pair", "part", *side_exprs)
        .withColumn("shared", expr(f"int(array_position({matches_expr}, false)) - 1"))
    )


def _split_long_pairs(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Split pairs too large for a single task into parts. ``shared`` is 0 after the first part whose sides differ."""
    deduplicated = materialize(
        turns.distinct().withColumn("digest", md5("text")), "long-pairs"
    )
    numbered = ordered_scan(
        deduplicated,
        ["pair", "side"],
        ["turn", "role", "digest"],
        number=Measure("sum", "1L"),
    )
    parts = _align_sides(
        numbered.withColumn("part", expr(f"int((number - 1) DIV {turns_per_row})"))
    )
    parts = materialize(parts, "long-pairs")
    divergent_parts = parts.filter("shared < greatest(size(chosen), size(rejected))")
    first_divergences = divergent_parts.groupBy("pair").agg(
        F.min("part").alias("divergence")
    )
    joined = salted_join(parts, first_divergences, ["pair"], "left", min_rows=64)
    return joined.withColumn("shared", expr("if(part > divergence, 0, shared)")).drop(
        "divergence"
    )


def _tokenizer(ranks: bytes, trained_role: str) -> Callable[[str], Column]:
    def tokenize_batch(conversations: pa.Array) -> pa.Array:
        encoding = _build_encoding(ranks)
        turns = conversations.flatten()
        start_ids = [encoding.n_vocab]
        end_ids = [encoding.n_vocab + 1]
        newline_ids = encoding.encode_ordinary("\n")
        roles = to_python_strings(turns.field("role"))
        texts = to_python_strings(turns.field("text"))
        header_ids = {
            role: np.array(start_ids + encoding.encode_ordinary(role) + newline_ids)
            for role in set(roles)
        }
        segments = [
            np.asarray(segment, np.int32)
            for role, text in zip(roles, texts, strict=True)
            for segment in (
                header_ids[role],
                encoding.encode_to_numpy(text, disallowed_special=()),
                end_ids,
                newline_ids,
            )
        ]
        sizes = np.array([len(segment) for segment in segments], np.int64)
        segment_mask = np.outer(
            [role == trained_role for role in roles], [0, 1, 1, 0]
        ).astype(np.int8)
        offsets = sizes_to_offsets(sizes)[
            4 * sizes_to_offsets(list_sizes(conversations))
        ]
        ids = np.concatenate([np.zeros(0, np.int32), *segments])
        return make_struct_array(
            ids=make_list_array(offsets, ids),
            mask=make_list_array(offsets, np.repeat(segment_mask.ravel(), sizes)),
        )

    return make_arrow_udf(tokenize_batch, "ids array<int>, mask array<tinyint>")


@lru_cache(maxsize=1)
def _build_encoding(ranks: bytes) -> tiktoken.Encoding:
    merge_ranks = {
        base64.b64decode(piece): int(rank)
        for piece, rank in map(bytes.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "chat", pat_str=_WORD_PATTERN, mergeable_ranks=merge_ranks, special_tokens={}
    )
