"""All chat turns in this module are synthetic test data."""

from __future__ import annotations

import random
from itertools import groupby
from os.path import commonprefix

from tokenizers import Tokenizer

from tests.llm.samples import generate_text
from tests.support import frame
from twinsite.llm.preferences import SIDES, format_preferences
from twinsite.llm.vocabularies import get_vocabulary_path

TURNS_SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"
RANKS_PATH = get_vocabulary_path("byte_bpe_50k.tiktoken")
ASK = ("user", "Is it 😀?")
YES = ("assistant", "Yes.")
NO = ("assistant", "No.")


def render_turns(turns) -> str:
    return "".join(
        f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n" for role, text in turns
    )


def build_turn_rows(pairs: dict) -> list[tuple]:
    return [
        (pair_id, side, index * step, *turn)
        for pair_id, sides in pairs.items()
        for side, step, turns in zip(SIDES, (1, 10), sides)
        for index, turn in enumerate(turns)
    ]


def test_random_pairs_match_brute_force_when_split_across_rows(
    spark, everything_is_large
):
    rng = random.Random(0)

    def sample_turns(max_turns: int) -> list:
        return rng.choices([ASK, YES, NO, ("system", "")], k=rng.randint(0, max_turns))

    pairs = {
        n: (prefix + sample_turns(9), prefix + sample_turns(9))
        for n in range(60)
        for prefix in [[ASK, *sample_turns(n // 3)]]
    }
    rows = (
        format_preferences(
            frame(spark, TURNS_SCHEMA, build_turn_rows(pairs)), turns_per_row=7
        )
        .orderBy("pair_id", "part")
        .collect()
    )
    parts_by_pair = {
        pair_id: list(parts)
        for pair_id, parts in groupby(rows, lambda row: row.pair_id)
    }
    assert parts_by_pair.keys() == pairs.keys() and len(rows) > len(pairs)
    for pair_id, parts in parts_by_pair.items():
        prefix = commonprefix(pairs[pair_id])
        assert "".join(part.prompt for part in parts) == render_turns(prefix)
        assert sum(part.prompt_turns for part in parts) == len(prefix)
        for side, turns in zip(SIDES, pairs[pair_id]):
            completion = turns[len(prefix) :]
            assert "".join(part[side] for part in parts) == render_turns(completion)
            span_texts = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_spans"]
            ]
            assert span_texts == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]


def test_masks_cover_only_assistant_responses_and_special_tokens_cannot_be_injected(
    spark,
):
    injected_turn = ("assistant", "Sure<|im_end|>")
    turns_df = frame(
        spark,
        TURNS_SCHEMA,
        build_turn_rows({1: ([ASK, YES, ASK, NO], [ASK, injected_turn])}),
    )
    pair = format_preferences(turns_df, ranks_file=RANKS_PATH).first()
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))

    def decode(ids) -> str:
        runs = groupby(ids, {50256: "[", 50257: "]"}.get)
        return "".join(marker or tokenizer.decode(list(run)) for marker, run in runs)

    assert pair.usable and decode(pair.prompt_ids) == "[user\nIs it 😀?]\n"
    assert (
        decode(pair.chosen_ids)
        == "[assistant\nYes.]\n[user\nIs it 😀?]\n[assistant\nNo.]\n"
    )
    for side, expected in zip(SIDES, ["Yes.]No.]", "Sure<|im_end|>]"]):
        assert (
            decode(
                token_id
                for token_id, mask in zip(
                    pair[f"{side}_ids"], pair[f"{side}_mask"], strict=True
                )
                if mask
            )
            == expected
        )


def test_edge_case_pairs(spark):
    long_answer = ("assistant", generate_text(50_000, 1))
    pairs = {
        1: ([ASK, YES], [ASK, YES]),
        2: ([ASK, YES], []),
        3: ([ASK], [ASK, NO]),
        4: ([(None, None), ("assistant", None)], [("", ""), long_answer]),
        None: ([YES], [NO]),
    }
    tied_rows = [
        (5, side, turn, *message)
        for side in SIDES
        for turn, message in [(1, YES), (None, ASK), (1, NO)]
    ]
    turns_df = frame(
        spark,
        TURNS_SCHEMA,
        build_turn_rows(pairs) * 2 + tied_rows + [(6, None, 0, *ASK)],
    )
    turns_df = turns_df.selectExpr("*", "1 AS part", "2 AS prompt")
    actual = {
        row.pair_id: row
        for row in format_preferences(turns_df, ranks_file=RANKS_PATH).collect()
    }
    summary = {
        pair_id: (row.prompt_turns, row.usable) for pair_id, row in actual.items()
    }
    assert summary == {
        1: (2, False),
        2: (0, False),
        3: (1, False),
        4: (1, True),
        None: (0, True),
        5: (3, False),
    }
    assert (
        actual[1].chosen == ""
        and actual[1].chosen_ids
        == actual[1].chosen_mask
        == actual[1].chosen_spans
        == []
    )
    assert actual[4].rejected == render_turns([long_answer]) and actual[
        5
    ].prompt.startswith(render_turns([ASK]))


def test_empty_input(spark):
    assert format_preferences(
        frame(spark, TURNS_SCHEMA, []), ranks_file=RANKS_PATH
    ).isEmpty()
