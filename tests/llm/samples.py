"""Helpers for building small document DataFrames. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score label fold words weight identity row repeat fingerprint component_id lang_pred rejected verdict predicted "
    "held_out passages item_id contaminated shard start token_ids piece_ids n_pieces lossless license folder notice"
).split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random words that are unlikely to repeat within a text or across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(5, 9)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"extra {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "12345 !!! ..."),
    (5, generate_text(40, 5)),
    (5, generate_text(40, 5)),
    (6, generate_text(40, 6)),
    (6, generate_text(40, 7)),
    (None, generate_text(40, 8)),
    (None, None),
    (-7, "Ärger ÄRGER İstanbul é ▁ ﬁ \x00     😀 你好 <|endoftext|> it's"),
    (2**62, generate_text(60_000, 9)),
]
