from __future__ import annotations

import random
import re
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset, frame
from twinsite.errors import InvalidSetting
from twinsite.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from twinsite.llm.queries import benchmark_contamination
from twinsite.sources.tables import read_tables

BENCHMARK_SCHEMA = "item_id bigint, text string"


@cache
def numbered_words(text: str) -> np.ndarray:
    return np.array([hash(word) for word in re.findall(r"[^\W_]+", text.lower())])


def has_overlap_brute_force(text: str, item_text: str) -> bool:
    """Check every alignment for a 13-word window with at least 11 matching words."""
    doc_hashes, item_hashes = (numbered_words(content) for content in (text, item_text))
    matches = np.pad(item_hashes[:, None] == doc_hashes, (0, 13)).astype(np.int8)
    return bool(
        (
            sum(
                matches[n : n + len(item_hashes), n : n + len(doc_hashes)]
                for n in range(13)
            )
            >= 11
        ).any()
    )


def test_sample_table_matches_brute_force(spark, small_tables):
    docs, items = (
        df.collect()
        for df in read_tables(spark, small_tables, "documents", "benchmark")
    )
    expected = [
        (
            doc.doc_id,
            any(has_overlap_brute_force(doc.text, item.text) for item in items),
        )
        for doc in docs
    ]
    assert any(flag for _, flag in expected)
    assert to_multiset(
        benchmark_contamination(spark, small_tables).select("doc_id", "contaminated")
    ) == to_multiset(expected)


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    item_words = generate_text(13, 1).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = (
        " ".join(
            "other" if n in positions else word for n, word in enumerate(item_words)
        )
        for positions in substitutions
    )
    docs = documents(
        spark,
        (
            (n, f"{generate_text(9, 2)} {text} {generate_text(9, 3)}")
            for n, text in enumerate(texts)
        ),
    )
    flags_df = flag_contaminated(
        docs, frame(spark, BENCHMARK_SCHEMA, [(1, " ".join(item_words))])
    ).select("doc_id", "contaminated")
    assert to_multiset(flags_df) == to_multiset(
        (n, len(positions) == 2) for n, positions in enumerate(substitutions)
    )


def test_repetitive_texts_match_brute_force(spark, everything_is_large):
    rng = random.Random(0)
    texts, items = (
        [" ".join(rng.choices("abc", k=rng.randint(11, 40))) for _ in range(n)]
        for n in (150, 6)
    )
    flags_df = flag_contaminated(
        documents(spark, enumerate(texts)),
        frame(spark, BENCHMARK_SCHEMA, enumerate(items)),
    )
    expected = [
        (n, any(has_overlap_brute_force(text, item) for item in items))
        for n, text in enumerate(texts)
    ]
    assert 5 < sum(flag for _, flag in expected) < 145
    assert to_multiset(flags_df.select("doc_id", "contaminated")) == to_multiset(
        expected
    )


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    words = generate_text(30, 1).split()
    leaked_text = ",\n".join([*words[:15], "changed", *words[16:]]).upper()
    text = f"Größe 😀 {generate_text(50, 2)} ({leaked_text}) {generate_text(50, 3)}"
    benchmark_df = frame(
        spark, BENCHMARK_SCHEMA, [(8, " ".join(words)), (3, " ".join(words).title())]
    )
    start = text.index(leaked_text)
    assert to_multiset(
        find_overlaps(documents(spark, [(1, text)]), benchmark_df)
    ) == to_multiset([(1, 3, 29, 1, start, start + len(leaked_text))])


def test_handles_edge_case_rows_and_short_benchmark_items(spark, odd_docs):
    long_text_suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-20:])
    # Texts with the same seed share a prefix, so these items match the first 8, 7 and 20 words of three documents.
    rows = [
        (1, long_text_suffix),
        (2, generate_text(8, 5)),
        (3, generate_text(7, 6)),
        (None, generate_text(20, 8)),
        (5, None),
        (6, ""),
    ]
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, rows * 2)
    results = flag_contaminated(odd_docs, benchmark_df).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    expected = [
        (2**62, True, 1, 1, 20),
        (5, True, 1, 2, 8),
        (5, True, 1, 2, 8),
        (None, True, 1, None, 20),
    ]
    assert to_multiset(row for row in results if row.contaminated) == to_multiset(
        expected
    )
    clean_df = odd_docs.filter(f"doc_id NOT IN (5, {2**62}) OR text IS NULL")
    assert to_multiset(drop_contaminated(odd_docs, benchmark_df)) == to_multiset(
        clean_df
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert flag_contaminated(odd_docs, frame(spark, BENCHMARK_SCHEMA, [])).filter(
        "NOT contaminated"
    ).count() == len(EDGE_CASE_ROWS)
    assert flag_contaminated(
        no_docs, frame(spark, BENCHMARK_SCHEMA, [(1, generate_text(20, 1))])
    ).isEmpty()


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(InvalidSetting):
        OverlapRule(masks=("1111111",))
