from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset, frame, physical_plan, session_settings
from twinsite.llm.pigeonhole import allocate_budget, plan_search
from twinsite.llm.queries import near_duplicate_documents
from twinsite.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from twinsite.sources.tables import read_table


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups_from_edges(nodes, edges) -> dict[int, frozenset[int]]:
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in groups[src]:
            merged = groups[src] | groups[dst]
            groups |= dict.fromkeys(merged, merged)
    return groups


def brute_force_groups(fingerprints, max_distance: int) -> dict[int, frozenset[int]]:
    edges = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return groups_from_edges(fingerprints, edges)


def clustered_values() -> list[int]:
    """Return signed 64-bit fingerprints: a dense cluster, a long chain of near neighbours and random outliers."""
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    chain_value = rng.getrandbits(64)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        for _ in range(400)
    }
    for _ in range(150):
        chain_value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints |= {chain_value, rng.getrandbits(64)}
    return [value - (value >> 63 << 64) for value in fingerprints]


def test_sample_table_matches_brute_force(spark, small_tables):
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in read_table(spark, small_tables, "documents").collect()
    }
    groups = brute_force_groups(fingerprints.values(), 2)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert to_multiset(near_duplicate_documents(spark, small_tables)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "partitions", "cell_rows"),
    [(0, None, 2048), (2, None, 2048), (2, None, 24), (3, 2, 2048), (4, 7, 200)],
)
def test_spanning_edges_match_brute_force_components(
    spark, distance, partitions, cell_rows
):
    fingerprints = clustered_values()
    fingerprints_df = frame(spark, "fingerprint bigint", zip(fingerprints))
    edges = find_spanning_edges(
        fingerprints_df, distance, partitions, cell_rows
    ).collect()
    assert groups_from_edges(fingerprints, edges) == brute_force_groups(
        fingerprints, distance
    )


def test_deduplication_keeps_min_id_per_group(spark):
    text = generate_text(3000, 1)
    rows = [
        (9, text),
        (4, text.upper() + " tail"),
        (7, f"head {text} other"),
        (8, text),
        (2, generate_text(3000, 2)),
    ]
    assert len({reference_simhash(text) for _, text in rows}) > 2
    assert to_multiset(
        drop_near_duplicates(documents(spark, rows), max_distance=3)
    ) == to_multiset([rows[1], rows[4]])


def test_edge_case_rows(odd_docs):
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, value, 1 if value == 0 else doc_id) for doc_id, value in fingerprints
    ]
    actual = near_duplicate_groups(odd_docs).collect()
    assert to_multiset(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    ) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        zip([1, 4, 5, 6, 6, None, -7, 2**62])
    )


def test_deduplication_shuffles_text_once(spark, small_tables):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(
            drop_near_duplicates(read_table(spark, small_tables, "documents"))
        )
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", plan)) == 1


def test_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).isEmpty()


def test_budget_allocation_minimizes_cost():
    costs = list(np.random.default_rng(0).random((4, 50, 4)))
    allocations = allocate_budget(costs)
    for row, allocation in enumerate(allocations):
        options = [option for option in product(range(4), repeat=4) if sum(option) == 3]
        assert tuple(allocation) == min(
            options,
            key=lambda option: sum(cost[row, n] for cost, n in zip(costs, option)),
        )


def test_correlated_bits_share_partition_skipped_by_search(spark):
    # Every third bit equals bit 0, so a partition of those bits has only two distinct keys.
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints_df = spark.range(20_000).selectExpr(
        f"(xxhash64(id) & ~{correlated_mask}L) | (id % 2 * {correlated_mask}L) AS fingerprint"
    )
    plan = plan_search(fingerprints_df, 2)
    assert plan.partitions[0].mask == correlated_mask
    thresholds = plan.thresholds(
        fingerprints_df.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    )
    assert {tuple(row) for row in thresholds} <= {(-1, 0, 1), (-1, 1, 0)}
