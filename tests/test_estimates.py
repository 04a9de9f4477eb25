"""Compare sketches, samples and fingerprints with exact results computed in plain Python."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import to_multiset
from twinsite.functions.transactions import TRANSACTION_TYPES
from twinsite.plans.reconciliation import estimates, queries, records
from twinsite.sources.generator import generate_transactions


@pytest.fixture(scope="module", params=["medium_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sides(tables) -> dict[str, Counter]:
    files = {
        "source": "primary_transactions.parquet",
        "target": "replica_transactions.parquet",
    }
    return {
        side: to_multiset(pq.read_table(f"{tables}/{file}").to_pylist())
        for side, file in files.items()
    }


def day_of(row) -> str:
    try:
        return (
            row[4][:10]
            if str(datetime.fromisoformat(row[4])) == row[4] and len(row[4]) == 19
            else "undated"
        )
    except (TypeError, ValueError):
        return "undated"


def count_values_by_key(rows: Counter, key_func) -> dict[str, Counter]:
    groups = defaultdict(Counter)
    for row, count in rows.items():
        groups[key_func(row)][row] = count
    return groups


def test_daily_fingerprints_agree_with_exact_comparison(spark, tables, sides):
    source, target = (count_values_by_key(rows, day_of) for rows in sides.values())
    report = queries.validate_replica_fingerprints(spark, tables).collect()
    assert sorted(row.booking_day for row in report) == sorted({*source, *target})
    for row in report:
        source_rows = source[row.booking_day]
        target_rows = target[row.booking_day]
        assert (row.source_rows, row.target_rows, row.matches) == (
            source_rows.total(),
            target_rows.total(),
            source_rows == target_rows,
        )
        assert (row.source_fingerprint is None, row.target_fingerprint is None) == (
            not source_rows,
            not target_rows,
        )


def test_distinct_counts_are_within_five_percent(spark, tables, sides):
    exact = {
        (side, day): group
        for side, rows in sides.items()
        for day, group in count_values_by_key(rows, day_of).items()
    }
    exact |= {(side, "all"): rows for side, rows in sides.items()}
    report = queries.approx_distinct_by_day(spark, tables).collect()
    assert sorted(row[:2] for row in report) == sorted(exact)
    for row in report:
        assert row.row_count == exact[row[:2]].total()
        for column_index, estimate in enumerate([row.approx_ids, row.approx_accounts]):
            exact_count = len(
                {values[column_index] for values in exact[row[:2]]} - {None}
            )
            assert abs(estimate - exact_count) <= max(2, exact_count * 0.05)


def test_amount_quantiles_are_within_rank_error_bound(spark, tables, sides):
    amounts = defaultdict(list)
    for side, rows in sides.items():
        for _, _, transaction_type, amount, _ in rows.elements():
            if isinstance(amount, float) and math.isfinite(amount):
                amounts[
                    side,
                    (
                        transaction_type
                        if transaction_type in TRANSACTION_TYPES
                        else "other"
                    ),
                ].append(amount)
    report = list(
        to_multiset(queries.approx_amount_quantiles(spark, tables)).elements()
    )
    assert sorted(row[:3] for row in report) == sorted(
        (*key, p) for key in amounts for p in estimates.PERCENTILES
    )
    for side, transaction_type, percentile, count, amount in report:
        sorted_amounts = sorted(amounts[side, transaction_type])
        ranks = range(
            bisect_left(sorted_amounts, amount) + 1,
            bisect_right(sorted_amounts, amount) + 1,
        )
        assert count == len(sorted_amounts)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 1 + count / 1000
        )


def test_jaccard_estimate_is_within_tolerance_and_exact_at_zero_and_one(
    spark, tables, sides
):
    source, target = (count_values_by_key(rows, day_of) for rows in sides.values())
    report = queries.approx_replica_overlap(spark, tables).collect()
    assert sorted(row.booking_day for row in report) == sorted({*source, *target})
    for row in report:
        source_rows = source[row.booking_day]
        target_rows = target[row.booking_day]
        exact_similarity = len(source_rows & target_rows) / len(
            source_rows | target_rows
        )
        assert (row.source_rows, row.target_rows) == (
            source_rows.total(),
            target_rows.total(),
        )
        assert abs(row.similarity - exact_similarity) <= (
            0 if exact_similarity in (0, 1) else 0.05
        )


def test_jaccard_estimate_stays_accurate_at_sketch_capacity(spark):
    def build_sketches(start, end, num_partitions):
        df = spark.range(start, end, numPartitions=num_partitions)
        return estimates.content_sketches(
            df.selectExpr("id", "'2025-06-01 00:00:00' AS transaction_timestamp")
        )

    source = build_sketches(0, 200_000, 1)
    assert len(source.first().sketch) <= 256 * 1024
    assert (
        estimates.estimate_overlap_by_day(source, build_sketches(0, 200_000, 7))
        .first()
        .similarity
        == 1
    )
    partial_overlap = estimates.estimate_overlap_by_day(
        source, build_sketches(100_000, 400_000, 3)
    )
    assert partial_overlap.first().similarity == pytest.approx(0.25, abs=0.03)


def test_audit_sample_is_unbiased_and_includes_all_rows_per_id(spark, tables, sides):
    source, target = (
        count_values_by_key(rows, lambda row: row[0]) for rows in sides.values()
    )
    ids = {*source, *target}
    exact = to_multiset(
        (key, source[key].total(), target[key].total(), source[key] == target[key])
        for key in ids
    )
    sample = to_multiset(queries.sampled_replica_audit(spark, tables))
    assert sample <= exact
    for matches in (True, False):
        population_size, sample_size = (
            sum(row[3] is matches for row in rows) for rows in (exact, sample)
        )
        assert abs(sample_size - 0.05 * population_size) <= 2 + math.sqrt(
            population_size
        )


def test_audit_sample_depends_on_seed_not_partitioning(spark):
    def collect_sample(df, seed):
        return to_multiset(records.audit_sample(df, df, "transaction_id", 0.1, seed))

    transactions = generate_transactions(spark, 500)
    assert (
        collect_sample(transactions, 1)
        == collect_sample(transactions.repartition(5), 1)
        != collect_sample(transactions, 2)
    )
