"""Approximate checks for very large replicas. Each site builds sketches, so no rows need to be transferred."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, percentile_approx, theta_sketch_agg

from twinsite.functions.transactions import booking_day, type_group
from twinsite.functions.values import content_hash
from twinsite.operators.bloom import certainly_absent
from twinsite.operators.compare import union_sides

PERCENTILES = (1, 25, 50, 75, 99)

# 2**14 HyperLogLog registers: a standard error of 0.8% in 8 KiB.
_HLL_BITS = 14
# 2**13 retained hashes: estimates overlap with a standard error of at most 0.006, in at most 128 KiB.
_THETA_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000

_SIDE_EXPR = "if(in_source, 'source', 'target') AS side"


def estimate_distinct_counts_by_day(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct id and account counts per side and booking day.

    Each side also gets a total labelled ``all``, computed by merging the daily sketches to avoid a second scan.
    """

    def hll_sketch_expr(column: str) -> str:
        # Hash the values first, because sketches ignore empty strings.
        return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_HLL_BITS})"

    daily_sketches = (
        union_sides(source, target)
        .groupBy(expr(_SIDE_EXPR), booking_day().alias("booking_day"))
        .agg(
            expr("count(*) AS row_count"),
            expr(f"{hll_sketch_expr('transaction_id')} AS ids"),
            expr(f"{hll_sketch_expr('account_number')} AS accounts"),
        )
    )
    return (
        daily_sketches.withColumn(
            "booking_day", expr("explode(array(booking_day, 'all'))")
        )
        .groupBy("side", "booking_day")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(ids)) AS approx_ids"),
            expr("hll_sketch_estimate(hll_union_agg(accounts)) AS approx_accounts"),
        )
    )


def estimate_amount_quantiles(
    source: DataFrame, target: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the finite amounts per side and type, without interpolation."""
    quantiles = percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        union_sides(source, target)
        .filter("abs(amount) < double('Infinity')")
        .groupBy(expr(_SIDE_EXPR), type_group().alias("type_group"))
        .agg(count("*").alias("value_count"), quantiles.alias("approx_amount"))
        .withColumn("percentile", lit(list(percentiles)))
        .selectExpr(
            "side",
            "type_group",
            "value_count",
            "inline(arrays_zip(percentile, approx_amount))",
        )
        .select("side", "type_group", "percentile", "value_count", "approx_amount")
    )


def find_missing_ids(source: DataFrame, bloom_filter_path: str) -> DataFrame:
    """Return the source ids absent from a stored Bloom filter of the replica's ids, with their row counts.

    Every id returned is definitely missing. Bloom filter false positives hide under 1% of the missing ids.
    """
    missing_ids = certainly_absent(
        source.select("transaction_id"), "transaction_id", bloom_filter_path
    )
    return missing_ids.groupBy("transaction_id").agg(count("*").alias("source_rows"))


def content_sketches(transactions: DataFrame) -> DataFrame:
    """Return one site's row count and a theta sketch of its distinct rows per booking day."""
    sketch = theta_sketch_agg(content_hash(transactions.schema), _THETA_BITS)
    by_day = transactions.groupBy(booking_day().alias("booking_day"))
    return by_day.agg(count("*").alias("row_count"), sketch.alias("sketch"))


def estimate_overlap_by_day(
    source_sketches: DataFrame, target_sketches: DataFrame
) -> DataFrame:
    """Estimate the daily Jaccard similarity of the two sites' distinct rows from their theta sketches."""
    joined = source_sketches.alias("s").join(
        target_sketches.alias("t"), "booking_day", "full"
    )
    # All three terms are estimated at the same sampling rate, so identical content gives exactly 1.
    intersection = "theta_sketch_estimate(theta_intersection(s.sketch, t.sketch))"
    source_only = "theta_sketch_estimate(theta_difference(s.sketch, t.sketch))"
    target_only = "theta_sketch_estimate(theta_difference(t.sketch, s.sketch))"
    return joined.selectExpr(
        "booking_day",
        "coalesce(s.row_count, 0) AS source_rows",
        "coalesce(t.row_count, 0) AS target_rows",
        f"coalesce(try_divide({intersection}, {intersection} + {source_only} + {target_only}), 0D) AS similarity",
    )
