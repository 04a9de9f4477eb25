"""Skew-resistant joins and rankings for data with hot keys.

Adaptive execution splits a skewed join only if both inputs come directly from a shuffle. That excludes
the most common case here, a join against a freshly aggregated table, and it never applies to windows. These
operators detect hot keys from a sample and salt only those keys. The sample affects how rows are
partitioned, but not the result.

The salt is the row hash plus the input partition ID. The hash splits a key that is already concentrated in one
partition, and the partition ID separates exact duplicates. Unlike a random salt, it is stable across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from twinsite.functions.values import content_hash

# A key with fewer rows than this fits in a single task, regardless of its share of the data.
MIN_HOT_ROWS = 50_000
_SAMPLES_PER_HOT_KEY = 50


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_key_hashes(
    rows: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> list[int]:
    """Return hashes of the keys that would each fill a shuffle partition, at most one per partition."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    min_rows = min_rows or MIN_HOT_ROWS
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sample = (
        rows.select(*keys).sample(fraction, seed=0).select(xxhash64(*keys).alias("key"))
    )
    top_key_counts = dict(
        sample.rollup("key")
        .count()
        .orderBy(desc("count"))
        .limit(num_partitions + 1)
        .collect()
    )
    sample_size = top_key_counts.pop(None, 0)
    threshold = max(sample_size / num_partitions, min_rows * fraction)
    return [key for key, count in top_key_counts.items() if count >= threshold]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    min_rows: int | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, with a ``lookup`` that has few rows per key.

    Rows with a hot key are salted across all partitions, and matching lookup rows are replicated for each salt.
    Spark decides whether to broadcast the lookup based on its size.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot keep unmatched lookup rows: {how}")
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"the join keys {list(keys)} must have the same types on both sides"
        )
    hot_key_hashes = find_hot_key_hashes(rows, keys, min_rows)
    if not hot_key_hashes:
        return rows.join(lookup, list(keys), how)
    num_salts = get_shuffle_partitions(rows.sparkSession)
    is_hot = xxhash64(*keys).isin(hot_key_hashes)
    salted_rows = rows.withColumn("_salt", when(is_hot, _salt(rows)).otherwise(0))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> DataFrame:
    """Inner join two DataFrames that may both have hot keys, salting each key on the side where it is skewed."""
    hot_key_hashes = find_hot_key_hashes(right, keys, min_rows)
    if not hot_key_hashes:
        return salted_join(left, right, keys, min_rows=min_rows)
    is_hot = xxhash64(*keys).isin(hot_key_hashes)
    swapped_join = salted_join(
        right.filter(is_hot), left.filter(is_hot), keys, min_rows=min_rows
    )
    return salted_join(
        left.filter(~is_hot), right.filter(~is_hot), keys, min_rows=min_rows
    ).unionByName(swapped_join)


def mark_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Keep all rows and add a flag that is true only for the first row per key, sorted by ``order_by``.

    Hot keys are ranked in two stages: first within each salt bucket, then across the buckets' first rows.
    """
    is_first_for_key = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1
    )
    hot_key_hashes = find_hot_key_hashes(rows, keys)
    if not hot_key_hashes:
        return rows.withColumn(name, is_first_for_key)
    is_hot = xxhash64(*keys).isin(hot_key_hashes)
    is_first_in_bucket = (
        row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*order_by)) == 1
    )
    merge_bucket = -1
    return (
        rows.filter(is_hot)
        .withColumn("_heat", _salt(rows))
        # Force a shuffle, or the window could reuse an existing partitioning by key and leave the hot key unsplit.
        .repartition(*keys, "_heat")
        .withColumn(
            "_heat", when(is_first_in_bucket, merge_bucket).otherwise(col("_heat"))
        )
        .withColumn(name, is_first_in_bucket & (col("_heat") == merge_bucket))
        .drop("_heat")
        .union(rows.filter(~is_hot).withColumn(name, is_first_for_key))
    )


def _salt(rows: DataFrame) -> Column:
    num_salts = get_shuffle_partitions(rows.sparkSession)
    return (
        (pmod(content_hash(rows.schema), num_salts) + spark_partition_id()) % num_salts
    ).cast("int")
