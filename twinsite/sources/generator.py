"""Deterministic generator of synthetic bank transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, greatest, length, lit, lpad

from twinsite.errors import InvalidSetting
from twinsite.functions.times import Period, timestamp_literal, add_seconds
from twinsite.functions.transactions import (
    BOOKING_PERIOD,
    MAX_AMOUNT,
    MIN_AMOUNT,
    TRANSACTION_TYPES,
)

DEFAULT_ACCOUNTS = 20

# The maximum is about 128 MiB of Parquet per task; below the minimum, a task is not worth its overhead.
_MAX_ROWS_PER_TASK = 6_000_000
_MIN_ROWS_PER_TASK = 25_000


def generate_transactions(
    spark: SparkSession,
    num_rows: int = 100,
    seed: int = 42,
    num_accounts: int = DEFAULT_ACCOUNTS,
    period: Period = BOOKING_PERIOD,
) -> DataFrame:
    """Generate transactions ``TXN0001`` to ``TXN<num_rows>`` with uniform, independent accounts, types, amounts and times.

    Each value is a hash of the seed, the column and the row number. Unlike ``rand``, that does not
    depend on partitioning, so the same arguments give the same rows on any cluster and after any retry.
    """
    if num_rows is None or num_rows < 0:
        raise InvalidSetting(f"the row count must be zero or more, not {num_rows}")
    if seed is None:
        raise InvalidSetting("the seed is not set")
    if num_accounts < 1:
        raise InvalidSetting(f"there must be at least one account, not {num_accounts}")

    def build_random_expr(name: str, num_values: int) -> str:
        return f"pmod(xxhash64({seed:d}L, '{name}', id), {num_values:d}L) AS {name}"

    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_ROWS_PER_TASK
    )
    random_values = spark.range(
        1,
        num_rows + 1,
        numPartitions=max(parallelism, num_rows // _MAX_ROWS_PER_TASK + 1),
    ).selectExpr(
        "id",
        build_random_expr("account", num_accounts),
        build_random_expr("type", len(TRANSACTION_TYPES)),
        build_random_expr("cents", (MAX_AMOUNT - MIN_AMOUNT) * 100 + 1),
        build_random_expr("second", period.days * 86_400),
    )
    return random_values.select(
        _format_id("TXN", col("id"), 4).alias("transaction_id"),
        _format_id("ACCT", col("account") + 1, 5).alias("account_number"),
        get(lit(list(TRANSACTION_TYPES)), col("type").cast("int")).alias(
            "transaction_type"
        ),
        ((col("cents") + MIN_AMOUNT * 100) / 100).alias("amount"),
        add_seconds(timestamp_literal(period.first), col("second"))
        .cast("string")
        .alias("transaction_timestamp"),
    )


def _format_id(prefix: str, number: Column, min_digits: int) -> Column:
    text = number.cast("string")
    # lpad truncates strings longer than the target width.
    return concat(lit(prefix), lpad(text, greatest(length(text), lit(min_digits)), "0"))
