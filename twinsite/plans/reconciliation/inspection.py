"""Dataset inspection: row previews, data quality checks and column profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from twinsite.functions.times import Period
from twinsite.functions.transactions import BOOKING_PERIOD, column_validity_checks
from twinsite.functions.values import as_column, quoted
from twinsite.operators.compare import union_sides, side_counts

# Maps each transaction column to the name of its validation rule.
_RULES = {
    "transaction_id": "id_format",
    "account_number": "account_format",
    "transaction_type": "type_known",
    "amount": "amount_valid",
    "transaction_timestamp": "time_valid",
}

# A profiling task keeps every distinct value it reads in memory, which can take 30 times the size on disk.
PROFILED_BYTES_PER_TASK = 6 * 1024 * 1024


def preview(
    rows: DataFrame, order_by: Sequence[Column | str], count: int = 5
) -> DataFrame:
    """Return the first ``count`` rows in ascending order, nulls last, untruncated and numbered by ``position``.

    Each task keeps only its local top N rows, which avoids a global sort.
    """
    sort_keys = [as_column(key) for key in order_by]
    top_rows = rows.orderBy(*(key.asc_nulls_last() for key in sort_keys)).limit(count)
    sort_struct = struct(
        *(struct(key.isNull(), key) for key in sort_keys), struct("*").alias("row")
    )
    numbered = top_rows.agg(
        sort_array(collect_list(sort_struct)).alias("rows")
    ).selectExpr("posexplode(rows.row)")
    return numbered.selectExpr("pos + 1 AS position", "col.*")


def check_rules(transactions: DataFrame, period: Period = BOOKING_PERIOD) -> DataFrame:
    """Count the rows that violate each transaction schema rule, evaluating the rules independently.

    The five column-level rules share one scan without a shuffle; only the ids are shuffled, for the
    uniqueness check.
    """

    def build_rule_result(
        rule: str, checked: Column, failed: Column, nulls: Column
    ) -> Column:
        counts = {"checked_rows": checked, "failed_rows": failed, "null_rows": nulls}
        return struct(
            lit(rule).alias("rule"),
            *(zeroifnull(n).alias(name) for name, n in counts.items()),
        )

    validity_checks = column_validity_checks(period)
    column_results = [
        build_rule_result(
            rule,
            F.count("*"),
            count_if(~validity_checks[column]),
            count_if(isnull(column)),
        )
        for column, rule in _RULES.items()
    ]
    uniqueness_result = build_rule_result(
        "id_unique",
        F.sum("count"),
        expr("sum(count) FILTER (WHERE count > 1)"),
        expr("sum(count) FILTER (WHERE count > 1 AND transaction_id IS NULL)"),
    )
    results = transactions.agg(array(*column_results).alias("outcomes")).union(
        transactions.groupBy("transaction_id").count().agg(array(uniqueness_result))
    )
    return results.selectExpr("inline(outcomes)").selectExpr(
        "*", "failed_rows = 0 AS passed"
    )


def profile_columns(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compute exact null, distinct and most frequent value counts, plus min and max, per side and column.

    Min and max cover the finite values of floating-point columns and the string length of all others. One
    aggregation counts values for all columns of both sides, so shared values land in the same partition.
    Read large tables in partitions of about ``PROFILED_BYTES_PER_TASK``; see ``session.with_min_partitions``.
    """

    def to_value_struct(field: StructField) -> Column:
        value = col(quoted(field.name))
        null = lit(None)
        text, number = (
            (null, value)
            if isinstance(field.dataType, (FloatType, DoubleType))
            else (value, null)
        )
        return struct(
            lit(field.name).alias("column_name"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    unpivoted = union_sides(source, target).select(
        "in_source", inline(array(*map(to_value_struct, source.schema)))
    )
    value_counts = unpivoted.groupBy("column_name", "text", "number").agg(
        *side_counts()
    )
    # Add a zero count for each column so that it still appears in the report when the inputs are empty.
    zero_counts = source.sparkSession.range(1, numPartitions=1).select(
        explode(lit(source.columns)).alias("column_name"),
        expr("0L AS source_rows"),
        expr("0L AS target_rows"),
    )
    by_side = value_counts.unionByName(
        zero_counts, allowMissingColumns=True
    ).selectExpr(
        "stack(2, 'source', source_rows, 'target', target_rows) AS (side, n)",
        "column_name",
        "text IS NULL AND number IS NULL AS is_null",
        "length(text) AS length",
        "if(abs(number) < double('Infinity'), number, NULL) AS finite",
    )
    return by_side.groupBy("side", "column_name").agg(
        expr("sum(n) AS row_count"),
        expr("sum(if(is_null, n, 0)) AS null_count"),
        expr("count_if(n > 0 AND NOT is_null) AS distinct_count"),
        expr("max(if(is_null, 0, n)) AS top_count"),
        expr("min(length) FILTER (WHERE n > 0) AS min_length"),
        expr("max(length) FILTER (WHERE n > 0) AS max_length"),
        expr("min(finite) FILTER (WHERE n > 0) AS min_number"),
        expr("max(finite) FILTER (WHERE n > 0) AS max_number"),
    )
