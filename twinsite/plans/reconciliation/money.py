"""Financial reconciliation between the sites. Amounts are summed as integer cents to keep totals exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from twinsite.functions.transactions import (
    booked_at,
    booking_day,
    amount_in_cents,
    type_group,
)
from twinsite.operators.compare import union_sides, side_counts
from twinsite.operators.scans import Measure, Span, ordered_scan
from twinsite.operators.skew import salted_join
from twinsite.workspace import materialize


def compute_control_totals(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count rows and sum cents per side by booking day and type, with subtotals and a grand total labelled ``all``."""
    detail_totals = (
        union_sides(source, target)
        .withColumns(
            {
                "booking_day": booking_day(),
                "type_group": type_group(),
                "cents": amount_in_cents(),
            }
        )
        .groupBy("booking_day", "type_group")
        .agg(*side_counts(), *_sum_cents_by_side())
    )
    # Derive subtotals from the few aggregated rows; a cube would process every transaction four times.
    expanded = detail_totals.withColumn(
        "booking_day", expr("explode(array(booking_day, 'all'))")
    ).withColumn("type_group", expr("explode(array(type_group, 'all'))"))
    zero_total = source.sparkSession.sql("SELECT 'all', 'all', 0L, 0L, 0L, 0L")
    return (
        expanded.union(zero_total)
        .groupBy("booking_day", "type_group")
        .agg(*(F.sum(name).alias(name) for name in detail_totals.columns[2:]))
        .selectExpr(
            "*", "source_rows = target_rows AND source_cents = target_cents AS balanced"
        )
    )


def compute_account_running_totals(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each account's running total per side, and their difference, at every booking time on either side."""
    bookings = (
        union_sides(source, target)
        .filter("account_number IS NOT NULL")
        .select(
            "account_number",
            booked_at().alias("booked_at"),
            amount_in_cents().alias("cents"),
            "in_source",
        )
        .filter("booked_at IS NOT NULL")
        .groupBy("account_number", "booked_at")
        .agg(*_sum_cents_by_side())
    )
    running_totals = ordered_scan(
        materialize(bookings, "bookings"),
        ["account_number"],
        ["booked_at"],
        source_total=Measure("sum", "source_cents"),
        target_total=Measure("sum", "target_cents"),
    )
    return running_totals.selectExpr(
        "account_number",
        "booked_at",
        "source_total AS source_cents",
        "target_total AS target_cents",
        "source_total - target_total AS gap_cents",
    )


def rank_failover_losses(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Rank accounts by the total absolute amount of transactions whose id is missing from the replica.

    Ties share a rank, so ranks and cumulative shares are computed once per distinct loss and joined back.
    """
    replicated_ids = (
        replica.select("transaction_id").distinct().withColumn("replicated", lit(True))
    )
    primary_amounts = primary.filter("account_number IS NOT NULL").select(
        "transaction_id", "account_number", F.abs(amount_in_cents()).alias("cents")
    )
    account_totals = (
        salted_join(primary_amounts, replicated_ids, ["transaction_id"], "left")
        .groupBy("account_number")
        .agg(
            expr("count(*) AS account_rows"),
            expr("count_if(replicated IS NULL) AS lost_rows"),
            expr("sum(if(replicated IS NULL, cents, 0)) AS lost_cents"),
        )
    )
    losses = materialize(account_totals.filter("lost_rows > 0"), "losses")
    # Use decimals: the sum over all accounts can overflow a bigint even if no single account's total does.
    total_loss_expr = "cast(lost_cents AS decimal(19,0)) * cast(count AS decimal(15,0))"
    loss_ranks = ordered_scan(
        losses.groupBy("lost_cents")
        .count()
        .selectExpr("*", "-lost_cents AS greatest_first"),
        [],
        ["greatest_first"],
        accounts_ahead=Measure("sum", "count", Span.BEFORE),
        cents_so_far=Measure("sum", total_loss_expr),
        all_cents=Measure("sum", total_loss_expr, Span.WHOLE),
    ).selectExpr(
        "lost_cents",
        "coalesce(accounts_ahead, 0) + 1 AS loss_rank",
        "try_divide(double(cents_so_far), double(all_cents)) AS cumulative_share",
    )
    return salted_join(losses, loss_ranks, ["lost_cents"]).select(
        *losses.columns, "loss_rank", "cumulative_share"
    )


def _sum_cents_by_side() -> list[Column]:
    return [
        expr("sum(if(in_source, cents, 0)) AS source_cents"),
        expr("sum(if(in_source, 0, cents)) AS target_cents"),
    ]
