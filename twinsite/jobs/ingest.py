"""Ingest jobs that overwrite the primary site's transaction dataset and verify the written data."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, when

from twinsite.concurrency import run_concurrently
from twinsite.errors import ValidationFailed
from twinsite.functions.times import Period
from twinsite.functions.transactions import BOOKING_PERIOD, column_validity_checks
from twinsite.jobs.guard import WriteAction, check_no_overlap, check_write
from twinsite.operators.skew import mark_first
from twinsite.sources.datasets import build_dataset_path, read_dataset, write_verified
from twinsite.sources.generator import DEFAULT_ACCOUNTS, generate_transactions
from twinsite.sources.tables import TRANSACTIONS_SCHEMA, enforce_schema
from twinsite.storage import run_scope
from twinsite.workspace import materialize

_log = logging.getLogger(__name__)

# The reject reason for an invalid value in each column. A row gets the first reason that applies.
_REJECT_REASONS = {
    "transaction_id": "bad_id",
    "account_number": "bad_account",
    "transaction_type": "bad_type",
    "amount": "bad_amount",
    "transaction_timestamp": "bad_time",
}


@dataclass(frozen=True)
class IngestReport:
    """The result of an ingest, with row counts taken from the written files."""

    path: str
    action: WriteAction
    row_count: int
    quarantined_rows: int = 0


def ingest_generated(
    spark: SparkSession,
    rows: int,
    seed: int,
    base_uri: str,
    folder: str,
    file_name: str,
    accounts: int = DEFAULT_ACCOUNTS,
    period: Period = BOOKING_PERIOD,
) -> IngestReport:
    """Overwrite the primary dataset with ``rows`` generated transactions; fail unless all can be read back."""
    path = build_dataset_path(base_uri, folder, file_name)
    transactions = generate_transactions(spark, rows, seed, accounts, period)
    action = check_write(spark, path)
    _log.info("Ingesting %d transactions into %s (%s)", rows, path, action)
    written = write_verified(transactions, path)
    if written.row_count != rows:
        raise ValidationFailed(
            f"{path} holds {written.row_count} rows instead of {rows}"
        )
    return IngestReport(path, action, written.row_count)


def with_reject_reason(raw: DataFrame, period: Period = BOOKING_PERIOD) -> DataFrame:
    """Add ``reject_reason``: the first validation rule that a row fails, or null if the row is valid.

    Among valid rows with the same id, the earliest booking is kept and the duplicates are marked ``repeated_id``.
    """
    checks = column_validity_checks(period)
    first_failure = coalesce(
        *(when(~checks[column], reason) for column, reason in _REJECT_REASONS.items())
    )
    # Nulls sort first, so a valid row always ranks ahead of an invalid row with the same id.
    order_by = [
        "reject_reason",
        "transaction_timestamp",
        "account_number",
        "transaction_type",
        "amount",
    ]
    ranked = mark_first(
        raw.withColumn("reject_reason", first_failure),
        ["transaction_id"],
        order_by,
        "has_id",
    )
    return ranked.selectExpr(
        *raw.columns,
        "coalesce(reject_reason, if(has_id, NULL, 'repeated_id')) AS reject_reason",
    )


@run_scope()
def ingest_validated(
    spark: SparkSession,
    raw: str,
    primary: str,
    quarantine: str,
    period: Period = BOOKING_PERIOD,
) -> IngestReport:
    """Write valid input rows to the primary dataset, and quarantine the rest with their reject reasons."""
    action = check_write(spark, primary, raw)
    check_no_overlap(spark, quarantine, raw, primary)
    input_df = enforce_schema(read_dataset(spark, raw), TRANSACTIONS_SCHEMA)
    # Validate all rows before overwriting the primary dataset, so unreadable input cannot cause data loss.
    validated_df = materialize(with_reject_reason(input_df, period), "judged-delivery")
    steps = [
        partial(
            write_verified,
            validated_df.filter("reject_reason IS NULL").drop("reject_reason"),
            primary,
        ),
        partial(
            write_verified, validated_df.filter("reject_reason IS NOT NULL"), quarantine
        ),
        # This count reads only Parquet footers and is independent of the writes that it checks.
        input_df.count,
    ]
    written, rejected, input_count = run_concurrently(spark, steps)
    if written.row_count + rejected.row_count != input_count:
        raise ValidationFailed(
            f"{written.row_count} stored and {rejected.row_count} quarantined rows do not add up to {input_count}"
        )
    _log.info(
        "Stored %d rows in %s and quarantined %d",
        written.row_count,
        primary,
        rejected.row_count,
    )
    return IngestReport(primary, action, written.row_count, rejected.row_count)
