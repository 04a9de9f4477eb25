"""Schemas, paths and readers for the tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinsite.errors import ValidationFailed
from twinsite.operators.compare import find_mismatched_columns

TRANSACTIONS_SCHEMA = (
    "transaction_id string, account_number string, transaction_type string, amount double,"
    " transaction_timestamp string"
)
CHANGES_SCHEMA = f"change_id bigint, change_type string, {TRANSACTIONS_SCHEMA}, committed_at timestamp_ntz, received_at timestamp_ntz"
SYNC_REQUESTS_SCHEMA = "request_id bigint, job_id bigint, logical_date date, requested_at timestamp_ntz, run_type string"
RUN_LEDGER_SCHEMA = (
    "event_id bigint, job_id bigint, logical_date date, task string, attempt int, state string,"
    " ts timestamp_ntz, record_count bigint, message string"
)
JOB_CONFIGS_SCHEMA = (
    "job_id bigint, kind string, upstream_job_id bigint, source_site_id bigint, source_path string,"
    " target_site_id bigint, target_path string, start_date date"
)
FILE_LISTING_SCHEMA = (
    "entry_id bigint, site_id bigint, path string, is_dir boolean, size_bytes bigint, modified_at timestamp_ntz,"
    " footer_rows bigint, footer_columns array<struct<name:string,data_type:string>>"
)
SITES_SCHEMA = "site_id bigint, site_name string, site_role string, base_uri string"
SITE_PROBES_SCHEMA = "probe_id bigint, site_id bigint, service string, probed_at timestamp_ntz, response string"
FILE_CHECKSUMS_SCHEMA = "entry_id bigint, checksum string"
VALIDATED_FILES_SCHEMA = (
    "record_id bigint, site_id bigint, path string, size_bytes bigint, modified_at timestamp_ntz, checksum string,"
    " validated_at timestamp_ntz"
)
SITE_LINKS_SCHEMA = (
    "link_id bigint, from_site_id bigint, to_site_id bigint, bytes_per_second bigint"
)

TABLE_SCHEMAS = {
    "primary_transactions": TRANSACTIONS_SCHEMA,
    "replica_transactions": TRANSACTIONS_SCHEMA,
    "transaction_changes": CHANGES_SCHEMA,
    "sync_requests": SYNC_REQUESTS_SCHEMA,
    "run_ledger": RUN_LEDGER_SCHEMA,
    "job_configs": JOB_CONFIGS_SCHEMA,
    "file_listing": FILE_LISTING_SCHEMA,
    "sites": SITES_SCHEMA,
    "site_probes": SITE_PROBES_SCHEMA,
    "file_checksums": FILE_CHECKSUMS_SCHEMA,
    "validated_files": VALIDATED_FILES_SCHEMA,
    "site_links": SITE_LINKS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding an inference job; infer the schema if none is declared."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def enforce_schema(rows: DataFrame, schema_ddl: str) -> DataFrame:
    """Return ``rows`` with columns in schema order; raise if column names or types differ from the schema."""
    schema = StructType.fromDDL(schema_ddl)
    if mismatched_columns := find_mismatched_columns(schema, rows.schema):
        raise ValidationFailed(
            f"columns differ from the declared schema: {', '.join(mismatched_columns)}"
        )
    return rows.select(*schema.names)


def create_local_dataframe(
    spark: SparkSession, columns: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame from local rows, such as job results. Uses Arrow so reads need no Python worker."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
