from __future__ import annotations

import math
from collections import Counter
from itertools import combinations, product

import pytest

from tests.support import (
    NAN,
    to_multiset,
    booking,
    session_settings,
    write_test_dataset,
    make_transactions_df,
)
from twinsite.errors import InvalidSetting, ValidationFailed, WriteRefused
from twinsite.functions.times import Period
from twinsite.jobs.ingest import ingest_generated, ingest_validated
from twinsite.plans.reconciliation.inspection import check_rules
from twinsite.sources.datasets import read_dataset
from twinsite.sources.generator import generate_transactions
from twinsite.sources.tables import TRANSACTIONS_SCHEMA, enforce_schema, read_table


def test_generated_transactions_pass_all_data_quality_rules(spark):
    df = enforce_schema(generate_transactions(spark, 10_050), TRANSACTIONS_SCHEMA)
    assert check_rules(df).where("NOT passed").isEmpty()
    assert to_multiset(df.select("transaction_id")) == to_multiset(
        (f"TXN{number:04d}",) for number in range(1, 10_051)
    )


def test_generated_values_are_uniform_and_independent(spark):
    transactions = generate_transactions(spark, 60_000).toPandas()
    dimensions = [
        (20, transactions.account_number),
        (4, transactions.transaction_type),
        (10, ((transactions.amount - 10_000) // 49_000).clip(upper=9)),
        (13, transactions.transaction_timestamp.str[:10]),
        (24, transactions.transaction_timestamp.str[11:13]),
    ]
    for grouping in [*combinations(dimensions, 1), *combinations(dimensions, 2)]:
        num_groups = math.prod(cardinality for cardinality, _ in grouping)
        counts, expected = (
            Counter(zip(*(values for _, values in grouping))),
            len(transactions) / num_groups,
        )
        assert len(counts) == num_groups
        assert max(abs(count - expected) for count in counts.values()) < 5 * math.sqrt(
            expected
        )


def test_generated_rows_depend_only_on_seed(spark):
    baseline_rows = to_multiset(generate_transactions(spark, 100, seed=7))
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert baseline_rows <= to_multiset(
            generate_transactions(spark, 80_000, seed=7)
        )
    assert not baseline_rows & to_multiset(generate_transactions(spark, 100, seed=8))


def test_ingest_overwrites_entire_dataset(spark, tmp_path):
    reports = [
        ingest_generated(spark, num_rows, 1, f"file:{tmp_path}/", "/bank/", "t.parquet")
        for num_rows in (100, 7, 0)
    ]
    assert [report.action for report in reports] == ["new", "overwrite", "overwrite"]
    assert [report.row_count for report in reports] == [100, 7, 0]
    assert enforce_schema(
        spark.read.parquet(str(tmp_path / "bank/t.parquet")), TRANSACTIONS_SCHEMA
    ).isEmpty()


@pytest.mark.parametrize(
    "wrong",
    [
        {"rows": -1},
        {"rows": None},
        {"seed": None},
        {"base_uri": ""},
        {"folder": None},
        {"file_name": "/"},
        {"file_name": ".."},
    ],
)
def test_ingest_rejects_missing_or_invalid_settings(spark, tmp_path, wrong):
    settings = {
        "rows": 1,
        "seed": 1,
        "base_uri": str(tmp_path),
        "folder": "bank",
        "file_name": "t",
    }
    with pytest.raises(InvalidSetting):
        ingest_generated(spark, **settings | wrong)
    assert not list(tmp_path.iterdir())


def test_ingest_uses_configured_accounts_and_period(spark, tmp_path):
    period = Period.parse("2028-02-29/2028-03-01")
    report = ingest_generated(
        spark, 200, 1, str(tmp_path), "bank", "t", accounts=2, period=period
    )
    account_days_df = read_dataset(spark, report.path).selectExpr(
        "account_number", "left(transaction_timestamp, 10)"
    )
    assert set(to_multiset(account_days_df)) == set(
        product(["ACCT00001", "ACCT00002"], ["2028-02-29", "2028-03-01"])
    )


def test_ingest_quarantines_malformed_rows_before_deduplicating(spark, tmp_path):
    malformed = booking(1, NAN, day=1)
    earliest = booking(1, day=2)
    later = booking(1, day=3)
    raw_path = write_test_dataset(
        make_transactions_df(spark, [later, malformed, earliest, earliest]),
        tmp_path / "raw",
    )
    report = ingest_validated(
        spark, raw_path, str(tmp_path / "primary"), str(tmp_path / "quarantine")
    )
    assert (report.row_count, report.quarantined_rows) == (1, 3)
    assert to_multiset(read_dataset(spark, report.path)) == to_multiset([earliest])
    rejected = [
        (*malformed, "bad_amount"),
        (*earliest, "repeated_id"),
        (*later, "repeated_id"),
    ]
    assert to_multiset(
        read_dataset(spark, str(tmp_path / "quarantine"))
    ) == to_multiset(rejected)


def test_ingest_rejects_schema_mismatch_or_quarantine_inside_target(spark, tmp_path):
    raw_path = write_test_dataset(
        make_transactions_df(spark, [booking(1)]).withColumnRenamed("amount", "value"),
        tmp_path / "raw",
    )
    with pytest.raises(ValidationFailed, match="amount, value"):
        ingest_validated(
            spark, raw_path, str(tmp_path / "primary"), str(tmp_path / "quarantine")
        )
    with pytest.raises(WriteRefused):
        ingest_validated(
            spark,
            raw_path,
            str(tmp_path / "primary"),
            str(tmp_path / "primary/quarantine"),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]
