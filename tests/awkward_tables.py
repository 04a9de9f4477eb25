"""Generate small random tables with frequent edge cases.

All values are synthetic, and many are deliberately invalid. They are sampled from small pools, so
ties, duplicates, hot keys, nulls, cycles and boundary values occur often.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

Row = dict[str, Any]

EDGE_CASE_IDS = [
    "",
    "txn0001",
    "TXN0001 ",
    "TXN0001\n",
    "TXN001",
    "TXN00000063",
    "TXN０００１",
]
EDGE_CASE_IDS += ["TXN" + "9" * 18, "TXN" + "9" * 19]
ACCOUNTS = ["ACCT00042"] * 8 + ["ACCT00001", "ACCT00002", "ACCT123456"]
ACCOUNTS += ["acct00001", "ACCT0001", "ACCT00001\n", "", "😀", None]
TYPES = ["DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT"] * 3 + [
    "payment",
    " DEPOSIT",
    "",
    None,
]
AMOUNTS = [10_000.0, 500_000.0, 20_000.1, 12_345.67] * 4 + [
    *(
        9_999.99,
        500_000.01,
        10_000.125,
        -10_000.125,
        20_000.003,
        0.0,
        1e12,
        -1e12,
        1.1e12,
        1e300,
    ),
    *(float("nan"), float("inf"), float("-inf"), None),
]
TIMES = [
    "2025-06-01 00:00:00",
    "2025-06-13 23:59:59",
    *(f"2025-06-05 10:{minute:02d}:00" for minute in range(20)),
] + [
    # 02:30 on this day does not exist in New York (DST gap).
    "2025-03-09 02:30:00",
    *(
        "2025-06-14 00:00:00",
        "1969-12-31 23:59:59",
        "2024-02-29 01:00:00",
        "9999-12-31 23:59:59",
    ),
    *(
        "2025-02-29 01:00:00",
        "2025-06-05 24:00:00",
        "2025-06-05 23:59:60",
        "2025-6-5 10:00:00",
        "2025-06-05T10:00:00",
    ),
    *(
        "2025-06-05 10:00:00\n",
        " 2025-06-05 10:00:00",
        "2025-06-05 10:00:00.0",
        "2025-06-05",
        "",
        None,
    ),
]
SEGMENTS = (
    ["a"] * 6 + ["b"] * 4 + ["b_copy", "B", "é x", "_temporary", ".hidden", "..", "a*"]
)
STATES = (
    ["running"] * 5
    + ["success"] * 5
    + ["failed"] * 2
    + ["skipped", "upstream_failed", "Success", None]
)
MESSAGES = [
    "Disk 12 full",
    " disk 7 FULL \nat line 3",
    "É ٣\tx\r\n",
    "#",
    "  ",
    "\nlate",
    "Unknown",
    "",
    None,
]
RESPONSES = ["ok"] * 3 + ["safemode is on", "<b>\nSafemode is on</b>", "", None, None]
DAYS = [date(2025, 6, 13)] * 4 + [
    date(2025, 6, 12),
    date(2025, 6, 6),
    date(2025, 5, 17),
    date(2025, 3, 9),
]
OFFSETS = [
    0,
    0.000001,
    0.5,
    10,
    29.999999,
    30,
    31,
    59,
    60,
    60.5,
    90,
    300,
    600,
    600.000001,
    660,
    661,
]
OFFSETS += [3600, 3601, 50_400, 90_000]
JOB_COUNT = 40


def write_edge_case_tables(output_dir: Path, schema_dir: str, seed: int) -> str:
    """Write the generated tables using the schemas of the same-named tables in ``schema_dir``."""
    for name, rows in _TableGenerator(seed).build().items():
        schema = pq.ParquetDataset(f"{schema_dir}/{name}.parquet").schema
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path, schema_dir: str) -> str:
    for file in Path(schema_dir).glob("*.parquet"):
        pq.write_table(
            pq.ParquetDataset(file).schema.empty_table(), output_dir / file.name
        )
    return str(output_dir)


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def build(self) -> dict[str, list[Row]]:
        transactions = [self.transaction() for _ in range(400)]
        receipts = [self.receipt(i) for i in range(60)]
        return {
            "primary_transactions": self.repeated(transactions),
            "replica_transactions": self.repeated(
                self.damaged(transactions, self.transaction)
            ),
            "transaction_changes": self.repeated(
                [row for i in range(150) for row in self.deliveries(i)]
            ),
            "primary_receipts": receipts,
            "replica_receipts": self.repeated(
                self.damaged(receipts, lambda: self.receipt(self.random.randrange(80)))
            ),
            "sites": [
                {
                    "site_id": site_id,
                    "site_name": f"s{site_id}",
                    "site_role": "primary",
                    "base_uri": uri,
                }
                for site_id, uri in enumerate(
                    [
                        "hdfs://one.invalid",
                        "hdfs://two.invalid//",
                        "hdfs://one.invalid/",
                    ],
                    1,
                )
            ],
            "job_configs": [self.job(i) for i in range(JOB_COUNT)],
            "sync_requests": [self.request(i) for i in range(200)],
            "run_ledger": self.repeated([self.event(i) for i in range(2500)]),
            "file_listing": [self.entry(i) for i in range(150)],
            "site_probes": self.repeated([self.probe(i) for i in range(200)]),
            "file_checksums": [
                {"entry_id": i, "checksum": self.checksum()} for i in range(20, 160)
            ],
            "validated_files": [self.validation(i) for i in range(200)],
            "site_links": [
                {
                    "link_id": 1,
                    "from_site_id": 2,
                    "to_site_id": 1,
                    "bytes_per_second": 1000,
                }
            ],
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def repeated(self, rows: list[Row]) -> list[Row]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def damaged(self, rows: list[Row], row_factory) -> list[Row]:
        replica_rows = [row_factory() for _ in range(len(rows) // 10)]
        for row in rows:
            column = self.pick(list(row))
            if self.chance(0.7):
                replica_rows.append(
                    {**row, column: row_factory()[column]} if self.chance(0.3) else row
                )
        return replica_rows

    def transaction_id(self) -> str:
        serial = self.pick(
            [self.random.randrange(200), self.random.randrange(9_990, 10_010), 42]
        )
        return self.pick(EDGE_CASE_IDS) if self.chance(0.05) else f"TXN{serial:04d}"

    def transaction(self) -> Row:
        return {
            "transaction_id": self.transaction_id(),
            "account_number": (
                self.pick(ACCOUNTS)
                if self.chance(0.7)
                else f"ACCT{self.random.randrange(60):05d}"
            ),
            "transaction_type": self.pick(TYPES),
            "amount": self.pick(AMOUNTS),
            "transaction_timestamp": self.pick(TIMES),
        }

    def deliveries(self, change_id: int) -> list[Row]:
        start = self.pick(
            [
                "2025-06-12 10:00",
                "2025-06-13 11:50",
                "2025-03-09 02:00",
                "1969-12-31 23:59",
            ]
        )
        committed_at = datetime.fromisoformat(start) + timedelta(
            seconds=self.pick(OFFSETS)
        )
        return [
            {
                "change_id": change_id,
                "change_type": self.pick(["INSERT", "UPDATE", "DELETE", "delete"]),
                **self.transaction(),
                "committed_at": committed_at,
                "received_at": committed_at + timedelta(seconds=lag),
            }
            for lag in self.random.sample([-5, *OFFSETS], self.pick([1, 1, 2]))
        ]

    def receipt(self, receipt_id: int) -> Row:
        legs = [
            {"ledger_code": 1, "amount": float("nan")},
            {"ledger_code": None, "amount": 1.0},
        ]
        payees = [
            {"name": "x", "town": None},
            {"name": None, "town": "x"},
            {"name": None, "town": None},
            None,
        ]
        return {
            "receipt_id": receipt_id,
            "transaction_id": self.pick(
                [self.transaction_id(), self.transaction_id(), "TXN7777", None]
            ),
            "branch_code": self.pick(["007", "7", "010", "", None]),
            "issued_at": self.pick(
                [datetime(2025, 3, 9, 2, 30, 0, 1), datetime(2025, 3, 9, 3, 30, 0, 1)]
            ),
            "value_date": self.pick([date(2025, 6, 1), date(1500, 1, 1), None]),
            "fee": self.pick([Decimal("1.50"), Decimal("-0.01"), None]),
            "fx_rate": self.pick([1.5, float("nan"), None]),
            "printed": self.pick([True, False, None]),
            "payee": self.pick(payees),
            "legs": self.pick(
                [
                    legs,
                    legs[::-1],
                    [None],
                    [{"ledger_code": None, "amount": None}],
                    [],
                    None,
                ]
            ),
            "tags": self.pick(
                [
                    [("a", "1"), ("b", None)],
                    [("b", None), ("a", "1")],
                    [("a", "1")],
                    [],
                    None,
                ]
            ),
            "seal": self.pick([b"\x00", b"\xff\x00", b"", None]),
            "note": self.pick(["é", "é", "a\nb", "", None]),
        }

    def path(self, max_segments: int) -> str:
        segments = self.random.choices(
            SEGMENTS, k=self.random.randint(2, max_segments) if self.chance(0.95) else 0
        )
        return (
            self.pick(["/", "/", "//", ""])
            + self.pick(["/", "/", "//"]).join(segments)
            + self.pick(["", "", "/"])
        )

    def job(self, job_id: int) -> Row:
        location_fields = {}
        for side in ("source", "target"):
            location_fields[f"{side}_site_id"] = self.pick(
                [1] * 8 + [2] * 4 + [3, 9, None]
            )
            location_fields[f"{side}_path"] = (
                self.path(3) if self.chance(0.95) else None
            )
        return {
            "job_id": job_id,
            "kind": self.pick(["sync"] * 7 + ["ingest"] * 2 + ["Sync"]),
            "upstream_job_id": self.pick(
                [job_id - 1, job_id - 1, job_id + 2, self.job_id(), self.job_id(), None]
            ),
            **location_fields,
            "start_date": self.pick([*DAYS[3:], date(2025, 6, 14)]),
        }

    def job_id(self) -> int:
        return 7 if self.chance(0.33) else self.random.randrange(-1, JOB_COUNT + 2)

    def time_on(self, day: date) -> datetime:
        hour = 2 if day.month == 3 else 10
        return datetime(day.year, day.month, day.day, hour) + timedelta(
            seconds=self.pick(OFFSETS)
        )

    def request(self, request_id: int) -> Row:
        day = self.pick(DAYS)
        return {
            "request_id": request_id,
            "job_id": self.job_id(),
            "logical_date": day,
            "requested_at": self.time_on(day),
            "run_type": "manual",
        }

    def event(self, event_id: int) -> Row:
        day = self.pick(DAYS)
        return {
            "event_id": event_id,
            "job_id": self.job_id(),
            "logical_date": day,
            "task": self.pick(
                ["write", "validate"] * 3 + ["wait_upstream", "preflight", "Write"]
            ),
            "attempt": self.pick([1, 1, 2]),
            "state": self.pick(STATES),
            "ts": self.time_on(day if self.chance(0.95) else self.pick(DAYS)),
            "record_count": self.pick([10, 10, 20, 0, -1, None]),
            "message": self.pick(MESSAGES),
        }

    def entry(self, entry_id: int) -> Row:
        def make_column() -> Row | None:
            name = self.pick(["id", "id", "ID", "é", None])
            data_type = self.pick(["int", "int", "text", None])
            return {"name": name, "data_type": data_type} if self.chance(0.9) else None

        return {
            "entry_id": entry_id,
            "site_id": self.pick([1, 1, 1, 2, 2, 4]),
            "path": self.path(4),
            "is_dir": self.chance(0.2),
            "size_bytes": self.pick([0, 1_048_575, 1_048_576, None]),
            "modified_at": datetime(2025, 6, 13)
            - timedelta(seconds=self.pick(OFFSETS[:5])),
            "footer_rows": self.pick([0] * 12 + [5, 5, None]),
            "footer_columns": (
                [make_column() for _ in range(self.random.randrange(3))]
                if self.chance(0.8)
                else None
            ),
        }

    def checksum(self) -> str | None:
        return self.pick(
            ["ab", "AB", None, *(f"c{self.random.randrange(8)}" for _ in range(3))]
        )

    def validation(self, record_id: int) -> Row:
        file_entry = self.entry(record_id)
        return {
            "record_id": record_id,
            **{
                name: file_entry[name]
                for name in ("site_id", "path", "size_bytes", "modified_at")
            },
            "checksum": self.checksum(),
            "validated_at": datetime(2025, 6, 13, self.random.randrange(2)),
        }

    def probe(self, probe_id: int) -> Row:
        return {
            "probe_id": probe_id,
            "site_id": self.pick([1, 1, 1, 2, 3]),
            "service": self.pick(
                ["storage", "storage", "compute", "compute", "Storage"]
            ),
            "probed_at": self.time_on(self.pick(DAYS)),
            "response": self.pick(RESPONSES),
        }
