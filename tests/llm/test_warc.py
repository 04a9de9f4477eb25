"""All pages and corrupt records in this module are synthetic test data."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from datetime import datetime

import pytest

from tests.llm.samples import generate_text
from tests.support import assert_matches_sql, to_multiset, frame
from twinsite.llm import warc
from twinsite.llm.definitions import ARCHIVED_PAGES_SQL
from twinsite.llm.queries import archived_pages
from twinsite.llm.warc import read_warc, write_warc
from twinsite.llm.warc_format import Gap, Record, recover_records

PAGES_SCHEMA = "page_id bigint, url string, html string"
CRAWL_TIME = datetime(2025, 6, 13)


def record(number: int, payload: bytes | None = None) -> bytes:
    """Build a record as a third-party writer might: an older WARC version, a folded header and a Base32 digest."""
    payload = generate_text(30, number).encode() if payload is None else payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{number}>\r\nWARC-Date:\r\n 2025-06-13T00:00:00Z"
        f"\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def read_records_and_gaps(
    content: bytes, max_bytes: int = 1 << 20
) -> tuple[list[str], list[Gap]]:
    items = list(recover_records(io.BytesIO(content), len(content), max_bytes))
    extents = sorted({(item.offset, item.length) for item in items})
    assert [offset for offset, _ in extents] + [len(content)] == [0] + [
        sum(extent) for extent in extents
    ]
    record_ids = [
        int(item.fields["warc-record-id"][10:-1])
        for item in items
        if isinstance(item, Record)
    ]
    return record_ids, [item for item in items if isinstance(item, Gap)]


def test_sample_table_matches_sql_definition(spark, medium_tables):
    assert_matches_sql(
        archived_pages(spark, medium_tables), ARCHIVED_PAGES_SQL, medium_tables
    )


def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, everything_is_large
):
    large = "é" * 500
    small = "x" * 999
    nested = record(1).decode() + "\0\r\n\r\n"
    rows = [(n, "http://a.example/", large) for n in (1, 2, 2, 9)] + [
        (3, "u", small),
        (4, "u", small),
    ]
    rows += [
        (5, None, None),
        (6, "a\r\nWARC-Type: b", ""),
        (7, "u", nested),
        (None, "u", large),
        (8, "u", "y" * 2**24),
    ]
    pages_df = (
        frame(spark, PAGES_SCHEMA, rows)
        .selectExpr("*", "1 AS digest", "2 AS payload", "3 AS original")
        .repartition(3)
    )
    output_dir = tmp_path / "a crawl"
    write_warc(pages_df, str(output_dir), CRAWL_TIME)

    archive = read_warc(spark, str(output_dir))
    actual_df = archive.pages().select("page_id", "record_type", "refers_to", "payload")
    revisits = dict.fromkeys((1, 2), ("revisit", 9))
    expected = [
        (n, *revisits.get(n, ("response", None)), (html or "").encode())
        for n, _, html in rows
    ]
    assert to_multiset(actual_df) == to_multiset(expected) and archive.gaps.isEmpty()
    assert (
        b"".join(
            gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
        ).count(large.encode())
        == 2
    )


def test_empty_input(spark, tmp_path):
    write_warc(frame(spark, PAGES_SCHEMA, []), str(tmp_path / "crawl"), CRAWL_TIME)
    assert read_warc(spark, str(tmp_path / "crawl"), payloads=False).findings.isEmpty()


@pytest.mark.parametrize("streamed", [True, False])
def test_recovers_records_after_corruption_and_reports_gaps(
    spark, tmp_path, monkeypatch, streamed
):
    monkeypatch.setattr(warc, "_can_stream", lambda uri: streamed)
    first, second, third = (gzip.compress(record(n)) for n in range(3))
    (tmp_path / "cut.warc.gz").write_bytes(first + second[:40] + third)
    (tmp_path / "junk.warc").write_bytes(b"junk" + record(3) + record(4)[:-9])
    (tmp_path / "empty.warc").touch()
    archive = read_warc(spark, str(tmp_path), payloads=False)
    assert to_multiset(archive.records.select("record_id")) == to_multiset(
        (f"<urn:test:{n}>",) for n in (0, 2, 3)
    )
    gaps = [
        (gap.file.rpartition("/")[2], gap.offset, gap.length)
        for gap in archive.gaps.collect()
    ]
    trailing_gap = "junk.warc", 4 + len(record(3)), len(record(4)) - 9
    expected = [("cut.warc.gz", len(first), 40), ("junk.warc", 0, 4), trailing_gap]
    assert to_multiset(gaps) == to_multiset(expected)


@pytest.mark.parametrize(
    ("broken", "reason"),
    [
        (record(1).replace(b"WARC/1.0", b"WARC/9.9"), "no_version_line"),
        (record(1).replace(b"WARC-Type:", b"WARC-Type"), "bad_header"),
        (record(1)[:60], "bad_header"),
        (record(1, b"abcdef").replace(b"Length: 6", b"Length: 9"), "bad_length"),
        (
            record(1, b"abcdef").replace(b"Length: 6", b"Length: 99999999999"),
            "truncated",
        ),
        (record(1, b"abcdef").replace(b"abcdef", b"abcxef"), "bad_digest"),
        (gzip.compress(record(1))[:-8] + bytes(8), "bad_gzip"),
        (gzip.compress(record(1, bytes(1 << 21))), "oversized"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_skips_only_invalid_record(broken, reason):
    assert read_records_and_gaps(record(0) + broken + record(2)) == (
        [0, 2],
        [Gap(len(record(0)), len(broken), reason)],
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_recovers_all_intact_records_after_random_truncation(pack):
    rng = random.Random(0)
    for _ in range(200):
        records, truncated_ids = [pack(record(n)) for n in range(8)], rng.sample(
            range(8), 3
        )
        for record_id in truncated_ids:
            records[record_id] = records[record_id][
                : rng.randrange(1, len(records[record_id]) - 4)
            ]
        assert read_records_and_gaps(b"".join(records))[0] == [
            n for n in range(8) if n not in truncated_ids
        ]


def test_reads_multi_record_gzip_member_and_ignores_records_nested_in_payload():
    assert read_records_and_gaps(
        gzip.compress(record(0) + record(1)) + record(2, record(7))
    ) == ([0, 1, 2], [])


def test_corrupt_record_does_not_affect_others_in_gzip_member(spark, tmp_path):
    corrupt_record = record(1, b"abcdef").replace(b"abcdef", b"abcxef")
    member = gzip.compress(record(0) + corrupt_record + record(2))
    (tmp_path / "whole.warc.gz").write_bytes(record(9) + member)
    archive = read_warc(spark, str(tmp_path))
    assert to_multiset(archive.records.select("record_id")) == to_multiset(
        (f"<urn:test:{n}>",) for n in (9, 0, 2)
    )
    expected = (
        len(record(9)),
        len(member),
        "bad_digest",
        len(record(0)),
        len(corrupt_record),
    )
    assert to_multiset(archive.gaps.drop("file")) == to_multiset([expected])


def test_skips_entire_gzip_member_without_valid_records():
    member = gzip.compress(record(1)[:-9])
    assert read_records_and_gaps(member + b"junk" + record(2)) == (
        [2],
        [Gap(0, len(member) + 4, "truncated")],
    )


def test_file_corrupted_before_compression_recovers_same_as_uncompressed():
    rng = random.Random(1)
    for _ in range(100):
        raw = b"".join(
            record(n)[: rng.choice([None, rng.randrange(1, 200)])] for n in range(7)
        ) + record(7)
        (gzip_ids, gzip_gaps), (raw_ids, raw_gaps) = read_records_and_gaps(
            gzip.compress(raw)
        ), read_records_and_gaps(raw)
        assert gzip_ids == raw_ids
        assert [
            Gap(gap.inner_offset, gap.inner_length, gap.reason) for gap in gzip_gaps
        ] == raw_gaps
