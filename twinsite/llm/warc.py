"""WARC I/O: a writer that deduplicates payloads and a reader that recovers valid records from corrupt files.

The reader validates each record's gzip member, version line, header, length and digest. When validation fails, it
resumes at the next member or version line that passes every check and logs the skipped byte range.
"""

from __future__ import annotations

import hashlib
import io
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinsite.concurrency import run_concurrently
from twinsite.llm.batches import map_batches, make_text_udf
from twinsite.llm.warc_format import HEADER_TERMINATOR, Gap, Record, recover_records
from twinsite.operators.skew import salted_join
from twinsite.storage import StoragePath
from twinsite.workspace import materialize

_SCAN_RESULT_SCHEMA = (
    "file string, offset bigint, length bigint, reason string, inner_offset bigint, inner_length bigint,"
    " record_id string, record_type string, url string, fields map<string, string>, payload_bytes bigint,"
    " payload_digest string, payload binary"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_EMPTY_MEMBER = zlib.compress(b"", wbits=31)
_BATCH_BYTES = 1 << 22
_BYTES_PER_SCAN_RESULT = 1 << 10


@dataclass(frozen=True)
class Archive:
    """Scan results for a directory of WARC files. Every input byte belongs to a record or a gap."""

    findings: DataFrame

    @property
    def records(self) -> DataFrame:
        """One row per valid record. The payload size and SHA-1 describe the payload stored in the record itself."""
        return self.findings.where("reason IS NULL").drop(
            "reason", "inner_offset", "inner_length"
        )

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log: ``file``, ``offset``, ``length`` and ``reason`` for each skipped byte range.

        If only part of a gzip member was skipped, ``inner_offset`` and ``inner_length`` identify that part.
        """
        return self.findings.where("reason IS NOT NULL").select("file", *Gap._fields)

    def pages(self) -> DataFrame:
        """Return responses and revisits with resolved payloads. For revisits, ``refers_to`` is the original page id.

        If the referenced response is missing, ``refers_to`` and the payload columns are null.
        """
        page_id = (
            try_element_at("fields", lit("page-id")).try_cast("bigint").alias("page_id")
        )
        payload_cols = ["payload_bytes", "payload_digest", "payload"]
        responses = self.records.where("record_type = 'response'").select(
            page_id, "url", "record_type", "record_id", *payload_cols
        )
        revisits = self.records.where("record_type = 'revisit'").select(
            page_id,
            "url",
            "record_type",
            try_element_at("fields", lit("warc-refers-to")).alias("record_id"),
        )
        originals = responses.select(
            "record_id", col("page_id").alias("refers_to"), *payload_cols
        )
        resolved = salted_join(
            revisits, originals.dropDuplicates(["record_id"]), ["record_id"], "left"
        )
        return responses.unionByName(resolved, allowMissingColumns=True).drop(
            "record_id"
        )


def write_warc(
    pages: DataFrame, folder: str, crawled_at: datetime, min_revisit_bytes: int = 1000
) -> None:
    """Write each row (``page_id``, ``url``, ``html``) as a WARC record in a new directory, one gzip member per record.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the rest as revisits. A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``,
    and control characters are stripped from URLs. Rows with a null id are always responses. Duplicate rows are all
    written with the same record id, and extra columns are ignored. Each task writes one file, which Spark commits only
    if the task succeeds.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.select(col("page_id").cast("bigint"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", sha1("payload"))
    candidates = rows.where(length("payload") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    candidates = materialize(candidates, "payload-digests")
    originals = candidates.groupBy("digest").agg(F.max("page_id").alias("original"))
    revisits = materialize(
        salted_join(candidates, originals, ["digest"])
        .where("page_id < original")
        .distinct(),
        "revisits",
    )
    records = rows.join(revisits, ["page_id", "digest"], "left").select(
        _serialize_record(crawled_at).alias("record")
    )

    # Spark has no binary sink, but its text sink writes arbitrary bytes and appends a line separator to each row.
    # Every gzip member ends in a zero byte, so strip that byte and let the separator restore it.
    gzip_members = make_text_udf(_compress_without_last_byte, "binary")("record").cast(
        "string"
    )
    records.select(gzip_members).write.text(folder, compression="none", lineSep="\0")
    root = StoragePath(pages.sparkSession, folder)
    parts = [
        entry.name.removesuffix(".txt")
        for entry in root.entries()
        if entry.name.endswith(".txt")
    ]
    renames = (
        partial((root / f"{part}.txt").move_to, root / f"{part}.warc.gz")
        for part in parts
    )
    run_concurrently(pages.sparkSession, renames, at_once=16)


def read_warc(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    max_record_bytes: int = 1 << 28,
) -> Archive:
    """Recursively read all ``*.warc`` and ``*.warc.gz`` files at ``path``. Corrupt data never fails the job.

    Each file is read by a single task, so archives should stay within the customary size of 1 GB. Empty files and
    directories produce no rows. Records or gzip members larger than ``max_record_bytes`` are logged as ``oversized``
    to guard against decompression bombs. If ``payloads`` is false, the ``payload`` column is null and the results are
    materialized in the shared directory, so records and gaps come from a single scan.
    """
    files = spark.read.load(
        path,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_RESULT_SCHEMA))

    def scan_files(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for file in batch.to_pylist():
            rows, buffered_bytes = [], 0
            with _open_input_file(file) as stream:
                for entry in recover_records(stream, file["length"], max_record_bytes):
                    rows.append(
                        {"file": file["path"], **_to_scan_result(entry, payloads)}
                    )
                    buffered_bytes += _BYTES_PER_SCAN_RESULT + len(
                        rows[-1].get("payload") or b""
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    can_stream = _can_stream(StoragePath(spark, path).uri())
    input_files = files.select(
        "path",
        "length",
        col("_metadata.file_path").alias("uri") if can_stream else "content",
    )
    scan_results = map_batches(input_files, scan_files, _SCAN_RESULT_SCHEMA)
    return Archive(
        scan_results if payloads else materialize(scan_results, "warc-records")
    )


def _serialize_record(crawled_at: datetime) -> Column:
    """Build a binary column that serializes each row as a WARC record."""
    date = (crawled_at.astimezone(UTC) if crawled_at.tzinfo else crawled_at).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )

    def make_record_id(id_col: str) -> Column:
        hex_digest = md5(
            concat_ws(
                " ", lit(date), "digest", coalesce(col(id_col).cast("string"), "url")
            )
        )
        return regexp_replace(
            hex_digest,
            r"(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )

    is_revisit = col("original").isNotNull()
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_header = concat(
        lit(http_prefix), length("payload"), lit(HEADER_TERMINATOR.decode())
    ).cast("binary")
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": make_record_id("page_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": coalesce(
            regexp_replace("url", r"\p{Cntrl}", ""), lit("about:blank")
        ),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, make_record_id("original")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Block-Digest": concat(lit("sha1:"), sha1(block)),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(block),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *lines)
    return concat(
        warc_header.cast("binary"),
        lit(HEADER_TERMINATOR),
        block,
        lit(HEADER_TERMINATOR),
    )


def _compress_without_last_byte(records: pa.Array) -> pa.Array:
    # A gzip member ends with the most significant byte of its uncompressed size. That byte is nonzero for records of
    # 16 MB or more, so append an empty member in that case.
    members = (
        zlib.compress(record, level=3, wbits=31) for record in records.to_pylist()
    )
    return pa.array(
        [(member + _EMPTY_MEMBER if member[-1] else member)[:-1] for member in members],
        pa.binary(),
    )


def _can_stream(uri: str) -> bool:
    """Return whether tasks can open files at ``uri`` directly. Otherwise, Spark must load each file in full."""
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError, ValueError):
        return False
    return True


def _open_input_file(file: dict[str, Any]) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"])
    file_system, path = FileSystem.from_uri(file["uri"])
    return file_system.open_input_file(path)


def _to_scan_result(entry: Record | Gap, with_payload: bool) -> dict[str, Any]:
    if isinstance(entry, Gap):
        return entry._asdict()
    return {
        "offset": entry.offset,
        "length": entry.length,
        "record_id": entry.fields["warc-record-id"],
        "record_type": entry.fields["warc-type"],
        "url": entry.fields.get("warc-target-uri"),
        "fields": entry.fields,
        "payload_bytes": len(entry.payload),
        "payload_digest": hashlib.sha1(entry.payload).hexdigest(),
        "payload": entry.payload if with_payload else None,
    }
