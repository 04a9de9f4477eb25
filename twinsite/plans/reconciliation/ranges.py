"""Differences aggregated by day and by serial number range, the units in which data is resynced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, explode, expr, lit

from twinsite.errors import InvalidSetting
from twinsite.functions.transactions import (
    NO_SERIAL,
    booking_day,
    transaction_serial,
    serial_bucket_start,
)
from twinsite.operators.compare import union_sides
from twinsite.operators.fingerprints import (
    compare_fingerprints,
    compute_group_fingerprints,
)
from twinsite.operators.scans import Measure, Span, ordered_scan
from twinsite.workspace import materialize

RANGE_WIDTHS = (1_000_000, 10_000, 100)

_MANIFEST_SCHEMA = "booking_day string, row_count bigint, fingerprint string"
# Serials per bigint bitmap word, one per bit. The sign bit is unused to avoid arithmetic overflow.
_BITS_PER_WORD = 63


def write_day_manifest(transactions: DataFrame, path: str) -> None:
    """Write one site's row count and fingerprint per booking day to a new directory, independently of the other."""
    compute_group_fingerprints(transactions, booking_day=booking_day()).write.parquet(
        path
    )


def compare_day_manifests(
    spark: SparkSession, source_manifest: str, target_manifest: str
) -> DataFrame:
    """Check whether the sites match on each booking day, using only their manifests."""
    reader = spark.read.schema(_MANIFEST_SCHEMA)
    return compare_fingerprints(
        reader.parquet(source_manifest), reader.parquet(target_manifest)
    )


def find_missing_serial_ranges(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return ranges of source serials missing from the target. Gaps in the source do not split a range.

    Serials are packed into bitmap words before the shuffle. Adjacent serials are stored in the same files,
    so only about one row in sixty is shuffled and sorted. Each range is keyed by the next replicated serial.
    """
    serials = union_sides(
        source.select(transaction_serial().alias("serial")),
        target.select(transaction_serial().alias("serial")),
    )
    bitmaps = (
        serials.selectExpr(
            "in_source", "serial", f"int(serial % {_BITS_PER_WORD}) AS bit"
        )
        .groupBy(expr("serial - bit AS base"))
        .agg(
            expr("bit_or(shiftleft(bigint(in_source), bit)) AS held"),
            expr("bit_or(shiftleft(bigint(NOT in_source), bit)) AS at_target"),
        )
        .filter("held != 0")
        .selectExpr(
            "base", "held & at_target AS copied", "held & ~at_target AS lacking"
        )
    )
    next_in_later_word = Measure(
        "min", f"base + {_lowest_set_bit_expr('copied')}", Span.AFTER
    )
    next_in_same_word = (
        f"base + bit + {_lowest_set_bit_expr('shiftright(copied, bit)')}"
    )
    return (
        ordered_scan(
            materialize(bitmaps, "serial-words"),
            [],
            ["base"],
            next_copied=next_in_later_word,
        )
        .filter("lacking != 0")
        .selectExpr("*", f"explode(sequence(0, {_BITS_PER_WORD - 1})) AS bit")
        .filter("getbit(lacking, bit) = 1")
        .groupBy(expr(f"coalesce({next_in_same_word}, next_copied) AS ended_by"))
        .agg(
            expr("min(base + bit) AS first_serial"),
            expr("max(base + bit) AS last_serial"),
            expr("count(*) AS missing_serials"),
        )
        .drop("ended_by")
    )


def _lowest_set_bit_expr(word: str) -> str:
    """Return a SQL expression for the index of a word's lowest set bit, or null if no bit is set."""
    return f"if({word} = 0, NULL, bit_count(({word} & -{word}) - 1))"


def find_drifted_ranges(
    source: DataFrame, target: DataFrame, widths: Sequence[int] = RANGE_WIDTHS
) -> DataFrame:
    """Return the serial ranges, at each width, whose rows differ between source and target.

    Each side fingerprints its narrowest ranges, and only those fingerprints are compared. A wider range has
    drifted if any of its subranges has. Rows without a serial fall into the range that starts at -1.
    """
    min_width = min(widths)
    if min_width < 1 or any(width % min_width for width in widths):
        raise InvalidSetting(
            f"the widths must be positive multiples of the narrowest: {widths}"
        )
    start = serial_bucket_start(min_width)
    comparison = compare_fingerprints(
        compute_group_fingerprints(source, start=start),
        compute_group_fingerprints(target, start=start),
    )
    return (
        comparison.withColumn(
            "range_width", explode(lit(list(widths)).cast("array<bigint>"))
        )
        .groupBy(
            "range_width",
            expr(
                f"if(start = {NO_SERIAL}, start, start - start % range_width) AS range_start"
            ),
        )
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("target_rows").alias("target_rows"),
            bool_and("matches").alias("matches"),
        )
        .filter("NOT matches")
        .drop("matches")
    )
