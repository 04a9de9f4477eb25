"""CLI commands that run the corpus operators on Parquet datasets. The target path must not already exist."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from twinsite.cli import build_command_parser, run_command
from twinsite.errors import InvalidSetting
from twinsite.llm import (
    decontamination,
    language,
    licenses,
    model_files,
    pieces,
    preferences,
    simhash,
    toxicity,
    warc,
)
from twinsite.llm.neighbours import nearest_neighbours
from twinsite.llm.token_store import write_tokens
from twinsite.sources.datasets import read_dataset
from twinsite.storage import StoragePath


def train_language(
    spark: SparkSession, docs: str, target: str, max_examples: int = 10_000
) -> dict:
    """Train a language classifier on the documents' text and lang columns, and save the model to a file."""
    _require_new_target(spark, target)
    model = language.train_language_model(read_dataset(spark, docs), max_examples)
    model_files.save_language_model(spark, model, target)
    return {"languages": model.languages}


def filter_language(
    spark: SparkSession,
    docs: str,
    model: str,
    target: str,
    min_confidence: float = language.MIN_CONFIDENCE,
    report: bool = False,
) -> dict:
    """Keep documents in the model's languages; with --report, write each document's language instead."""
    _require_new_target(spark, target)
    classifier = model_files.load_language_model(spark, model)
    operator = language.identify_languages if report else language.drop_unidentified
    return _write_and_count(
        operator(read_dataset(spark, docs), classifier, min_confidence), target
    )


def train_toxicity(
    spark: SparkSession, docs: str, labels: str, target: str, max_examples: int = 8_000
) -> dict:
    """Train a toxicity classifier on document text and the labels' toxic column, and save the model to a file."""
    _require_new_target(spark, target)
    model = toxicity.train_toxicity_model(
        read_dataset(spark, docs), read_dataset(spark, labels), max_examples
    )
    model_files.save_toxicity_model(spark, model, target)
    return {"terms": len(model.lexicon.terms)}


def filter_toxicity(
    spark: SparkSession,
    docs: str,
    model: str,
    target: str,
    threshold: float = toxicity.THRESHOLD,
    report: bool = False,
) -> dict:
    """Keep documents that score below the threshold; with --report, write each document's score instead."""
    _require_new_target(spark, target)
    classifier = model_files.load_toxicity_model(spark, model)
    operator = toxicity.score_toxicity if report else toxicity.drop_toxic
    return _write_and_count(
        operator(read_dataset(spark, docs), classifier, threshold), target
    )


def deduplicate(
    spark: SparkSession,
    docs: str,
    target: str,
    max_distance: int = simhash.MAX_DISTANCE,
    report: bool = False,
) -> dict:
    """Keep one document per near-duplicate group; with --report, write each document's group instead."""
    _require_new_target(spark, target)
    operator = simhash.near_duplicate_groups if report else simhash.drop_near_duplicates
    return _write_and_count(
        operator(read_dataset(spark, docs), max_distance=max_distance), target
    )


def decontaminate(
    spark: SparkSession, docs: str, benchmark: str, target: str, report: bool = False
) -> dict:
    """Drop documents that overlap the benchmark; with --report, list the overlapping passages instead."""
    _require_new_target(spark, target)
    operator = (
        decontamination.find_overlaps if report else decontamination.drop_contaminated
    )
    return _write_and_count(
        operator(read_dataset(spark, docs), read_dataset(spark, benchmark)), target
    )


def scan_licenses(spark: SparkSession, files: str, target: str) -> dict:
    """Detect the license of each file (doc_id, path, text) from its header or its parent directories."""
    _require_new_target(spark, target)
    return _write_and_count(licenses.scan_licenses(read_dataset(spark, files)), target)


def write_archives(
    spark: SparkSession, pages: str, target: str, crawled_at: datetime
) -> None:
    """Write pages (page_id, url, html) as WARC files with deduplicated payloads."""
    _require_new_target(spark, target)
    warc.write_warc(read_dataset(spark, pages), target, crawled_at)


def salvage_archives(spark: SparkSession, archives: str, target: str) -> dict:
    """Write all valid records from a directory of WARC files, plus a row with the reason for each skipped range."""
    _require_new_target(spark, target)
    warc.read_warc(spark, archives).findings.write.parquet(target)
    archive = warc.Archive(read_dataset(spark, target))
    quarantined_bytes_expr = (
        "coalesce(sum(coalesce(inner_length, length)), 0) AS quarantined_bytes"
    )
    gap_stats_df = archive.gaps.selectExpr("count(*) AS gaps", quarantined_bytes_expr)
    return {"records": archive.records.count()} | gap_stats_df.first().asDict()


def find_neighbours(
    spark: SparkSession, vectors: str, queries: str, target: str, k: int = 20
) -> dict:
    """Find each query's k nearest vectors (vec_id, embedding) by inner product."""
    _require_new_target(spark, target)
    return _write_and_count(
        nearest_neighbours(
            read_dataset(spark, vectors), read_dataset(spark, queries), k
        ),
        target,
    )


def encode_pieces(
    spark: SparkSession, docs: str, tokenizer: str, target: str, seed: int = 0
) -> dict:
    """Sample a SentencePiece segmentation of each document. Each seed produces a different, reproducible sample."""
    _require_new_target(spark, target)
    return _write_and_count(
        pieces.encode_documents(read_dataset(spark, docs), tokenizer, seed=seed), target
    )


def store_tokens(
    spark: SparkSession, docs: str, tokenizer: str, end_id: int, target: str
) -> dict:
    """Tokenize documents with a Hugging Face tokenizers file, and store them as one stream of token ids."""
    _require_new_target(spark, target)
    metadata_df = write_tokens(
        read_dataset(spark, docs), target, tokenizer, end_id
    ).metadata()
    return (
        metadata_df.selectExpr(
            "count(*) AS rows", "coalesce(sum(n_tokens), 0) AS tokens"
        )
        .first()
        .asDict()
    )


def format_preferences(
    spark: SparkSession, turns: str, target: str, ranks_file: str | None = None
) -> dict:
    """Render the turns of chosen and rejected conversations as one prompt and two masked completions."""
    _require_new_target(spark, target)
    return _write_and_count(
        preferences.format_preferences(
            read_dataset(spark, turns), ranks_file=ranks_file
        ),
        target,
    )


COMMANDS = {
    "train-language": train_language,
    "filter-language": filter_language,
    "train-toxicity": train_toxicity,
    "filter-toxicity": filter_toxicity,
    "deduplicate": deduplicate,
    "decontaminate": decontaminate,
    "scan-licenses": scan_licenses,
    "write-archives": write_archives,
    "salvage-archives": salvage_archives,
    "find-neighbours": find_neighbours,
    "encode-pieces": encode_pieces,
    "store-tokens": store_tokens,
    "format-preferences": format_preferences,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, creating a Spark session if none is given."""
    parser, _ = build_command_parser(__package__, COMMANDS)
    return run_command(parser.parse_args(argv), spark)


def _require_new_target(spark: SparkSession, target: str) -> None:
    # Fail fast: the write would fail too, but only after hours of work.
    if StoragePath(spark, target).exists():
        raise InvalidSetting(f"the target already exists: {target}")


def _write_and_count(df: DataFrame, target: str) -> dict:
    df.write.parquet(target)
    return {"rows": read_dataset(df.sparkSession, target).count()}
