"""Queries that run the operators with production settings over the full tables in a data directory."""

from __future__ import annotations

import zlib
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from twinsite.llm.batches import make_arrow_udf, list_sizes, sizes_to_offsets
from twinsite.llm.decontamination import flag_contaminated
from twinsite.llm.documents import held_out
from twinsite.llm.language import identify_languages, train_language_model
from twinsite.llm.neighbours import nearest_neighbours
from twinsite.llm.pieces import encode_documents
from twinsite.llm.simhash import near_duplicate_groups
from twinsite.llm.token_store import write_tokens
from twinsite.llm.toxicity import score_toxicity, train_toxicity_model
from twinsite.llm.vocabularies import get_vocabulary_path
from twinsite.llm.warc import read_warc, write_warc
from twinsite.sources.tables import read_table, read_tables
from twinsite.workspace import scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out third of the data."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
        "mixed",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read their metadata back."""
    warc_dir = f"{scratch_folder(spark, 'archives')}/crawl"
    write_warc(read_table(spark, data_dir, "pages"), warc_dir, datetime.now(UTC))
    pages = read_warc(spark, warc_dir, payloads=False).pages()
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20
) -> DataFrame:
    """Find the 20 nearest neighbours, excluding itself, of each vector whose id is divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % query_every == 0))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third of the labels."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    predictions = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching benchmark item."""
    return flag_contaminated(*read_tables(spark, data_dir, "documents", "benchmark"))


def stored_token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and return each document's stream offset and the CRC-32 of its stored token ids."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    store = write_tokens(
        docs, scratch_folder(spark, "tokens"), tokenizer_path, end_id=1
    )
    checksum = make_arrow_udf(_compute_checksums, "bigint")("token_ids").alias(
        "ids_crc32"
    )
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample one segmentation per document and report whether it decodes back to the original text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"),
        get_vocabulary_path(PIECE_MODEL, tokenizer_dir),
    )


def _compute_checksums(rows: pa.ListArray) -> pa.Array:
    ids = rows.flatten().to_numpy().astype("<i4", copy=False)
    return pa.array(
        [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(sizes_to_offsets(list_sizes(rows)))
        ],
        pa.int64(),
    )
