"""Training data pipeline: filter raw documents by language and toxicity, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory containing the ``labels`` and ``benchmark`` tables. All stages except the last only filter ``docs``, leaving
row values and any extra columns unchanged. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsite.llm.decontamination import drop_contaminated
from twinsite.llm.documents import held_out
from twinsite.llm.language import drop_unidentified, train_language_model
from twinsite.llm.pieces import encode_documents
from twinsite.llm.queries import PIECE_MODEL
from twinsite.llm.simhash import drop_near_duplicates
from twinsite.llm.toxicity import drop_toxic, train_toxicity_model
from twinsite.llm.vocabularies import get_vocabulary_path
from twinsite.sources.tables import read_table
from twinsite.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently identified as a labelled language, including null, empty and letterless texts."""
    return drop_unidentified(docs, train_language_model(docs.filter(~held_out())))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop toxic rows. Keep all rows if no example is toxic."""
    return drop_toxic(
        docs,
        train_toxicity_model(
            docs, read_table(spark, sf_dir, "labels").filter(~held_out())
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, sampled ``piece_ids`` (null for null text) and a lossless round-trip flag."""
    return encode_documents(docs, get_vocabulary_path(PIECE_MODEL))


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
