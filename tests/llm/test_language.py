from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import to_multiset, frame
from twinsite.errors import InvalidSetting
from twinsite.llm.documents import balanced_sample, held_out
from twinsite.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from twinsite.llm.queries import document_languages
from twinsite.sources.tables import read_table

UNDETERMINED_RESULT = ("und", 0.0, True, False)


@pytest.fixture(scope="module")
def docs(spark, medium_tables):
    return read_table(spark, medium_tables, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return train_language_model(docs.where(~held_out()))


def test_identifies_language_of_held_out_documents(spark, medium_tables, docs):
    rows = (
        document_languages(spark, medium_tables)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert np.mean([row.lang_pred == row.lang for row in held_out_rows]) >= 0.99
    assert np.mean([row.rejected for row in held_out_rows]) <= 0.01


def test_single_word_scores_are_calibrated(docs, model):
    words_df = docs.where(held_out()).selectExpr(
        "lang", "explode(slice(split(text, ' '), 2, 6)) AS text"
    )
    predictions = (
        words_df.select("lang", model.predict("text").alias("v"))
        .select("lang", "v.*")
        .where("score > 0")
        .toPandas()
    )
    is_correct = predictions.lang == predictions.lang_pred
    assert abs(predictions.score.mean() - is_correct.mean()) < 0.1
    assert (
        is_correct[~predictions.rejected].mean()
        > 0.9
        > is_correct[predictions.rejected].mean()
    )


def test_rejects_unknown_scripts(spark, model):
    unknown_script_df = documents(
        spark, [(1, "Это совсем другой язык и другие буквы"), (2, "これは別の言語です")]
    )
    rows = identify_languages(unknown_script_df, model).collect()
    assert all(row.rejected and row.lang_pred in model.languages for row in rows)


def test_keeps_mixed_known_languages_and_rejects_long_unknown_language_text(
    spark, docs, model
):
    high_confidence_df = (
        docs.where(held_out())
        .where("n_chars > 3000")
        .where(model.predict("text")["score"] > 0.98)
    )
    english, french = (
        high_confidence_df.where(col("lang") == lang).orderBy("doc_id").first().text
        for lang in ("en", "fr")
    )
    mixed_texts = [
        (split_at, f"{english[:split_at]} {french[: 2000 - split_at]}")
        for split_at in range(500, 1500, 10)
    ]
    input_df = documents(
        spark,
        [
            (1, "Это совсем другой язык и другие буквы. " * 50),
            (2, english[:2000]),
            *mixed_texts,
        ],
    )
    unknown_row, english_row, *mixed_rows = (
        identify_languages(input_df, model).orderBy("doc_id").collect()
    )
    assert (
        unknown_row.rejected
        and not unknown_row.mixed
        and not english_row.rejected
        and not english_row.mixed
    )
    assert min(row.score for row in mixed_rows) < 0.6
    assert all(row.mixed and not row.rejected for row in mixed_rows)


def test_example_subwords_is_configurable_and_validated(docs):
    custom_model = train_language_model(
        docs.where(~held_out()), example_subwords=2048, steps=300
    )
    accuracy_df = docs.where(held_out()).select(
        avg((custom_model.predict("text")["lang_pred"] == col("lang")).cast("int"))
    )
    assert accuracy_df.first()[0] >= 0.98
    with pytest.raises(InvalidSetting, match="example_subwords"):
        train_language_model(docs, example_subwords=100)


def test_handles_edge_case_rows(odd_docs, model):
    rows = identify_languages(odd_docs, model).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    for row, (_, text) in zip(rows, EDGE_CASE_ROWS):
        has_no_letters = not any(map(str.isalpha, text or ""))
        assert (
            row[1:] == UNDETERMINED_RESULT
        ) == has_no_letters and 0 <= row.score <= 1
    filtered_df = drop_unidentified(odd_docs, model, min_confidence=0)
    assert to_multiset(filtered_df) == to_multiset(
        odd_docs.where(col("text").rlike(r"\p{L}"))
    )


def test_training_is_invariant_to_partitioning_and_duplicates(docs, model):
    train_df = docs.where(~held_out())
    retrained_model = train_language_model(train_df.union(train_df).repartition(5))
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_predicts_undetermined_without_training_examples(spark, no_docs, model):
    unlabelled_df = frame(
        spark,
        "doc_id bigint, text string, lang string",
        [(1, "words", None), (2, None, "en")],
    )
    empty_model = train_language_model(unlabelled_df)
    assert to_multiset(identify_languages(unlabelled_df, empty_model)) == to_multiset(
        [(1, *UNDETERMINED_RESULT), (2, *UNDETERMINED_RESULT)]
    )
    assert identify_languages(no_docs, model).isEmpty()


def test_sample_is_bounded_balanced_and_weighted(spark):
    labelled_df = spark.range(5000).selectExpr("id AS doc_id", "int(id < 30) AS label")
    label_stats_df = (
        balanced_sample(labelled_df, 200)
        .groupBy("label")
        .agg(count("*"), F.round(F.sum("weight")))
    )
    assert to_multiset(label_stats_df) == to_multiset([(0, 100, 4970.0), (1, 30, 30.0)])
