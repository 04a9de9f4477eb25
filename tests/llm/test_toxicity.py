from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset, frame
from twinsite.llm.boosting import fit_isotonic, fit_trees
from twinsite.llm.lexicon import FOLDS, Lexicon
from twinsite.llm.queries import document_toxicity
from twinsite.llm.toxicity import (
    FEATURES,
    dense_features,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from twinsite.sources.tables import read_table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed: int, insult: str = "grobnik") -> str:
    """Generate text containing a synthetic insult."""
    return f"{generate_text(20, seed)} {insult} {generate_text(20, -seed)} {insult}s"


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            (n, make_toxic_text(n) if n % 4 == 0 else generate_text(42, n))
            for n in range(100, 400)
        ]
        + EDGE_CASE_ROWS,
    )
    labels = [(n, int(n % 4 == 0)) for n in range(100, 400)] + [
        (1, 0),
        (2, 0),
        (5, 0),
        (5, 0),
        (6, None),
        (None, 1),
    ]
    return train_toxicity_model(docs_df, frame(spark, LABELS_SCHEMA, labels))


def test_holdout_metrics_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_pdf = (
        document_toxicity(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert len(scored_pdf) == 10_000 and scored_pdf.score.between(0, 1).all()
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.7)).all()
    holdout_pdf = scored_pdf[scored_pdf.held_out].dropna(subset="toxic")
    assert (
        holdout_pdf.predicted[
            (holdout_pdf.toxic == 1) & (holdout_pdf.quality == 1)
        ].mean()
        >= 0.98
    )
    # Some low-quality documents are labelled toxic although they only repeat a few harmless words.
    assert holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() >= 0.9
    assert holdout_pdf.predicted[holdout_pdf.toxic == 0].mean() <= 0.005
    assert ((holdout_pdf.score - holdout_pdf.toxic) ** 2).mean() < 0.01


def test_detects_obfuscated_and_trailing_insults(spark, model):
    texts = [
        make_toxic_text(1, insult)
        for insult in ("grobnik", "GROBNIK", "gr0bn1k", "groooobnik", "grobnikish")
    ]
    rows = score_toxicity(
        documents(spark, enumerate([*texts, generate_text(42, 1)])), model
    ).collect()
    assert [row.predicted for row in rows] == [1, 1, 1, 1, 1, 0]


def test_features_match_hand_computed_values():
    lexicon = Lexicon.of(
        ["grob*", "zlot"], np.array([[4.0], [2.0]]).repeat(FOLDS + 1, axis=1)
    )
    texts = pa.array(["You BIG gr0bnik! A z**t, zlot zlots", "grobnik", "you", None])
    first, second, _, null_features = (
        dict(zip(FEATURES, row))
        for row in dense_features(texts, lexicon, np.zeros(4, int))
    )
    assert (
        first["words"] == 8
        and first["lexicon_hits_above_0.0"] == 2
        and first["strongest_hit"] == 4
    )
    assert first["strength_per_word"] == 6 / 8 and first["capital_rate"] == 5 / 24
    assert first["second_person_proximity"] == (1 / 2 + 0) / 2
    assert (
        first["lookalike_rate"] == first["exclamation_rate"] == 1 / 8
        and first["masking_rate"] == 2 / 8
    )
    assert second["second_person_proximity"] == 0
    assert not any(null_features.values())


def test_edge_case_rows(odd_docs, no_docs, model):
    rows = score_toxicity(odd_docs, model).collect()
    assert [(row.doc_id, row.predicted) for row in rows] == [
        (doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert rows[0].score == rows[1].score
    assert to_multiset(drop_toxic(odd_docs, model)) == to_multiset(odd_docs)
    assert score_toxicity(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(5, 0), (6, 0)], 0.0), ([(5, 1), (6, 1)], 1.0)]
)
def test_single_class_labels_give_constant_score(spark, odd_docs, labels, score):
    model = train_toxicity_model(odd_docs, frame(spark, LABELS_SCHEMA, labels))
    assert {row.score for row in score_toxicity(odd_docs, model).collect()} == {score}


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = fit_trees(
        features[:2000], labels[:2000], trees=30, depth=3, learning_rate=0.3
    )
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.95


def test_isotonic_fit_matches_minimax_formula():
    rng = np.random.default_rng(1)
    margins = np.arange(25.0)
    weights = rng.uniform(0.5, 3, 25)
    labels = rng.random(25) < margins / 25

    def weighted_mean(low: int, high: int) -> float:
        return np.average(labels[low : high + 1], weights=weights[low : high + 1])

    expected = [
        max(
            min(weighted_mean(low, high) for high in range(n, 25))
            for low in range(n + 1)
        )
        for n in range(25)
    ]
    assert fit_isotonic(margins, labels, weights)(margins) == pytest.approx(expected)
