"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

Features cover the density of terms from a lexicon mined from the labels, their proximity to second-person pronouns,
and rates of capitalization, punctuation and obfuscation. Words are normalized before lookup, so "d0lt" and "doooolt"
both match "dolt". The model is trained on a bounded sample, and scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, broadcast, col

from twinsite.llm.batches import make_list_array, concat_ranges, make_text_udf
from twinsite.llm.boosting import BoostedTrees, IsotonicCurve, fit_isotonic, fit_trees
from twinsite.llm.characters import (
    CAPITAL,
    LETTER,
    MARK,
    PUNCTUATION,
    CharacterBatch,
    SpanHasher,
    word_spans,
)
from twinsite.llm.documents import balanced_sample
from twinsite.llm.lexicon import (
    FULL_DATA_FOLD,
    Lexicon,
    assign_fold,
    mine_lexicon,
    extract_words,
)
from twinsite.workspace import materialize

THRESHOLD = 0.7

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur "
    "du dich dir dein deine euch euer "
    "tu toi ton tes vous votre vos "
    "tú tus usted ustedes vosotros"
)
# Maps leetspeak characters to the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

_PROXIMITY_WINDOW_WORDS = 5
# Lexicon density is computed above each of these strength thresholds, so the trees can learn which are predictive.
_TIERS = (0.0, 1.5, 3.0)
FEATURES = (
    *(
        f"{metric}_above_{tier}"
        for tier in _TIERS
        for metric in ("lexicon_hits", "lexicon_density")
    ),
    "strength_per_word",
    "strongest_hit",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "lookalike_rate",
    "masking_rate",
    "stretching_rate",
    "single_letter_rate",
    "words",
)
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Its size depends on the number of terms and trees, not on the corpus size."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCurve

    def score(self, text: Column | str) -> Column:
        """Return the calibrated probability that a text is toxic.

        Null texts are scored as empty texts, with all-zero features. A model trained with no toxic examples always
        returns 0, and one trained with no non-toxic examples always returns 1.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            features = dense_features(
                texts, self.lexicon, np.full(len(texts), FULL_DATA_FOLD)
            )
            return pa.array(self.calibration(self.trees.margins(features)))

        return make_text_udf(score_batch, "double")(text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_terms: int = 10_000,
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.15,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from document text, joining on ``doc_id``.

    Samples at most ``max_examples`` documents, half of them toxic where possible; calibration corrects for this class
    balancing. Only their features and about ``max_terms`` terms are collected to the driver. Null labels and labels
    with no matching document are ignored. A document with multiple labels is toxic if any of them is positive.
    """
    examples = materialize(
        _sample_training_examples(docs, labels, max_examples), "toxicity-examples"
    )
    lexicon = mine_lexicon(examples, max_terms)

    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        features = dense_features(texts, lexicon, folds.to_numpy())
        return make_list_array(
            np.arange(len(texts) + 1) * len(FEATURES), features.ravel()
        )

    features = make_text_udf(extract_features, "array<double>")("text", "fold").alias(
        "features"
    )
    table = (
        examples.select("doc_id", "label", "weight", "fold", features)
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    targets, weights, folds = (
        table[name].to_numpy() for name in ("label", "weight", "fold")
    )

    out_of_fold_margins = np.zeros(len(feature_matrix))
    for fold in range(_CALIBRATION_FOLDS):
        is_held_out = folds % _CALIBRATION_FOLDS == fold
        fold_model = fit_trees(
            feature_matrix[~is_held_out],
            targets[~is_held_out],
            num_trees,
            depth,
            learning_rate,
        )
        out_of_fold_margins[is_held_out] = fold_model.margins(
            feature_matrix[is_held_out]
        )
    calibration = fit_isotonic(out_of_fold_margins, targets, weights)
    return ToxicityModel(
        lexicon,
        fit_trees(feature_matrix, targets, num_trees, depth, learning_rate),
        calibration,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``); see ``ToxicityModel.score``."""
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def dense_features(texts: pa.Array, lexicon: Lexicon, folds: np.ndarray) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text, using the lexicon strengths for that text's fold."""
    characters = CharacterBatch(texts)
    is_letter = characters.are(LETTER | MARK)
    codepoints = characters.lowered
    normalized, leet_positions = _normalize_leetspeak(codepoints, is_letter)
    is_word_char = is_letter.copy()
    is_word_char[leet_positions] = True
    starts, ends = word_spans(is_word_char)
    word_counts = characters.count(starts)
    word_to_row = np.repeat(np.arange(len(texts)), word_counts)

    # Collapse runs of three or more identical letters to a single letter.
    elongations = (
        np.flatnonzero(
            (normalized[2:] == normalized[1:-1])
            & (normalized[2:] == normalized[:-2])
            & is_letter[2:]
        )
        + 2
    )
    drop_positions = np.union1d(elongations - 1, elongations)
    spans = [
        offsets - np.searchsorted(drop_positions, offsets) for offsets in (starts, ends)
    ]
    hasher = SpanHasher(np.delete(normalized, drop_positions))
    strengths = lexicon.rate_words(hasher, *spans, folds[word_to_row])
    hits = np.flatnonzero(strengths)
    pronoun_indices = np.flatnonzero(
        np.isin(hasher(*spans), _word_hashes(SECOND_PERSON))
    )

    def sum_by_row(
        word_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(word_to_row[word_indices], values, len(texts))

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, characters.bounds[:-1], dtype=np.int32)

    safe_word_counts = np.maximum(word_counts, 1)
    max_strengths = np.zeros(len(texts))
    np.maximum.at(max_strengths, word_to_row[hits], strengths[hits])
    tier_counts = [sum_by_row(hits[strengths[hits] > tier]) for tier in _TIERS]
    censored_positions = _find_intraword_positions(
        (codepoints == ord("*")) | (codepoints == ord("#")), is_letter
    )
    return np.column_stack(
        [
            *(
                metric
                for hit_counts in tier_counts
                for metric in (hit_counts, hit_counts / safe_word_counts)
            ),
            sum_by_row(hits, strengths[hits]) / safe_word_counts,
            max_strengths,
            sum_by_row(pronoun_indices) / safe_word_counts,
            sum_by_row(
                hits, _second_person_proximity(hits, pronoun_indices, word_to_row)
            )
            / np.maximum(sum_by_row(hits), 1),
            count_chars(characters.are(CAPITAL))
            / np.maximum(count_chars(is_letter), 1),
            count_chars(characters.are(PUNCTUATION)) / np.diff(characters.bounds),
            count_chars((codepoints == ord("!")) | (codepoints == ord("?")))
            / safe_word_counts,
            characters.count(leet_positions) / safe_word_counts,
            characters.count(censored_positions) / safe_word_counts,
            characters.count(elongations) / safe_word_counts,
            sum_by_row(np.flatnonzero(ends - starts == 1)) / safe_word_counts,
            word_counts,
        ]
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).cast("int").alias("label")
    )
    sample = balanced_sample(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), max_examples
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.max("text").alias("text"))
        # The sample is small but expensive to mine, so repartition it across all cores.
        .repartition(
            min(docs.sparkSession.sparkContext.defaultParallelism, max_examples),
            "doc_id",
        )
        .withColumn("words", extract_words("text"))
        .withColumns(
            {"fold": assign_fold(col("words")), "words": array_distinct("words")}
        )
    )


def _normalize_leetspeak(
    codepoints: np.ndarray, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace leetspeak inside words with letters, returning the normalized code points and the replaced positions."""
    replacements = np.zeros(128, codepoints.dtype)
    replacements[[ord(char) for char in LEETSPEAK_MAP]] = [
        ord(letter) for letter in LEETSPEAK_MAP.values()
    ]
    positions = _find_intraword_positions(
        replacements.take(codepoints, mode="clip") != 0, is_letter
    )
    normalized = codepoints.copy()
    normalized[positions] = replacements[codepoints[positions]]
    return normalized, positions


def _find_intraword_positions(mask: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    """Return the character positions in each run selected by ``mask`` that has a letter on both sides."""
    starts, ends = word_spans(mask)
    is_intraword = is_letter[starts - 1] & is_letter[ends]
    return concat_ranges(starts[is_intraword], (ends - starts)[is_intraword])


def _second_person_proximity(
    word_indices: np.ndarray, pronoun_indices: np.ndarray, word_to_row: np.ndarray
) -> np.ndarray:
    """Return each word's inverse distance to the nearest second-person pronoun in its text, or 0 if none is nearby."""
    proximity = np.zeros(len(word_indices))
    if len(pronoun_indices):
        next_idx = np.searchsorted(pronoun_indices, word_indices)
        for nearest in (
            pronoun_indices.take(next_idx - 1, mode="clip"),
            pronoun_indices.take(next_idx, mode="clip"),
        ):
            distances = np.maximum(np.abs(nearest - word_indices), 1)
            in_window = (distances <= _PROXIMITY_WINDOW_WORDS) & (
                word_to_row[nearest] == word_to_row[word_indices]
            )
            proximity = np.maximum(proximity, in_window / distances)
    return proximity


@cache
def _word_hashes(text: str) -> np.ndarray:
    characters = CharacterBatch(pa.array([text]))
    return SpanHasher(characters.lowered)(*word_spans(characters.are(LETTER)))
