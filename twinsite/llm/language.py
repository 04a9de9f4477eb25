"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

Subwords are character n-grams of length one to four within a word, including its boundaries. Each is hashed
to an embedding, and their average is classified (Joulin et al., "Bag of Tricks for Efficient Text Classification").
The model is trained by stochastic gradient descent (SGD) on a bounded sample, and inference needs no shuffle.

The mean embedding of a short text has the same scale as that of a long one, but is much noisier. The softmax is
therefore calibrated on held-out documents, with a temperature that depends on the subword count.
After averaging, a mix of two known languages looks like an unknown language. Per-passage predictions distinguish them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from twinsite.errors import InvalidSetting
from twinsite.llm.batches import (
    make_list_array,
    sizes_to_offsets,
    make_struct_array,
    make_text_udf,
)
from twinsite.llm.characters import LETTER, MARK, CharacterBatch
from twinsite.llm.documents import balanced_sample

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.6

_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Number of subwords in each contiguous span of a training example.
_PASSAGE_LENGTH = 64
# Maximum passage length in characters, and minimum probability for a confident passage prediction.
_PASSAGE, _SURE = 128, 0.9
# Window lengths, in subwords, for training and calibration, so that the model also handles short texts.
_WINDOW_LENGTHS = (16, 32, 64, 128)
_BATCH_SIZE = 32
_CALIBRATE_EVERY = 5


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its size depends on the bucket count and dimensions, not on the corpus size."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    # Subword count at which the inverse temperature is half of ``sharpness``.
    half_length: float = 1.0

    def predict(
        self, text: Column | str, min_confidence: float = MIN_CONFIDENCE
    ) -> Column:
        """Return a struct of ``lang_pred``, its calibrated probability ``score``, and ``rejected`` and ``mixed`` flags.

        A text is mixed if its confidently classified passages span multiple languages and cover at least
        ``min_confidence`` of it. Any other text is rejected if its score is below ``min_confidence``.

        A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. The same applies to
        every text if the training set was empty. Ties between languages are broken alphabetically.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            language_ids, scores, coverage = self._classify(texts)
            labels = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
            mixed = (np.count_nonzero(coverage, axis=1) > 1) & (
                coverage.sum(1) >= min_confidence
            )
            rejected = ((scores < min_confidence) & ~mixed) | (scores == 0)
            return make_struct_array(
                lang_pred=labels, score=scores, rejected=rejected, mixed=mixed
            )

        return make_text_udf(
            predict_batch,
            "lang_pred string, score double, rejected boolean, mixed boolean",
        )(text)

    def _classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's top language index, its probability, and the fraction confidently in each language."""
        if not self.languages:
            return (
                np.zeros(len(texts), np.intp),
                np.zeros(len(texts)),
                np.zeros((len(texts), 0)),
            )
        characters = CharacterBatch(texts)
        starts, first_passages = _split_passages(characters.bounds)
        sums = np.zeros((len(self.embeddings), len(starts)))
        counts = np.zeros(len(starts))
        for buckets in _hash_subwords(characters, self.embeddings.shape[1]):
            counts += np.add.reduceat(buckets != 0, starts, dtype=np.int32)
            for total, dimension in zip(sums, self.embeddings, strict=True):
                total += np.add.reduceat(dimension.take(buckets), starts)

        lengths = np.add.reduceat(counts, first_passages)
        probs = self._chances(np.add.reduceat(sums, first_passages, axis=1), lengths)
        confident_counts = np.add.reduceat(
            (self._chances(sums, counts) >= _SURE) * counts[:, None], first_passages
        )
        has_letters = np.logical_or.reduceat(
            characters.are(LETTER), characters.bounds[:-1]
        )
        language_ids = np.where(has_letters, probs.argmax(1), len(self.languages))
        return (
            language_ids,
            probs.max(1) * has_letters,
            confident_counts * (has_letters / np.maximum(lengths, 1))[:, None],
        )

    def _chances(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        logits = (sums / np.maximum(counts, 1)).T @ self.weights
        return np.exp(
            _calibrated_log_probs(logits, counts, self.sharpness, self.half_length)
        )


def train_language_model(
    docs: DataFrame,
    max_examples: int = 10_000,
    example_subwords: int = 512,
    bucket_bits: int = 17,
    dimensions: int = 16,
    steps: int = 1_500,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier that predicts a document's ``lang`` from its ``text``.

    Samples at most ``max_examples`` documents, balanced across languages, and takes at most ``example_subwords``
    subwords from each, spread evenly over its text. The sample uses four bytes of memory per subword.
    Documents with no id, no language or no words are skipped. The model is independent of partitioning.
    Increase all size parameters when training on hundreds of languages.
    """
    if example_subwords < _WINDOW_LENGTHS[-1] or example_subwords % _PASSAGE_LENGTH:
        raise InvalidSetting(
            f"example_subwords must be a multiple of {_PASSAGE_LENGTH} from {_WINDOW_LENGTHS[-1]} on"
        )
    labels, examples = _collect_training_examples(
        docs, max_examples, example_subwords, 1 << bucket_bits
    )
    languages, targets = np.unique(labels, return_inverse=True)
    if not len(languages):
        return LanguageModel((), np.zeros((0, 0)), np.zeros((0, 0)))

    rng = np.random.default_rng(seed)
    index_in_language = np.arange(len(targets)) - np.searchsorted(targets, targets)
    is_holdout = index_in_language % _CALIBRATE_EVERY == _CALIBRATE_EVERY - 1
    # With zero-initialised embeddings and no bias term, unseen subwords do not favour any language.
    embeddings = np.zeros((1 << bucket_bits, dimensions), np.float32)
    weights = rng.normal(size=(dimensions, len(languages))).astype(np.float32)
    _run_sgd(
        embeddings,
        weights,
        examples[~is_holdout],
        targets[~is_holdout],
        np.linspace(learning_rate, 0, steps),
        rng,
    )

    # Project the embeddings onto the subspace the softmax uses, which has at most one dimension per language.
    basis, weights = np.linalg.qr(weights)
    embeddings = embeddings @ basis
    calibration_mask = is_holdout if is_holdout.any() else ~is_holdout
    calibration = _fit_calibration(
        embeddings, weights, examples[calibration_mask], targets[calibration_mask], rng
    )
    return LanguageModel(
        tuple(languages), np.ascontiguousarray(embeddings.T), weights, *calibration
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return ``doc_id`` and the fields of ``LanguageModel.predict`` for each row."""
    return docs.select(
        "doc_id", model.predict("text", min_confidence).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Filter out rows that the model rejects, including null and empty texts. All columns are preserved."""
    return docs.filter(~model.predict("text", min_confidence)["rejected"])


def _split_passages(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into equal-length passages. Return their start offsets and each text's first passage index."""
    lengths = np.diff(bounds)
    counts = -(-lengths // _PASSAGE)
    rows = np.repeat(np.arange(len(lengths)), counts)
    first_passages = sizes_to_offsets(counts)[:-1]
    return (
        bounds[rows]
        + (np.arange(len(rows)) - first_passages[rows]) * lengths[rows] // counts[rows],
        first_passages,
    )


def _hash_subwords(characters: CharacterBatch, bucket_count: int) -> list[np.ndarray]:
    """Return the hash bucket of the subword at each position, one array per length. Bucket 0 means no subword."""
    size = len(characters.kinds)
    is_word_char = np.pad(characters.are(LETTER | MARK), (0, _MAX_SUBWORD_LENGTH))
    symbols = np.pad(
        characters.lowered, (0, _MAX_SUBWORD_LENGTH)
    ) * is_word_char + np.uint32(1)
    shift = 33 - bucket_count.bit_length()
    hashes = np.zeros(size, np.uint32)
    buckets_by_length = []
    for offset in range(_MAX_SUBWORD_LENGTH):
        hashes = (hashes ^ symbols[offset : offset + size]) * _HASH_MULTIPLIER
        if offset < 2:
            is_subword = is_word_char[:size] | is_word_char[offset : offset + size]
        else:
            is_subword = np.logical_and.reduce(
                [is_word_char[i : i + size] for i in range(1, offset)]
            )
        buckets_by_length.append(((hashes >> shift) * is_subword).astype(np.intp))
    return buckets_by_length


def _collect_training_examples(
    docs: DataFrame, max_examples: int, width: int, bucket_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sample's labels in ascending order, and a zero-padded row of ``width`` hash buckets for each."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        characters = CharacterBatch(texts)
        buckets_by_position = np.stack(_hash_subwords(characters, bucket_count), axis=1)
        rows = np.zeros((len(texts), width), np.int32)
        for row, buckets in zip(
            rows, np.split(buckets_by_position, characters.bounds[1:-1]), strict=True
        ):
            buckets = buckets[buckets != 0]
            if len(buckets) > width:
                starts = np.linspace(
                    0, len(buckets) - _PASSAGE_LENGTH, width // _PASSAGE_LENGTH
                ).astype(np.intp)
                buckets = buckets[starts[:, None] + np.arange(_PASSAGE_LENGTH)].ravel()
            row[: len(buckets)] = buckets
        return make_list_array(np.arange(len(texts) + 1) * width, rows.ravel())

    labelled_docs = docs.select("doc_id", col("lang").alias("label"), "text")
    table = (
        labelled_docs.join(
            broadcast(balanced_sample(labelled_docs, max_examples)),
            ["doc_id", "label"],
            "left_semi",
        )
        .select(
            "doc_id",
            "label",
            make_text_udf(encode_batch, "array<int>")("text").alias("buckets"),
        )
        .groupBy("doc_id", "label")
        .agg(F.max("buckets").alias("buckets"))
        .filter("buckets[0] != 0")
        .toArrow()
        .sort_by([("label", "ascending"), ("doc_id", "ascending")])
    )
    buckets = table["buckets"].combine_chunks().flatten().to_numpy()
    return table["label"].to_numpy(), buckets.reshape(-1, width)


def _sample_windows(
    examples: np.ndarray, length: int, rng: np.random.Generator
) -> np.ndarray:
    starts = rng.integers(
        np.maximum(np.count_nonzero(examples, axis=1) - length, 0) + 1
    )
    return np.take_along_axis(examples, starts[:, None] + np.arange(length), axis=1)


def _run_sgd(
    embeddings: np.ndarray,
    weights: np.ndarray,
    examples: np.ndarray,
    targets: np.ndarray,
    learning_rates: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise cross-entropy with one random mini-batch per learning rate, updating the parameters in place."""
    dimensions = embeddings.shape[1]
    for step, learning_rate in enumerate(learning_rates.astype(np.float32)):
        batch = rng.integers(len(examples), size=_BATCH_SIZE)
        buckets = _sample_windows(
            examples[batch], _WINDOW_LENGTHS[step % len(_WINDOW_LENGTHS)], rng
        )
        counts = np.count_nonzero(buckets, axis=1, keepdims=True).astype(np.float32)
        mean_embeddings = embeddings[buckets].sum(1) / counts
        logit_grads = np.exp(_log_softmax(mean_embeddings @ weights))
        logit_grads[np.arange(_BATCH_SIZE), targets[batch]] -= 1
        updates = np.repeat(
            learning_rate * (logit_grads @ weights.T) / counts, buckets.shape[1], axis=0
        )
        flat_indices = buckets.reshape(-1, 1).astype(np.intp) * dimensions + np.arange(
            dimensions
        )
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        embeddings[0] = 0
        weights -= learning_rate * (mean_embeddings.T @ logit_grads) / _BATCH_SIZE


def _fit_calibration(
    embeddings: np.ndarray,
    weights: np.ndarray,
    examples: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> tuple[float, float]:
    """Grid-search the ``sharpness`` and ``half_length`` that maximise likelihood across all window lengths."""
    lengths = (_WINDOW_LENGTHS[0] // 2, *_WINDOW_LENGTHS, examples.shape[1])
    windows = [_sample_windows(examples, length, rng) for length in lengths]
    counts = np.concatenate([np.count_nonzero(buckets, axis=1) for buckets in windows])
    sums = np.array([embeddings[row].sum(0) for buckets in windows for row in buckets])
    logits = sums / counts[:, None] @ weights
    # Smooth the targets as in Platt scaling; otherwise perfectly separable examples would drive sharpness to infinity.
    soft_targets = np.eye(weights.shape[1])[np.tile(targets, len(lengths))] + 1 / len(
        targets
    )
    grid = [
        (float(sharpness), float(half_len))
        for sharpness in np.geomspace(0.25, 8, 11)
        for half_len in 2 ** np.arange(9)
    ]
    return max(
        grid,
        key=lambda params: (
            soft_targets * _calibrated_log_probs(logits, counts, *params)
        ).sum(),
    )


def _calibrated_log_probs(
    logits: np.ndarray, counts: np.ndarray, sharpness: float, half_length: float
) -> np.ndarray:
    return _log_softmax(logits * (sharpness * counts / (counts + half_length))[:, None])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(1, keepdims=True))
