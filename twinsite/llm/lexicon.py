"""Mine a lexicon of abusive words and stems from labelled documents in any language.

Scoring documents with a lexicon mined from those same documents leaks their labels. They are therefore split into
folds, and the lexicon has several variants: an out-of-fold one to score each fold, and a full-data one for new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    size,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from twinsite.llm.characters import CharacterBatch, SpanHasher

FOLDS = 10
FULL_DATA_FOLD = FOLDS
STEM_LENGTHS = (4, 5, 6, 7)

# A term's strength is the log ratio of its toxic to clean frequency, minus this many standard errors.
_UNCERTAINTY_PENALTY = 1.0
_MIN_STRENGTH = 0.5


@dataclass(frozen=True)
class Lexicon:
    """Terms and their strengths, with one column per lexicon variant. A term is a word, or a stem followed by ``*``."""

    terms: list[str]
    strengths: np.ndarray
    keys: pd.Index

    @classmethod
    def of(cls, terms: list[str], strengths: np.ndarray) -> Lexicon:
        term_array = pa.array(terms, pa.string())
        is_stem = pc.ends_with(term_array, "*").to_numpy(zero_copy_only=False)
        characters = CharacterBatch(term_array)
        keys = (
            SpanHasher(characters.lowered)(
                characters.bounds[:-1] + 1, characters.bounds[1:] - is_stem
            )
            + is_stem
        )
        keys, unique_indices = np.unique(keys, return_index=True)
        return cls(
            [terms[i] for i in unique_indices],
            strengths[unique_indices],
            pd.Index(keys),
        )

    def rate_words(
        self,
        hasher: SpanHasher,
        starts: np.ndarray,
        ends: np.ndarray,
        folds: np.ndarray,
    ) -> np.ndarray:
        """Return each word's highest matching term strength in the variant for its fold, or 0 if nothing matches."""
        scores = np.zeros(len(starts))
        lookups = [(np.arange(len(starts)), hasher(starts, ends))]
        for length in STEM_LENGTHS:
            word_indices = np.flatnonzero(ends - starts >= length)
            lookups.append(
                (
                    word_indices,
                    hasher(starts[word_indices], starts[word_indices] + length)
                    + np.uint64(1),
                )
            )
        for word_indices, keys in lookups:
            term_indices = self.keys.get_indexer(keys)
            word_indices = word_indices[term_indices >= 0]
            term_indices = term_indices[term_indices >= 0]
            scores[word_indices] = np.maximum(
                scores[word_indices], self.strengths[term_indices, folds[word_indices]]
            )
        return scores


def extract_words(text: Column | str) -> Column:
    """Tokenise a text into lowercase sequences of letters."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}]+"), 0)


def assign_fold(words: Column) -> Column:
    """Assign a fold by the MinHash of the word bigrams. Near-duplicates usually share a fold, which limits leakage."""
    bigram_hashes = zip_with(
        words, F.slice(words, 2, size(words)), lambda left, right: xxhash64(left, right)
    )
    return pmod(xxhash64(array_min(bigram_hashes)), FOLDS).cast("int")


def mine_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Find the terms that predict ``label`` 1, given each document's distinct ``words`` and its ``fold``.

    To bound the model size, only the strongest terms are kept: ``max_terms`` per variant on average.
    """
    word_counts = dict(examples.groupBy("label").agg(F.sum(size("words"))).collect())
    clean_to_toxic_ratio = (word_counts.get(0, 0) + 1) / (word_counts.get(1, 0) + 1)

    stem_exprs = (
        f"if(length(word) >= {length}, left(word, {length}) || '*', NULL)"
        for length in STEM_LENGTHS
    )
    occurrences = (
        examples.selectExpr("label", "fold", "explode(words) AS word")
        .selectExpr(
            "label", "fold", f"explode(array(word, {', '.join(stem_exprs)})) AS term"
        )
        .where("term IS NOT NULL")
    )
    clean_counts, toxic_counts = (
        array(
            *(
                count_if((col("label") == label) & (col("fold") == fold))
                for fold in range(FOLDS)
            )
        )
        for label in (0, 1)
    )
    variant_counts = (
        occurrences.groupBy("term")
        .agg(
            clean_counts.alias("clean"),
            toxic_counts.alias("toxic"),
            F.sum("label").alias("in_toxic"),
            count("*").alias("in_all"),
        )
        .where("in_toxic > array_max(toxic)")
        .selectExpr(
            "*",
            "sort_array(toxic, false) AS top",
            f"explode(sequence(0, {FULL_DATA_FOLD})) AS edition",
        )
        .selectExpr("*", "coalesce(get(toxic, edition), 0) AS left_out")
        .selectExpr(
            "term",
            "edition",
            # Drop the highest remaining per-fold toxic count, so one document and its duplicates cannot qualify a term.
            "in_toxic - left_out - if(left_out = top[0], top[1], top[0]) AS pro",
            "in_all - in_toxic - coalesce(get(clean, edition), 0) + 0.5D AS contra",
        )
        .where("pro > 0")
    )
    n_toxic, n_clean = col("pro"), col("contra")
    strength = log(
        n_toxic / n_clean * clean_to_toxic_ratio
    ) - _UNCERTAINTY_PENALTY * sqrt(1 / n_toxic + 1 / n_clean)
    entries = (
        variant_counts.select(
            "term", "edition", when(n_toxic > 0, strength).alias("strength")
        )
        .where(col("strength") >= _MIN_STRENGTH)
        .orderBy(desc("strength"), "term", "edition")
        .limit(max_terms * (FOLDS + 1))
        .toArrow()
    )
    terms, term_indices = np.unique(entries["term"].to_numpy(), return_inverse=True)
    strengths = np.zeros((len(terms), FOLDS + 1), np.float32)
    strengths[term_indices, entries["edition"].to_numpy()] = entries[
        "strength"
    ].to_numpy()
    return Lexicon.of(list(terms), strengths)
