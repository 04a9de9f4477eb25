"""Detect benchmark contamination in training text using spaced-seed hashing.

A document overlaps a benchmark item if 13 consecutive aligned words match with at most 2 substitutions.
Words are lowercased runs of letters and digits, so case, punctuation and whitespace are ignored.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The masks are chosen so that
at least one avoids the substitutions wherever they occur, so there are no false negatives. Documents and items are
joined on their seeds, and each hit is verified by comparing the surrounding words.

Almost none of a corpus shares a seed with a benchmark. A fixed-size Bloom filter drops non-matching text map-side,
so only the passages around the remaining seeds are shuffled. A benchmark too large for the filter causes more
false positives, which slows the job but does not change the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from twinsite.errors import InvalidSetting
from twinsite.llm.batches import (
    make_list_array,
    sizes_to_offsets,
    concat_ranges,
    make_struct_array,
    make_text_udf,
)
from twinsite.llm.characters import (
    DIGIT,
    LETTER,
    MARK,
    CharacterBatch,
    SpanHasher,
    mix64,
    word_spans,
)
from twinsite.llm.documents import identity, with_identity
from twinsite.operators.skew import salted_join
from twinsite.workspace import materialize

_SEEDS_TYPE = "array<struct<seed: bigint, place: int>>"
_PASSAGES_TYPE = f"array<struct<words: array<bigint>, starts: array<int>, ends: array<int>, seeds: {_SEEDS_TYPE}>>"
_BLOOM_HASH_COUNT = 4


@dataclass(frozen=True)
class OverlapRule:
    """Overlap thresholds and the seed masks guaranteed to detect every match.

    An item with fewer than ``window - substitutions`` words must match in full. An item shorter than every mask
    (8 words by default) is too short to indicate leakage and never matches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11111101", "11110111", "11001001111")

    def __post_init__(self) -> None:
        shifted_masks = [
            {shift + offset for offset in offsets}
            for offsets in self.places()
            for shift in range(self.window - offsets[-1])
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                mask.isdisjoint(substituted_positions) for mask in shifted_masks
            ):
                raise InvalidSetting(
                    f"the masks would miss an overlap with substitutions at {substituted_positions}"
                )

    def places(self) -> list[list[int]]:
        """Return the word offsets hashed by each mask."""
        return [
            [offset for offset, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find overlaps between documents and benchmark items (``item_id``, ``text``).

    Returns one row per document-item alignment, with ``doc_id``, ``item_id``, ``matched_words``,
    ``substituted_words``, and the overlap's zero-based ``start`` and ``end`` character offsets in the document.
    Items with identical words are deduplicated to the lowest id, and duplicate documents are listed once.
    Null and empty texts never match.
    """
    return (
        _find_overlaps(*_find_candidate_passages(docs, benchmark, rule), rule)
        .select("identity.doc_id", "*")
        .drop("identity")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and number of ``overlaps``.

    ``item_id`` and ``matched_words`` describe the largest overlap, with ties broken by lowest item id; both are
    null for a clean document. Null and empty texts are clean, as are all documents if the benchmark is empty.
    """
    screened_df, items_df = _find_candidate_passages(docs, benchmark, rule)
    largest_overlap = F.min(
        struct(-col("matched_words"), "item_id", "matched_words")
    ).alias("largest")
    overlap_stats_df = (
        _find_overlaps(screened_df, items_df, rule)
        .groupBy("identity")
        .agg(F.count("*").alias("found"), largest_overlap)
    )
    return salted_join(
        screened_df.select("identity"), overlap_stats_df, ["identity"], "left"
    ).select(
        "identity.doc_id",
        col("found").isNotNull().alias("contaminated"),
        coalesce("found", lit(0)).alias("overlaps"),
        "largest.item_id",
        "largest.matched_words",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows that overlap a benchmark item, preserving all columns. Rows with null or empty text are kept."""
    contaminated_df = (
        _find_overlaps(*_find_candidate_passages(docs, benchmark, rule), rule)
        .select("identity")
        .distinct()
    )
    return (
        with_identity(docs)
        .join(materialize(contaminated_df, "contaminated"), "identity", "left_anti")
        .select("row.*")
    )


class _HashedWords:
    """Word hashes and spaced seeds for a batch of texts. Seeds never cross text boundaries."""

    def __init__(self, texts: pa.Array) -> None:
        self._characters = CharacterBatch(texts)
        self._spans = word_spans(self._characters.are(LETTER | MARK | DIGIT))
        self.hashes = SpanHasher(self._characters.lowered)(*self._spans)
        self.bounds = sizes_to_offsets(self._characters.count(self._spans[0]))
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def seeds(
        self, rule: OverlapRule, bloom_filter: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each seed's first word index and hash in position order, optionally pruned by ``bloom_filter``."""
        seed_starts, seeds = [], []
        for mask_index, offsets in enumerate(rule.places()):
            count = max(len(self.hashes) - offsets[-1], 0)
            factors = mix64(
                np.array(offsets, np.uint64) + np.uint64(1 + mask_index * rule.window)
            ) | np.uint64(1)
            hashes = sum(
                self.hashes[offset : offset + count] * factor
                for offset, factor in zip(offsets, factors)
            )
            is_candidate = self.rows[:count] == self.rows[offsets[-1] :]
            if bloom_filter is not None:
                slots, bitmasks = _bloom_slots_and_masks(hashes, len(bloom_filter))
                is_candidate &= (bloom_filter[slots] & bitmasks) == bitmasks
            seed_starts.append(np.flatnonzero(is_candidate))
            seeds.append(hashes[is_candidate])
        order = np.argsort(np.concatenate(seed_starts), kind="stable")
        return np.concatenate(seed_starts)[order], np.concatenate(seeds)[order].view(
            np.int64
        )

    def character_spans(self, word_indices: np.ndarray) -> list[np.ndarray]:
        text_starts = self._characters.bounds[self.rows[word_indices]] + 1
        return [
            (offsets[word_indices] - text_starts).astype(np.int32)
            for offsets in self._spans
        ]


def _find_candidate_passages(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``identity`` and candidate ``passages``, and the distinct items with words and seeds."""

    def hash_items(texts: pa.Array) -> pa.Array:
        words = _HashedWords(texts)
        seed_starts, seeds = words.seeds(rule)
        seed_structs = make_struct_array(
            seed=seeds,
            place=(seed_starts - words.bounds[words.rows[seed_starts]]).astype(
                np.int32
            ),
        )
        seeds_by_text = make_list_array(
            np.searchsorted(seed_starts, words.bounds), seed_structs
        )
        return make_struct_array(
            item_words=make_list_array(words.bounds, words.hashes.view(np.int64)),
            seeds=seeds_by_text,
        )

    def extract_candidates(texts: pa.Array) -> pa.Array:
        return _extract_seed_passages(_HashedWords(texts), rule, bloom_filter)

    item_col = make_text_udf(
        hash_items, f"item_words array<bigint>, seeds {_SEEDS_TYPE}"
    )("text").alias("item")
    deduplicated_df = (
        benchmark.select("item_id", item_col)
        .groupBy("item")
        .agg(F.min("item_id").alias("item_id"))
    )
    items_df = materialize(
        deduplicated_df.selectExpr(
            "xxhash64(item.item_words) AS item", "item_id", "item.*"
        ),
        "benchmark",
    )
    bloom_filter = _build_bloom_filter(items_df)
    screened_df = docs.select(
        identity().alias("identity"),
        make_text_udf(extract_candidates, _PASSAGES_TYPE)("text").alias("passages"),
    )
    return materialize(screened_df, "passages"), items_df


def _build_bloom_filter(items_df: DataFrame, max_slots: int = 1 << 21) -> np.ndarray:
    """Build a Bloom filter of the items' seeds, with one 64-bit slot per seed, capped at 16 MB by default."""
    seeds_df = items_df.selectExpr("explode(seeds.seed) AS seed")
    slot_count = min(max_slots, 1 << seeds_df.count().bit_length())
    bitmask_expr = " | ".join(
        f"(1L << int((seed >> {6 * i}) & 63))" for i in range(_BLOOM_HASH_COUNT)
    )
    slots_df = seeds_df.groupBy(expr(f"(seed >> 32) & {slot_count - 1} AS slot")).agg(
        expr(f"bit_or({bitmask_expr}) AS bits")
    )
    slots_table = slots_df.toArrow()
    bloom_filter = np.zeros(slot_count, np.uint64)
    bloom_filter[slots_table["slot"].to_numpy()] = (
        slots_table["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _bloom_slots_and_masks(
    seeds: np.ndarray, slot_count: int
) -> tuple[np.ndarray, np.ndarray]:
    bitmasks = np.bitwise_or.reduce(
        [np.uint64(1) << ((seeds >> 6 * i) & 63) for i in range(_BLOOM_HASH_COUNT)]
    )
    return ((seeds >> 32) & (slot_count - 1)).astype(np.intp), bitmasks


def _extract_seed_passages(
    words: _HashedWords, rule: OverlapRule, bloom_filter: np.ndarray
) -> pa.Array:
    """Extract each text's passages, covering every window around a seed that passes the Bloom filter.

    Overlapping or adjacent passages are merged.
    """
    seed_starts, seeds = words.seeds(rule, bloom_filter)
    row_indices = words.rows[seed_starts]
    lookback = rule.window - 1 - min(offsets[-1] for offsets in rule.places())
    window_starts = np.maximum(seed_starts - lookback, words.bounds[row_indices])
    window_ends = np.minimum(seed_starts + rule.window, words.bounds[row_indices + 1])
    group_starts = np.flatnonzero(
        (window_starts > np.roll(window_ends, 1))
        | (np.diff(row_indices, prepend=-1) != 0)
    )
    seed_offsets = np.append(group_starts, len(seed_starts))
    sizes = window_ends[seed_offsets[1:] - 1] - window_starts[group_starts]
    word_indices = concat_ranges(window_starts[group_starts], sizes)
    starts, ends = words.character_spans(word_indices)
    relative_positions = seed_starts - np.repeat(
        window_starts[group_starts], np.diff(seed_offsets)
    )
    passages = make_struct_array(
        words=make_list_array(
            sizes_to_offsets(sizes), words.hashes[word_indices].view(np.int64)
        ),
        starts=make_list_array(sizes_to_offsets(sizes), starts),
        ends=make_list_array(sizes_to_offsets(sizes), ends),
        seeds=make_list_array(
            seed_offsets,
            make_struct_array(seed=seeds, place=relative_positions.astype(np.int32)),
        ),
    )
    return make_list_array(
        np.searchsorted(row_indices[group_starts], np.arange(len(words.bounds))),
        passages,
    )


def _find_overlaps(
    screened_df: DataFrame, items_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Join passages to benchmark items on their seeds, and verify each candidate alignment."""
    candidates_df = screened_df.filter("size(passages) > 0").dropDuplicates(
        ["identity"]
    )
    passages_df = candidates_df.selectExpr(
        "identity", "posexplode(passages) AS (passage, held)"
    )
    item_seeds_df = items_df.selectExpr("item", "inline(seeds) AS (seed, item_place)")
    hits_df = salted_join(
        passages_df.selectExpr("identity", "passage", "inline(held.seeds)"),
        item_seeds_df,
        ["seed"],
    )
    alignments_df = hits_df.selectExpr(
        "identity", "passage", "item", "item_place - place AS shift"
    ).distinct()
    pairs_df = salted_join(
        materialize(alignments_df, "alignments"), items_df.drop("seeds"), ["item"]
    )
    return (
        pairs_df.join(
            passages_df.select("identity", "passage", "held.*").drop("seeds"),
            ["identity", "passage"],
        )
        .selectExpr(
            "*",
            f"least({rule.window - rule.substitutions}, size(item_words)) - 1 AS further",
            """filter(sequence(greatest(0, -shift), least(size(words), size(item_words) - shift) - 1),
                      place -> words[place] = item_words[place + shift]) AS agreed""",
        )
        .selectExpr(
            "*",
            # Find the matching words that start a window containing enough matches.
            f"""filter(sequence(0, size(agreed)), n -> get(agreed, n + further) - get(agreed, n) < {rule.window})
                AS openers""",
        )
        .filter("size(openers) > 0")
        .selectExpr(
            "*", "array_min(openers) AS first", "array_max(openers) + further AS last"
        )
        .selectExpr(
            "identity",
            "item_id",
            "last - first + 1 AS matched_words",
            "agreed[last] - agreed[first] - (last - first) AS substituted_words",
            "starts[agreed[first]] AS start",
            "ends[agreed[last]] AS end",
        )
    )
