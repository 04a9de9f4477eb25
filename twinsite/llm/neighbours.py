"""Nearest-neighbour search by inner product using one-bit quantization (Gao and Long, "RaBitQ", SIGMOD 2024).

Each vector is centred, randomly rotated and encoded as its sign bits. Together with two scalars, the code gives an
unbiased estimate of any inner product and an error bound for that estimate. The exact inner product is computed only
if the upper bound (estimate plus error) reaches the current top-k threshold.

The search is split into tiles, each holding a block of queries in memory while streaming one shard of codes. The
thresholds rise during the scan, so progressively fewer vectors are scored exactly, and a tile emits only ``k`` rows
per query. Every code is scanned for every query, so the cost is O(queries * vectors) regardless of clustering.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from twinsite.llm.batches import (
    make_arrow_udf,
    make_list_array,
    slices_by_size,
    make_struct_array,
    sum_batches,
    ship_package,
)
from twinsite.operators.skew import get_shuffle_partitions
from twinsite.sources.tables import create_local_dataframe
from twinsite.workspace import materialize

_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Shard size limits, in blocks. Smaller shards prune too little, and larger ones are too expensive to retry.
_SHORTEST_SHARD, _LONGEST_SHARD = 1 / 8, 16
_VALUES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer for vectors of one dimension. Using more bits than dimensions tightens the error bounds."""

    centre: np.ndarray
    bits: int
    seed: int

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's sign bits in 64-bit words, scale factor, and standard error for a unit query."""
        residuals = vectors - self.centre
        norms = np.linalg.norm(residuals, axis=1)
        directions = self._rotated(residuals / np.where(norms > 0, norms, 1)[:, None])
        # Cosine similarity between each direction and its sign vector.
        cosines = np.where(
            norms > 0, np.abs(directions).sum(1) / math.sqrt(self.bits), 1
        )
        deviations = norms * np.sqrt(
            np.maximum(1 / cosines**2 - 1, 0) / (self.bits - 1)
        )
        return (
            np.packbits(directions > 0, axis=1).view("<i8"),
            norms / cosines / math.sqrt(self.bits),
            deviations,
        )

    def estimates(
        self, queries: np.ndarray, signs: np.ndarray, scales: np.ndarray
    ) -> np.ndarray:
        """Estimate the inner product of every query with every quantized vector."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        projections = self._rotated(queries / norms).astype(np.float32) @ signs.T
        return projections * scales * norms + (queries @ self.centre)[:, None]

    def signs(self, codes: np.ndarray) -> np.ndarray:
        """Unpack codes into rows of 1 and -1, so one matrix multiplication can score a whole block of queries."""
        return np.unpackbits(codes.view(np.uint8), axis=1) * np.float32(2) - 1

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ _random_rotation(len(self.centre), self.bits, self.seed)


@dataclass(frozen=True)
class QuantizedIndex:
    """Index of same-dimension vectors with columns ``vec_id``, ``embedding``, ``code``, ``scale`` and ``deviation``."""

    quantizer: Quantizer
    rows: DataFrame
    count: int

    def search(
        self, queries: DataFrame, k: int, confidence: float, block_values: int
    ) -> DataFrame:
        """Return the top ``k`` matches per shard for each query. Queries must be valid and of the index's dimension."""
        spark = queries.sparkSession
        quantizer = self.quantizer
        block_rows = max(
            1, block_values // max(len(quantizer.centre), quantizer.bits // 2, 2 * k)
        )
        n_blocks = math.ceil(max(queries.count(), 1) / block_rows)
        n_code_blocks = max(self.count, 1) / block_rows
        n_partitions = get_shuffle_partitions(spark)
        n_shards = math.ceil(
            np.clip(
                n_partitions / n_blocks,
                n_code_blocks / _LONGEST_SHARD,
                n_code_blocks / _SHORTEST_SHARD,
            )
        )

        def assign_tiles(
            df: DataFrame,
            bucket_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            replica_ids = explode(sequence(lit(0).cast("bigint"), lit(n_replicas - 1)))
            replicated = df.withColumn(
                bucket_col, pmod(xxhash64("vec_id"), n_buckets)
            ).withColumn(replica_col, replica_ids)
            return replicated.withColumn(
                "tile", col("block") * n_shards + col("shard")
            ).drop("block", "shard")

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, tile in groupby(
                _split_batches_by_tile(batches, block_rows),
                lambda batch: batch["tile"][0].as_py(),
            ):
                top_k = None
                for is_code, slices in groupby(
                    tile, lambda batch: batch["code"][0].is_valid
                ):
                    if not is_code:
                        top_k = _TopK(
                            quantizer, pa.Table.from_batches(slices), k, confidence
                        )
                    elif top_k:
                        for code_batch in slices:
                            top_k.challenge(code_batch)
                        yield top_k.rows()

        ship_package(spark)
        tiled_queries = assign_tiles(queries, "block", n_blocks, "shard", n_shards)
        tiled_codes = assign_tiles(self.rows, "shard", n_shards, "block", n_blocks)
        n_tasks = min(n_blocks * n_shards, max(n_partitions, n_blocks, n_shards))
        return (
            tiled_queries.unionByName(tiled_codes, allowMissingColumns=True)
            .repartitionById(n_tasks, (col("tile") % n_tasks).cast("int"))
            .sortWithinPartitions("tile", col("code").isNotNull())
            .mapInArrow(search_tiles, _NEIGHBOURS_SCHEMA)
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    min_bits: int = 256,
    confidence: float = 2.5,
    block_values: int = 1 << 22,
    seed: int = 0,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches the vector with its
    own id, and matches all others if there are fewer than ``k``. Ties go to the smaller id. Only vectors of the same
    dimension are compared. Rows are dropped if the id or vector is null, or if the vector is empty, all zeros or has
    a null or non-finite component. Rows are deduplicated by id, keeping the lexicographically greatest vector.

    ``confidence`` is the width of the error bound in standard deviations: at 2.5, the probability of missing a true
    neighbour is below 0.7%. ``block_values`` limits the components a task processes at once, bounding its memory use.
    """
    vectors = materialize(_clean_vectors(vectors), "vectors")
    queries = materialize(_clean_vectors(queries), "queries")
    results = [create_local_dataframe(vectors.sparkSession, _NEIGHBOURS_SCHEMA, [])]
    for (length,) in queries.select(size("embedding")).distinct().collect():
        matches_length = size("embedding") == length
        index = build_index(vectors.filter(matches_length), length, min_bits, seed)
        results.append(
            index.search(queries.filter(matches_length), k, confidence, block_values)
        )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = reduce(DataFrame.union, results).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def build_index(
    vectors: DataFrame, length: int, min_bits: int = 256, seed: int = 0
) -> QuantizedIndex:
    """Build a quantized index of valid vectors of dimension ``length``, centred on their mean."""
    count = vectors.count()
    total = sum_batches(
        vectors.select("embedding"),
        lambda batch: _to_matrix(batch["embedding"]).sum(0),
        (length,),
    )
    quantizer = Quantizer(
        total / max(count, 1), math.ceil(max(length, min_bits) / 64) * 64, seed
    )

    def encode_batch(embeddings: pa.Array) -> pa.Array:
        codes, scales, deviations = quantizer.encode(_to_matrix(embeddings))
        code_lists = make_list_array(
            np.arange(len(codes) + 1) * codes.shape[1], codes.ravel()
        )
        return make_struct_array(code=code_lists, scale=scales, deviation=deviations)

    entry = make_arrow_udf(
        encode_batch, "code array<bigint>, scale double, deviation double"
    )("embedding")
    rows = vectors.select("vec_id", "embedding", entry.alias("entry")).select(
        "vec_id", "embedding", "entry.*"
    )
    return QuantizedIndex(quantizer, rows, count)


def _clean_vectors(df: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component) < math.inf

    is_valid = (
        col("vec_id").isNotNull()
        & forall("embedding", is_finite)
        & exists("embedding", lambda x: x != 0)
    )
    return (
        df.filter(is_valid)
        .groupBy(col("vec_id").cast("bigint"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches so that each slice holds only queries or only codes, all from a single tile."""
    for batch in batches:
        group_keys = 2 * batch["tile"].to_numpy() + batch["code"].is_valid().to_numpy(
            zero_copy_only=False
        )
        boundaries = np.union1d(
            np.flatnonzero(np.diff(group_keys)) + 1, np.arange(0, len(batch), max_rows)
        )
        yield from (
            batch[start:end] for start, end in pairwise([*boundaries, len(batch)])
        )


class _TopK:
    """Running top ``k`` vectors for each query in a block, sorted by descending score."""

    def __init__(
        self, quantizer: Quantizer, queries: pa.Table, k: int, confidence: float
    ) -> None:
        self._quantizer = quantizer
        self._k = k
        self._confidence = confidence
        self._query_ids = queries["vec_id"].to_numpy()
        self._queries = _to_matrix(queries["embedding"].combine_chunks())
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.full((len(queries), k), -np.inf)

    def challenge(self, batch: pa.RecordBatch) -> None:
        """Update the top ``k`` with any higher-ranking vectors in a batch of index rows."""
        batch = batch.take(
            _limit_duplicate_vectors(
                batch["vec_id"].to_numpy(), _to_matrix(batch["embedding"]), self._k
            )
        )
        ids, scales, deviations = (
            batch[name].to_numpy() for name in ("vec_id", "scale", "deviation")
        )
        vectors = _to_matrix(batch["embedding"])
        signs = self._quantizer.signs(
            batch["code"].flatten().to_numpy().reshape(len(ids), -1)
        )
        for chunk in slices_by_size(
            np.full(len(self._queries), len(ids) + self._k), _VALUES_PER_CHUNK
        ):
            queries = self._queries[chunk]
            eligible = self._query_ids[chunk, None] != ids
            error_bounds = np.outer(
                np.linalg.norm(queries, axis=1), self._confidence * deviations
            )
            upper_bounds = (
                self._quantizer.estimates(queries, signs, scales) + error_bounds
            )
            query_idx, vector_idx, scores = _rerank_candidates(
                queries,
                vectors,
                upper_bounds,
                eligible,
                self._scores[chunk, -1],
                self._k,
            )
            self._merge(chunk, query_idx, ids[vector_idx], scores)

    def rows(self) -> pa.RecordBatch:
        query_idx, rank_idx = np.nonzero(self._scores > -np.inf)
        columns = [
            self._query_ids[query_idx],
            self._ids[query_idx, rank_idx],
            self._scores[query_idx, rank_idx],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _merge(
        self, chunk: slice, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        query_range = np.arange(chunk.stop - chunk.start)
        query_idx = np.append(np.repeat(query_range, self._k), query_idx)
        ids = np.append(self._ids[chunk], ids)
        scores = np.append(self._scores[chunk], scores)
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], query_range)[:, None] + np.arange(self._k)
        ]
        self._ids[chunk], self._scores[chunk] = ids[top_idx], scores[top_idx]


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices of the ``k + 1`` smallest ids for each distinct vector.

    Duplicates tie on score, so only the ``k`` smallest ids can rank. The extra row allows for an excluded self-match.
    """
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    return order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order]) <= k
    ]


def _rerank_candidates(
    queries: np.ndarray,
    vectors: np.ndarray,
    upper_bounds: np.ndarray,
    eligible: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and exact scores of the pairs that meet the query's threshold.

    If many upper bounds meet the thresholds, the vectors with the highest bounds are scored first and their k-th best
    score is used to raise the thresholds.
    """

    def get_candidate_mask() -> np.ndarray:
        # Allow for floating-point rounding, which matters when the error bound is zero.
        return eligible & (
            upper_bounds >= (thresholds - 1e-9 * np.abs(thresholds))[:, None]
        )

    is_candidate = get_candidate_mask()
    shortlist_size = 4 * k
    if is_candidate.sum() > shortlist_size * len(queries):
        shortlist = np.argpartition(
            np.where(eligible, upper_bounds, -np.inf), -shortlist_size, axis=1
        )[:, -shortlist_size:]
        exact_scores = _dot_products(
            queries,
            vectors,
            np.repeat(np.arange(len(queries)), shortlist_size),
            shortlist.ravel(),
        )
        thresholds = np.maximum(
            thresholds, np.sort(exact_scores.reshape(-1, shortlist_size), axis=1)[:, -k]
        )
        is_candidate = get_candidate_mask()
        np.put_along_axis(is_candidate, shortlist, True, axis=1)
    query_idx, vector_idx = np.nonzero(is_candidate)
    scores = _dot_products(queries, vectors, query_idx, vector_idx)
    meets_threshold = scores >= thresholds[query_idx]
    return (
        query_idx[meets_threshold],
        vector_idx[meets_threshold],
        scores[meets_threshold],
    )


def _dot_products(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    # Sum row by row instead of using a matrix product, so that equal vectors get bit-identical scores and tie.
    scores = np.zeros(len(query_idx))
    for chunk in slices_by_size(
        np.full(len(query_idx), queries.shape[1]), _VALUES_PER_CHUNK // 16
    ):
        scores[chunk] = (queries[query_idx[chunk]] * vectors[vector_idx[chunk]]).sum(1)
    return scores


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


@lru_cache(maxsize=2)
def _random_rotation(length: int, bits: int, seed: int) -> np.ndarray:
    """Return a matrix equivalent to zero-padding to ``bits`` dimensions and applying a uniformly random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, length)))
    return (q * np.sign(np.diag(r))).T
