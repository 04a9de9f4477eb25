"""SimHash near-duplicate detection: connected components of fingerprints within a small Hamming distance.

Clustering scans the texts once and never shuffles them. Fingerprints are deduplicated before the search, which groups
probes and members into the buckets of a ``pigeonhole`` plan. Oversized buckets are split without losing matches by
applying the same principle to their remaining bits. Each task verifies its candidate pairs and emits only a spanning
forest of the resulting edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, struct, when
from xxhash import xxh64_intdigest

from twinsite.errors import InvalidSetting
from twinsite.llm.batches import (
    list_sizes,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    slices_by_size,
    make_text_udf,
)
from twinsite.llm.documents import identity, with_identity
from twinsite.llm.pigeonhole import FINGERPRINT_BITS, BUCKET_SCHEMA, plan_search
from twinsite.operators.graphs import find_connected_components
from twinsite.operators.skew import salted_join
from twinsite.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_ROWS = 2_048

_SEED = 42
_PAIRS_PER_CHUNK = 1 << 20
_BUCKET_COLUMNS = ["mask", "key"]


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. Repeated shingles count once per occurrence. A text shorter
    than ``shingle_words`` words is a single shingle, and a null text or one with no words has fingerprint 0.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(np.frombuffer(b"".join(map(hash_text, contents)), np.int64))

    return make_text_udf(hash_batch, "bigint")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in the cluster) for each row.

    Null and empty texts all have fingerprint 0, so they share a cluster. Rows with a null id are clustered like
    any other; ``component_id`` is null only if every id in the cluster is null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = materialize(
        _cluster_fingerprints(fingerprints, max_distance), "near-duplicates"
    )
    return salted_join(fingerprints, clusters, ["fingerprint"]).select(
        "identity.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum id per cluster, even if that id is duplicated. Preserves all columns."""
    canonical = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    ).filter("first = own")
    # Deduplicate first: this starts on the map side, and the join then needs no second shuffle.
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    deduped = with_identity(docs).withColumn("repeat", row_number).filter("repeat = 1")
    return deduped.join(
        canonical.select(col("own").alias("identity")), "identity", "left_semi"
    ).select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return spanning edges (``one``, ``other``) between the distinct values of ``fingerprint``.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    ``num_partitions`` and ``max_bucket_rows`` only affect how the work is distributed.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise InvalidSetting(
            f"the distance must lie between 0 and {FINGERPRINT_BITS - 1} bits: {max_distance}"
        )
    plan = plan_search(fingerprints, max_distance, num_partitions)
    bucket_rows = map_batches(
        fingerprints.select("fingerprint"), plan.cell_rows, BUCKET_SCHEMA
    )
    buckets = (
        reduce(
            DataFrame.union,
            _split_oversized_buckets(bucket_rows, max_distance, max_bucket_rows),
        )
        .groupBy(*_BUCKET_COLUMNS)
        .agg(
            *(
                collect_list(when(col(role), col("fingerprint"))).alias(role)
                for role in ("probe", "member")
            )
        )
        .filter("array_max(probe) > array_min(member)")
    )
    return map_batches(
        buckets,
        partial(_build_spanning_forest, max_distance=max_distance),
        "one bigint, other bigint",
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = docs.select(
        identity().alias("identity"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    return materialize(fingerprints, "fingerprints")


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the minimum document identity of each distinct ``fingerprint`` (``own``) and its cluster (``first``)."""

    def min_identity(col_name: str) -> Column:
        return F.min(struct(col(f"{col_name}.doc_id").isNull(), col_name))[col_name]

    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(min_identity("identity").alias("own")),
        "fingerprints",
    )
    edges = materialize(find_spanning_edges(distinct, max_distance), "links")
    nodes = distinct.join(
        edges.selectExpr("explode(array(one, other)) AS fingerprint"),
        "fingerprint",
        "left_semi",
    )
    components = materialize(
        find_connected_components(
            nodes.withColumnRenamed("fingerprint", "node"), edges
        ),
        "groups",
    )
    canonical = components.groupBy("leader").agg(min_identity("own").alias("first"))
    assignments = salted_join(components, canonical, ["leader"]).selectExpr(
        "node AS fingerprint", "first"
    )
    return distinct.join(assignments, "fingerprint", "left").withColumn(
        "first", coalesce("first", "own")
    )


def _split_oversized_buckets(
    rows: DataFrame, max_distance: int, max_bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield DataFrames covering all rows, splitting oversized buckets as many times as needed.

    The bits outside a bucket's mask are assigned round-robin to ``max_distance + 1`` blocks. Any pair within
    ``max_distance`` matches on at least one whole block, so it still shares a sub-bucket. A bucket whose mask covers
    every bit has a single member.
    """
    free_bits = (
        f"filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit(mask, bit) = 0)"
    )
    block_bits = (
        f"filter({free_bits}, (bit, turn) -> turn % {max_distance + 1} = number)"
    )
    block_mask = f"aggregate({block_bits}, 0L, (bits, bit) -> bits | (1L << bit))"
    block_masks = f"transform(sequence(0, {max_distance}), number -> {block_mask})"
    while True:
        rows = materialize(rows, "cells")
        sizes = (
            rows.groupBy(*_BUCKET_COLUMNS)
            .count()
            .filter(f"count > {max_bucket_rows} AND bit_count(~mask) > {max_distance}")
        )
        oversized = materialize(
            sizes.selectExpr(*_BUCKET_COLUMNS, f"{block_masks} AS blocks"),
            "crowded-cells",
        )
        if oversized.isEmpty():
            yield rows
            return
        with_blocks = salted_join(rows, oversized, _BUCKET_COLUMNS, "left")
        yield with_blocks.filter("blocks IS NULL").select(*rows.columns)
        rows = with_blocks.selectExpr("*", "explode(blocks) AS block").selectExpr(
            "mask | block AS mask",
            "key | (fingerprint & block) AS key",
            "fingerprint",
            "member",
            "probe",
        )


def _build_spanning_forest(
    cells: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's probes with its members and yield a spanning forest of pairs within ``max_distance``."""
    probes, members = (cells[role].flatten().to_numpy() for role in ("probe", "member"))
    probe_buckets = np.repeat(np.arange(len(cells)), list_sizes(cells["probe"]))
    member_counts = list_sizes(cells["member"])
    starts = sizes_to_offsets(member_counts)[probe_buckets]
    counts = member_counts[probe_buckets]
    values, nodes = np.unique(np.concatenate([probes, members]), return_inverse=True)
    roots = np.arange(len(values))
    for chunk in slices_by_size(counts, _PAIRS_PER_CHUNK):
        src = np.repeat(nodes[chunk], counts[chunk])
        dst = nodes[len(probes) + concat_ranges(starts[chunk], counts[chunk])]
        is_match = (
            np.bitwise_count((values[src] ^ values[dst]).view(np.uint64))
            <= max_distance
        )
        roots = _union_components(roots, src[is_match], dst[is_match])
    has_parent = roots != np.arange(len(values))
    yield pa.record_batch(
        {"one": values[has_parent], "other": values[roots[has_parent]]}
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the union-find trees joined by each edge. ``roots`` is fully path-compressed on input and output."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
