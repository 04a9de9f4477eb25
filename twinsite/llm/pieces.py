"""SentencePiece segmentation sampling by forward filtering and backward sampling (Kudo, "Subword Regularization").

A text's lattice has one edge per piece match. The forward pass sums the weights of all paths up to each position.
The backward pass starts at the end and samples each edge in proportion to its contribution to that sum. Each
segmentation is thus sampled in exact proportion to the product of its piece probabilities raised to ``alpha``.

If two adjacent bytes never occur together in a piece, no edge spans them, so the lattice splits there into independent
segments (roughly words). The forward pass runs once per distinct segment in a batch, vectorised across them in numpy.

Random draws are hashes of the row key and position, so a row's pieces are deterministic across batches, executors
and task retries. Text is never normalised and out-of-vocabulary characters fall back to bytes, so decoding is lossless.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from twinsite.errors import InvalidSetting
from twinsite.llm.batches import (
    make_arrow_udf,
    list_sizes,
    make_list_array,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    slices_by_size,
    make_text_udf,
    text_sizes,
)
from twinsite.llm.characters import mix64

ALPHA = 0.5

_SPACE_MARKER = "▁"
# Probabilities are fixed-point integers with this many bits, so sums are exact and independent of the rest of the batch.
_PROBABILITY_BITS = 30
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 19
_ZIPF_SHIFT = 10


def sample_pieces(
    text: Column | str,
    key: Column | str,
    model_file: Path | str,
    alpha: float = ALPHA,
    seed: int = 0,
) -> Column:
    """Return the piece ids of a segmentation sampled using ``key`` and ``seed``. Use a new seed for each epoch.

    A higher ``alpha`` favours the most likely segmentation, and 0 samples uniformly. Null text returns null and empty
    text returns an empty array. Rows with the same text and key get the same ids, even if the key is null. The model
    must have byte fallback enabled.
    """
    model = _read_validated_model(model_file)

    def sample_batch(texts: pa.Array, row_seeds: pa.Array) -> pa.Array:
        return vocabulary_of(model).sample(
            texts, row_seeds.to_numpy().view(np.uint64), alpha
        )

    return make_text_udf(sample_batch, "array<int>", _SLICE_BYTES)(
        text, _row_seed(key, seed)
    )


def decode_pieces(ids: Column | str, model_file: Path | str) -> Column:
    """Decode piece ids to text. A null array returns null; control, unknown, null and out-of-range ids are skipped."""
    model = _read_validated_model(model_file)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = slices_by_size(list_sizes(id_lists), _SLICE_BYTES)
        return pa.concat_arrays(
            [vocabulary_of(model).decode(id_lists[chunk]) for chunk in chunks]
        )

    return make_arrow_udf(decode_batch, "binary")(ids).cast("string")


def encode_documents(
    docs: DataFrame, model_file: Path | str, alpha: float = ALPHA, seed: int = 0
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless``.

    Sampling is keyed on ``doc_id``, so duplicate rows get the same ids. ``lossless`` is true if the ids decode back to
    the original text. Null text has null ids and 0 pieces, and counts as lossless.
    """
    model = _read_validated_model(model_file)

    # Encode and verify in one step, yielding chunks, to avoid sending the texts or a whole batch's ids back to the JVM.
    def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(model)
        for chunk in slices_by_size(text_sizes(batch["text"]), _SLICE_BYTES):
            doc_ids, texts, row_seeds = batch[chunk].columns
            ids = vocabulary.sample(texts, row_seeds.to_numpy().view(np.uint64), alpha)
            lossless = pc.equal(
                vocabulary.decode(ids), texts.cast(pa.binary())
            ).fill_null(True)
            n_pieces = ids.value_lengths().fill_null(0)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "piece_ids": ids,
                    "n_pieces": n_pieces,
                    "lossless": lossless,
                }
            )

    seeded_docs = docs.select(
        col("doc_id").cast("bigint"), "text", _row_seed("doc_id", seed)
    )
    return map_batches(
        seeded_docs,
        encode_batch,
        "doc_id bigint, piece_ids array<int>, n_pieces int, lossless boolean",
    )


class Vocabulary:
    """A model's pieces as bytes, with space markers replaced by spaces, and lookup tables for matching them in text."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.byte_ids = np.array(
            [piece for piece in ids if processor.is_byte(piece)], np.int32
        )
        if len(self.byte_ids) != 256:
            raise InvalidSetting(
                "a model without byte fallback cannot encode every text without loss"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece
            for piece in ids
            if not any(is_special(piece) for is_special in special_checks)
        ]
        surfaces = {
            piece: processor.id_to_piece(piece).replace(_SPACE_MARKER, " ").encode()
            for piece in normal_ids
        }
        all_surfaces = {
            int(piece): bytes([byte]) for byte, piece in enumerate(self.byte_ids)
        } | surfaces

        self.surfaces = pa.array(
            [all_surfaces.get(piece, b"") for piece in [*ids, None]], pa.binary()
        )
        self.prefix = (
            b" "
            if processor.encode("a", out_type=str)[0].startswith(_SPACE_MARKER)
            else b""
        )
        self.log_chances = _piece_log_probs(
            np.array([processor.get_score(piece) for piece in ids]), normal_ids
        )
        self._index_pieces(surfaces)

    def _index_pieces(self, surfaces: dict[int, bytes]) -> None:
        """Build a trie of the reversed pieces and record which adjacent byte pairs can occur within a piece."""
        transitions: dict[int, int] = {}
        piece_by_node: dict[int, int] = {}
        self.inseparable = np.zeros((256, 256), bool)
        self.inseparable[:, 0x80:0xC0] = True
        for piece, surface in surfaces.items():
            node = 0
            for byte in reversed(surface):
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            piece_by_node[node] = piece
        self.inseparable[
            tuple(
                zip(
                    *{
                        pair
                        for surface in surfaces.values()
                        for pair in pairwise(surface)
                    }
                )
            )
        ] = True
        self.branches = pd.Index(list(transitions))
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def sample(
        self, texts: pa.Array, row_seeds: np.ndarray, alpha: float
    ) -> pa.ListArray:
        row_bytes = [
            self.prefix + text if text else b""
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        row_offsets = sizes_to_offsets(np.array([len(row) for row in row_bytes]))
        content = b"".join(row_bytes)
        if not content:
            return make_list_array(row_offsets, np.zeros(0, np.int32), texts.is_null())
        data = np.frombuffer(content, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.inseparable.take(
            data[:-1].astype(np.uint16) * 256 + data[1:]
        )
        is_boundary[row_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        lattice = Lattice(self, segments.dictionary, alpha * self.log_chances)
        segment_counts = np.diff(np.searchsorted(boundaries, row_offsets))
        stream_seeds = np.repeat(
            row_seeds - row_offsets[:-1].astype(np.uint64) * _SPLITMIX_INCREMENT,
            segment_counts,
        )
        piece_by_end = lattice.walk_back(
            segments.indices.to_numpy(), boundaries[1:], stream_seeds
        )
        ends = np.flatnonzero(piece_by_end >= 0)
        return make_list_array(
            np.searchsorted(ends, row_offsets, "right"),
            piece_by_end[ends],
            texts.is_null(),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        sentinel_id = len(self.surfaces) - 1
        pieces = self.surfaces.take(
            np.where((ids >= 0) & (ids < sentinel_id), ids, sentinel_id)
        )
        texts = pc.binary_join(
            make_list_array(sizes_to_offsets(list_sizes(id_lists)), pieces), b""
        )
        unprefixed = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(
            id_lists.is_null(),
            None,
            pc.if_else(pc.starts_with(texts, self.prefix), unprefixed, texts),
        )


class Lattice:
    """Forward-filtered lattices for a set of distinct segments.

    A state is the position after a byte. State 0 is the start of every segment. The other states are ordered by depth
    (distance from the start), so each forward step covers a contiguous range of states and of their incoming edges.
    """

    def __init__(
        self, vocabulary: Vocabulary, segments: pa.LargeBinaryArray, weights: np.ndarray
    ) -> None:
        sizes = pc.binary_length(segments).to_numpy()
        data = np.frombuffer(segments.buffers()[2], np.uint8, sizes.sum())
        depths = concat_ranges(np.ones_like(sizes), sizes)
        last_byte_idx = np.argsort(
            depths.astype(np.min_scalar_type(sizes.max())), kind="stable"
        )
        state_after = np.empty(len(data), np.int32)
        state_after[last_byte_idx] = np.arange(1, len(data) + 1)
        self._final_states = state_after[np.cumsum(sizes) - 1]

        depths = depths[last_byte_idx]
        matches = list(_find_piece_matches(vocabulary, data, last_byte_idx, depths))
        edge_counts = np.zeros(len(data), np.int32)
        for _, states, _ in matches:
            edge_counts[states] += 1
        self._first_edges = sizes_to_offsets(edge_counts)
        # Store the longest piece first, since it is sampled most often.
        self._pieces, self._lengths, self._sources = np.empty(
            (3, self._first_edges[-1]), np.int32
        )
        for length, states, pieces in matches:
            edge_counts[states] -= 1
            edges = self._first_edges[states] + edge_counts[states]
            self._pieces[edges], self._lengths[edges] = pieces, length
            self._sources[edges] = state_after[last_byte_idx[states] - length] * (
                depths[states] > length
            )
        self._cumulative = sizes_to_offsets(
            self._filter_forward(
                weights[self._pieces], sizes_to_offsets(np.bincount(depths)[1:])
            )
        )

    def _filter_forward(
        self, weights: np.ndarray, depth_offsets: np.ndarray
    ) -> np.ndarray:
        """Return each edge's fixed-point probability of being the last edge on a path to its target state."""
        log_sums = np.zeros(len(self._first_edges))
        probs = np.empty(len(weights), np.int64)
        edge_counts = np.diff(self._first_edges)
        for low, high in pairwise(depth_offsets):
            edges = slice(self._first_edges[low], self._first_edges[high])
            edge_offsets = self._first_edges[low:high] - edges.start
            path_scores = log_sums[self._sources[edges]] + weights[edges]
            max_scores = np.maximum.reduceat(path_scores, edge_offsets)
            exp_scores = np.exp(path_scores - max_scores.repeat(edge_counts[low:high]))
            totals = np.add.reduceat(exp_scores, edge_offsets)
            log_sums[low + 1 : high + 1] = max_scores + np.log(totals)
            # Round up so that each state's cumulative probabilities cover the full range of random draws.
            probs[edges] = (
                exp_scores
                * ((1 << _PROBABILITY_BITS) / totals).repeat(edge_counts[low:high])
                + 1
            )
        return probs

    def walk_back(
        self, segment_ids: np.ndarray, ends: np.ndarray, stream_seeds: np.ndarray
    ) -> np.ndarray:
        """Sample a path for each segment occurrence. Return the id of the piece ending at each byte offset, or -1."""
        piece_by_end = np.full(ends[-1] + 1, -1, np.int32)
        states = self._final_states[segment_ids]
        while len(states):
            draws = mix64(
                stream_seeds + ends.view(np.uint64) * _SPLITMIX_INCREMENT
            ) >> (64 - _PROBABILITY_BITS)
            edges = self._first_edges[states - 1]
            targets = self._cumulative[edges] + draws.view(np.int64)
            pending = np.flatnonzero(self._cumulative[edges + 1] <= targets)
            while len(pending):
                edges[pending] += 1
                pending = pending[
                    self._cumulative[edges[pending] + 1] <= targets[pending]
                ]
            piece_by_end[ends] = self._pieces[edges]
            states = self._sources[edges]
            active = np.flatnonzero(states)
            states = states[active]
            ends = (ends - self._lengths[edges])[active]
            stream_seeds = stream_seeds[active]
        return piece_by_end


@lru_cache(maxsize=2)
def vocabulary_of(model: bytes) -> Vocabulary:
    """Return the vocabulary for a serialized model, cached per process."""
    return Vocabulary(model)


def _read_validated_model(model_file: Path | str) -> bytes:
    """Read and validate the model file, so that an unsupported model fails before any task starts."""
    model = Path(model_file).read_bytes()
    vocabulary_of(model)
    return model


def _row_seed(key: Column | str, seed: int) -> Column:
    return xxhash64(lit(seed), key).alias("row_seed")


def _find_piece_matches(
    vocabulary: Vocabulary,
    data: np.ndarray,
    last_byte_idx: np.ndarray,
    depths: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield matches grouped by piece length, as the length, the end states (minus one) and the piece ids."""
    is_char_start = (data & 0xC0) != 0x80
    is_char_start[last_byte_idx[depths == 1]] = True
    char_idx = np.cumsum(is_char_start) - 1
    char_widths = np.bincount(char_idx)
    has_piece = np.zeros(len(char_widths), bool)

    states = np.arange(len(data))
    nodes = np.zeros(len(data), np.intp)
    length = 0
    while len(states):
        nodes = (
            vocabulary.branches.get_indexer(
                nodes * 256 + data[last_byte_idx[states] - length]
            )
            + 1
        )
        length += 1
        pieces = vocabulary.piece_at[nodes]
        matched = np.flatnonzero(pieces >= 0)
        yield length, states[matched], pieces[matched]
        if length <= 4:
            end_chars = char_idx[last_byte_idx[states[matched]]]
            has_piece[end_chars[char_widths[end_chars] == length]] = True
        active = np.flatnonzero((nodes > 0) & (depths[states] > length))
        states, nodes = states[active], nodes[active]

    # Every state needs an incoming edge. Byte edges inside a character that has a piece are dead ends, never sampled.
    fallback_states = np.flatnonzero(
        ~(has_piece[char_idx] & np.roll(is_char_start, -1))[last_byte_idx]
    )
    yield 1, fallback_states, vocabulary.byte_ids[data[last_byte_idx[fallback_states]]]


def _piece_log_probs(scores: np.ndarray, normal_ids: list[int]) -> np.ndarray:
    """Return each piece's log probability. Byte fallback pieces get the value of the rarest normal piece.

    Unigram scores are already log probabilities. BPE scores are merge ranks, so their order is converted by Zipf's law.
    """
    normal_scores = scores[normal_ids]
    if np.array_equal(normal_scores, np.round(normal_scores)):
        frequencies = 1 / (np.arange(len(normal_ids)) + _ZIPF_SHIFT)
        normal_scores = np.log(frequencies / frequencies.sum())
    log_probs = np.full(len(scores), normal_scores.min())
    log_probs[normal_ids] = normal_scores
    return log_probs
