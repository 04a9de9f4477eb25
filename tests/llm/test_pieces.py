from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import to_multiset, frame
from twinsite.llm.pieces import (
    decode_pieces,
    encode_documents,
    sample_pieces,
    vocabulary_of,
)
from twinsite.llm.queries import PIECE_MODEL, sampled_segmentations
from twinsite.llm.vocabularies import get_vocabulary_path
from twinsite.sources.tables import read_table

MODEL_PATH = get_vocabulary_path(PIECE_MODEL)
PROCESSOR = SentencePieceProcessor(model_file=str(MODEL_PATH))
VOCABULARY = vocabulary_of(MODEL_PATH.read_bytes())


def sample_piece_ids(texts: list[str], alpha: float = 0.5) -> pa.ListArray:
    seeds = np.random.default_rng(0).integers(2**63, size=len(texts), dtype=np.uint64)
    return VOCABULARY.sample(pa.array(texts), seeds, alpha)


def all_segmentations(text: str) -> Iterator[tuple[int, ...]]:
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if (piece_id := PROCESSOR.piece_to_id(text[:length])) != PROCESSOR.unk_id():
            yield from ((piece_id, *rest) for rest in all_segmentations(text[length:]))


@pytest.mark.parametrize(
    ("text", "alpha"),
    [("there", 0.0), ("über it", 0.2), ("a  tion", 0.5), ("résumé", 1.0)],
)
def test_samples_match_exact_distribution(text, alpha):
    segmentations = list(all_segmentations(f" {text}".replace(" ", "▁")))
    weights = np.array(
        [
            np.exp(alpha * VOCABULARY.log_chances[list(ids)].sum())
            for ids in segmentations
        ]
    )
    sample_counts = Counter(
        map(tuple, sample_piece_ids([text] * 40_000, alpha).to_pylist())
    )
    assert sample_counts.keys() <= set(segmentations)
    assert (
        np.abs(
            np.array([sample_counts[ids] for ids in segmentations]) / 40_000
            - weights / weights.sum()
        ).max()
        < 0.01
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁a\n<s>é梦"), min_size=1, max_size=5))
def test_text_round_trips_with_vocabulary_and_sentencepiece_decoders(texts):
    ids = sample_piece_ids(texts)
    assert VOCABULARY.decode(ids).cast(pa.string()).to_pylist() == texts
    assert [PROCESSOR.decode(row) if row else "" for row in ids.to_pylist()] == texts


def test_long_text_without_whitespace_is_not_truncated():
    assert VOCABULARY.decode(sample_piece_ids(["ab" * 10_000])).to_pylist() == [
        b"ab" * 10_000
    ]


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, small_tables):
    docs = read_table(spark, small_tables, "documents")
    encoded_df = sampled_segmentations(spark, small_tables)
    assert encoded_df.filter("lossless").count() == docs.count()
    baseline = to_multiset(encoded_df)
    assert baseline == to_multiset(encode_documents(docs.repartition(3), MODEL_PATH))
    assert to_multiset(encoded_df.select("piece_ids")) == to_multiset(
        docs.select(sample_pieces("text", "doc_id", MODEL_PATH))
    )
    assert (
        baseline & to_multiset(encode_documents(docs, MODEL_PATH, seed=1))
    ).total() < 5


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = encode_documents(odd_docs, MODEL_PATH).collect()
    assert [(row.doc_id, row.lossless) for row in rows] == [
        (doc_id, True) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert rows[0][1:3] == (None, 0) and rows[1][1:3] == ([], 0) and rows[4] == rows[5]
    assert encode_documents(no_docs, MODEL_PATH).isEmpty()


def test_decode_skips_special_null_and_out_of_range_ids(spark):
    ids_df = frame(
        spark,
        "ids array<int>",
        [([1, *PROCESSOR.encode("so be it"), 0, None, -4, 10**6, 2],)],
    )
    assert ids_df.select(decode_pieces("ids", MODEL_PATH)).first()[0] == "so be it"
