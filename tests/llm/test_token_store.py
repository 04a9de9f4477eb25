from __future__ import annotations

import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import to_multiset, physical_plan
from twinsite.llm.queries import WORD_TOKENIZER, stored_token_checksums
from twinsite.llm.token_encoder import encoder_for
from twinsite.llm.token_store import StorageLayout, write_tokens
from twinsite.llm.vocabularies import get_vocabulary_path
from twinsite.sources.tables import read_table

TOKENIZER_PATH = get_vocabulary_path(WORD_TOKENIZER)
TOKENIZER_JSON = TOKENIZER_PATH.read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)


def plain_ids(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_sample_table_matches_reference_tokenizer(spark, small_tables):
    expected, offset = [], 0
    for doc in read_table(spark, small_tables, "documents").orderBy("doc_id").collect():
        ids = plain_ids(doc.text)
        expected.append(
            (
                doc.doc_id,
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        offset += len(ids)
    assert to_multiset(stored_token_checksums(spark, small_tables)) == to_multiset(
        expected
    )


FRAGMENTS = st.sampled_from(
    [*" \n\x01\x0b\x1c\x85", " ", "'s", "'", "́", "Σ", "İ", "<|endoftext|>"]
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=4
    )
)
def test_word_cache_preserves_token_ids(texts):
    assert encoder_for(TOKENIZER_JSON).encode(pa.array(texts), 1).to_pylist() == list(
        map(plain_ids, texts)
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_form_contiguous_stream_ordered_by_id(odd_docs, tmp_path, name):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(name)))
    store = write_tokens(
        odd_docs, str(tmp_path), get_vocabulary_path(name), 1, shards=4
    )
    rows = store.documents().orderBy("start").collect()
    assert to_multiset((row.doc_id, row.token_ids) for row in rows) == to_multiset(
        (doc_id, plain_ids(text, tokenizer)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        2**62,
    ]
    assert [row.start for row in rows] == [0] + [
        row.start + len(row.token_ids) for row in rows[:-1]
    ]


def test_empty_input(no_docs, tmp_path):
    store = write_tokens(no_docs, str(tmp_path), TOKENIZER_PATH, 1)
    assert store.documents().isEmpty() and store.token_range(0, 10).isEmpty()


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_and_selective_reads(spark, small_tables, tmp_path, encoding, stored_as):
    layout = StorageLayout(encoding, row_group_bytes=1 << 14, page_bytes=1 << 11)
    store = write_tokens(
        read_table(spark, small_tables, "documents"),
        str(tmp_path),
        TOKENIZER_PATH,
        1,
        layout,
        shards=3,
    )
    footers = [
        pq.read_metadata(file) for file in (tmp_path / "tokens").glob("*.parquet")
    ]
    chunks = [
        footer.row_group(n).column(4)
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert len(footers) == 3 and len(chunks) > 9
    assert all(chunk.has_offset_index and chunk.has_column_index for chunk in chunks)
    assert sum(stored_as in chunk.encodings for chunk in chunks) > 0.8 * len(chunks)

    stream = [
        token
        for row in store.documents().orderBy("start").collect()
        for token in row.token_ids
    ]
    for start, end in [
        (0, 1),
        (777, 790),
        (len(stream) // 4, len(stream) - 5),
        (len(stream) - 3, len(stream) + 9),
    ]:
        rows = store.token_range(start, end).orderBy("start").collect()
        assert [token for row in rows for token in row.token_ids] == stream[start:end]
    assert "token_ids" not in physical_plan(store.metadata())
    assert "EqualTo(doc_id,7)" in physical_plan(store.documents().filter("doc_id = 7"))
    assert "GreaterThan(shard_end,777)" in physical_plan(store.token_range(777, 790))
