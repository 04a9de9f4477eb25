"""Batch text encoding with the tokenizers library, using a per-word cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from twinsite.llm.batches import (
    list_sizes,
    make_list_array,
    sizes_to_offsets,
    to_python_strings,
)
from twinsite.llm.characters import SpanHasher

_MAX_CACHE_BYTES = 40 << 20
_CACHE_SLOTS = 1 << 22
_WORDS_PER_CHUNK = 256
_SEPARATOR = "\x01"

# Normalizers that process each word independently, and pre-tokenizers that split on whitespace and drop it.
_PER_WORD_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WHITESPACE_DROPPING_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer drops whitespace, a text's ids are the concatenation of its words' ids, so each distinct word is
    encoded once and stored in a size-limited cache. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        # Unused cache slots point to entry 0, the empty string.
        self._words, self._ids, self._places = (
            pa.array([""]),
            self._encoded([""]),
            np.zeros(_CACHE_SLOTS, np.int32),
        )

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return each text's token ids followed by ``end_id``. Null texts are treated as empty."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
            dict_encoded = words.flatten().dictionary_encode()
            ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
            offsets = sizes_to_offsets(list_sizes(ids))[
                sizes_to_offsets(list_sizes(words))
            ]
        else:
            ids = self._encoded(to_python_strings(texts))
            offsets = sizes_to_offsets(list_sizes(ids))
        return make_list_array(
            offsets + np.arange(len(offsets)),
            np.insert(ids.flatten().to_numpy(), offsets[1:], end_id),
        )

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        """Return token ids for distinct words, encoding cache misses. An equality check rules out hash collisions."""
        offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        word_bytes = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        slots = SpanHasher(word_bytes)(offsets[:-1], offsets[1:]) % len(self._places)
        cache_indices = self._places[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_indices), words))
        new_ids = self._encoded_words(words.take(misses))
        order = np.arange(len(words))
        order[misses] = len(words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids.take(cache_indices), new_ids]).take(order)
        # Frequent words appear early, so a full cache stops accepting entries instead of evicting.
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            to_cache = np.flatnonzero(cache_indices[misses] == 0)
            self._places[slots[misses[to_cache]]] = len(self._words) + np.arange(
                len(to_cache)
            )
            self._words = pa.concat_arrays(
                [self._words, words.take(misses[to_cache])], pa.system_memory_pool()
            )
            self._ids = pa.concat_arrays(
                [self._ids, new_ids.take(to_cache)], pa.system_memory_pool()
            )
        return ids

    def _encoded_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words in concatenated chunks to reduce overhead, then split the ids on a separator token.

        Falls back to encoding words individually if the separator is not a single token or a word also produces it.
        """
        delimited = pc.binary_join_element_wise(words, _SEPARATOR, " ")
        chunks = make_list_array(
            np.append(np.arange(0, len(words), _WORDS_PER_CHUNK), len(words)), delimited
        )
        ids = self._encoded(
            to_python_strings(pc.binary_join(chunks, " "))
        ).values.to_numpy()
        separator_ids = self._encoded([_SEPARATOR]).values.to_numpy()
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(ends) != len(words):
            return self._encoded(to_python_strings(words))
        return make_list_array(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _encoded(self, texts: list[str]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return pa.array(
            (encoding.ids for encoding in encodings),
            pa.list_(pa.int32()),
            size=len(texts),
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TokenEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process and reused across tasks."""
    return TokenEncoder(definition)


def _supports_per_word_encoding(definition: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = definition.get(stage)
        return step.get(sequence_key, [step]) if step else []

    first, *rest = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        all(
            step["type"] in _PER_WORD_NORMALIZERS
            or step == _COLLAPSE_WHITESPACE_NORMALIZER
            for step in get_steps("normalizer", "normalizers")
        )
        and first in _WHITESPACE_DROPPING_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )
