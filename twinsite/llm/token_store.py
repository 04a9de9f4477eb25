"""Store a corpus as a single stream of token ids in Parquet list columns, with support for random access.

The ``tokens`` table has one row per document, sorted by ascending id, and one file per shard. Row group and page sizes
are fixed, and Parquet page indexes let reads by id or offset skip to the relevant pages. Offsets are relative to their
shard, and the small ``shards`` table records each shard's global start offset. As a result, texts are shuffled once
and encoded once, with no coordination between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from twinsite.errors import InvalidSetting
from twinsite.llm.batches import (
    list_sizes,
    sizes_to_offsets,
    slices_by_size,
    ship_package,
    text_sizes,
)
from twinsite.llm.token_encoder import encoder_for
from twinsite.sources.tables import create_local_dataframe

_TOKENS_SCHEMA = "doc_id bigint, shard int, shard_start bigint, shard_end bigint, token_ids array<int>"
_SHARDS_SCHEMA = "shard int, first bigint, end bigint"
_SLICE_BYTES = 1 << 21


@dataclass(frozen=True)
class StorageLayout:
    """Parquet write settings for token ids.

    Dictionary encoding suits corpora that use little of the vocabulary; delta encoding needs no dictionary to decode.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise InvalidSetting(
                f"the encoding must be dictionary or delta: {self.encoding}"
            )
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary by 1000x, so the writer must check its size limits frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 64,
        }


class TokenStore:
    """Reader for a token store. Every result includes ``start``, the row's offset in the global token stream."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
        self._shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``. Filters on ``doc_id`` prune Parquet pages."""
        return self._positioned(self._tokens)

    def metadata(self) -> DataFrame:
        """Return document metadata without reading the ``token_ids`` column."""
        return self.documents().drop("token_ids")

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the documents that overlap the token range ``[start, end)``, trimmed to that range."""
        shards = (
            self._shards.filter(f"first < {end} AND end > {start}")
            .orderBy("shard")
            .collect()
        )
        if not shards or start >= end:
            return self.documents().limit(0)
        first_shard, last_shard = shards[0], shards[-1]
        overlapping = self._tokens.filter(
            f"(shard > {first_shard.shard} OR shard = {first_shard.shard} AND shard_end > {start - first_shard.first})"
            f" AND (shard < {last_shard.shard} OR shard = {last_shard.shard} AND shard_start < {end - last_shard.first})"
        )
        low = greatest("start", lit(start))
        high = least(col("start") + col("n_tokens"), lit(end))
        ids = F.slice(
            "token_ids", (low - col("start") + 1).cast("int"), (high - low).cast("int")
        )
        return self._positioned(overlapping).withColumns(
            {"start": low, "n_tokens": high - low, "token_ids": ids}
        )

    def _positioned(self, tokens: DataFrame) -> DataFrame:
        # Safe to broadcast: the shards table has only one row per write task.
        return tokens.join(broadcast(self._shards), "shard").selectExpr(
            "doc_id",
            "first + shard_start AS start",
            "shard_end - shard_start AS n_tokens",
            "token_ids",
        )


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: Path | str,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
    shards: int | None = None,
) -> TokenStore:
    """Encode each full text with the tokenizers library, append ``end_id``, and write the ids to a new directory.

    A null or empty text produces only ``end_id``. Null document ids sort first, rows with the same id are ordered by
    text hash, and duplicate rows are preserved. Extra columns are ignored, and empty input produces an empty store.
    ``shards`` defaults to the number of shuffle partitions Spark produces. The store is complete once the ``shards``
    table is written.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in slices_by_size(text_sizes(batch["text"]), _SLICE_BYTES)
            ):
                ids = encoder_for(definition).encode(chunk["text"], end_id)
                offsets = shard_offset + sizes_to_offsets(list_sizes(ids))
                shard_offset = offsets[-1]
                positions = {
                    "shard": chunk["shard"],
                    "shard_start": offsets[:-1],
                    "shard_end": offsets[1:],
                }
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], **positions, "token_ids": ids}
                )

    ship_package(spark)
    sort_keys = [col("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sharded = (
        texts.repartitionByRange(shards, *sort_keys)
        if shards
        else texts.repartitionByRange(*sort_keys)
    )
    sorted_texts = sharded.sortWithinPartitions(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    sorted_texts.mapInArrow(encode_partition, _TOKENS_SCHEMA).write.options(
        **layout.options()
    ).parquet(f"{path}/tokens")

    tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
    shard_sizes = (
        tokens.groupBy("shard")
        .agg(F.max("shard_end").alias("size"))
        .toArrow()
        .sort_by("shard")
    )
    offsets = sizes_to_offsets(shard_sizes["size"].to_numpy())
    shard_ranges = zip(
        shard_sizes["shard"].to_numpy(), offsets[:-1], offsets[1:], strict=True
    )
    create_local_dataframe(spark, _SHARDS_SCHEMA, shard_ranges).coalesce(
        1
    ).write.parquet(f"{path}/shards")
    return TokenStore(spark, path)
