"""Shared document helpers: join keys, the holdout split and stratified sampling for model training."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, create_map, lit, struct, xxhash64

from twinsite.errors import InvalidSetting
from twinsite.sources.tables import create_local_dataframe


def held_out() -> Column:
    """Return true for the holdout set: a deterministic third of the ids, used for evaluation and never for training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def identity() -> Column:
    """Return a compact, non-null join key that distinguishes documents even if their ids are null or duplicated."""
    return struct(
        col("doc_id"), xxhash64(col("text").isNull(), "text").alias("content")
    )


def with_identity(docs: DataFrame) -> DataFrame:
    """Return each document's ``identity`` key, with its columns nested in a ``row`` struct to avoid name collisions."""
    # Match the nullable type the key has when read from a file, so joins need no cast and preserve partitioning.
    nullable_type = docs.select(identity()).schema.toNullable()[0].dataType
    return docs.select(
        identity().cast(nullable_type).alias("identity"), struct("*").alias("row")
    )


def balanced_sample(labelled_docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct (``doc_id``, ``label``) pairs, with an equal quota for each label.

    Sampling is based on a hash of the id, so the result is independent of partitioning. ``weight`` is the number
    of input pairs that each sampled pair represents. Pairs containing a null are excluded.
    """
    pairs = labelled_docs.select("doc_id", "label").dropna().distinct()
    counts = dict(pairs.groupBy("label").count().limit(max_rows + 1).collect())
    if len(counts) > max_rows:
        raise InvalidSetting(f"a sample of {max_rows} rows cannot hold every label")
    quota = max_rows // max(len(counts), 1)

    # Oversample slightly on the executors, then trim to the quota on the driver.
    expected = quota + 4 * math.sqrt(quota)
    fractions = create_map(
        *(
            lit(value)
            for label, count in counts.items()
            for value in (label, expected / count)
        )
    )
    hashed = pairs.withColumn("lot", xxhash64("doc_id") / 2.0**64 + 0.5)
    candidates = (
        hashed.where(col("lot") <= fractions[col("label")] if counts else lit(False))
        .toArrow()
        .to_pandas()
    )
    sample = (
        candidates.sort_values(["lot", "doc_id", "label"]).groupby("label").head(quota)
    )
    weights = sample["label"].map(counts) / sample.groupby("label")["lot"].transform(
        "size"
    )
    schema = f"doc_id bigint, label {dict(pairs.dtypes)['label']}, weight double"
    return create_local_dataframe(
        labelled_docs.sparkSession,
        schema,
        zip(sample["doc_id"], sample["label"], weights, strict=True),
    )
