"""Helpers for running NumPy code inside Spark tasks on slices of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextvars import Context
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from twinsite.storage import StoragePath
from twinsite.workspace import scratch_folder

# Intermediate arrays use tens of bytes per byte of text. At this slice size they fit in the CPU cache.
SLICE_BYTES = 1 << 18
_AGGREGATION_TASKS = 16

_PACKAGE_DIR = Path(__file__).parent.parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` on about ``slice_bytes`` of text at a time."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slices_by_size(text_sizes(columns[0]), slice_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return make_arrow_udf(apply_in_slices, return_type)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that takes and returns Arrow arrays."""

    def wrapper(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    ship_package(SparkSession.active())
    return arrow_udf(wrapper, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over the DataFrame's Arrow record batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (output for batch in batches for output in func(batch)), schema
    )


def sum_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``func`` returns per batch, using tree aggregation so few reach the driver."""

    def sum_arrays(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"total": [sum(arrays, np.zeros(shape)).tobytes()]})

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield from (
                np.frombuffer(total).reshape(shape)
                for total in batch["total"].to_pylist()
            )

    ship_package(df.sparkSession)
    partial_sums_df = df.mapInArrow(
        lambda batches: sum_arrays(map(func, batches)), "total binary"
    )
    merged_df = partial_sums_df.repartition(_AGGREGATION_TASKS).mapInArrow(
        lambda batches: sum_arrays(deserialize(batches)), "total binary"
    )
    return sum(deserialize(merged_df.toArrow().to_batches()), np.zeros(shape))


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        # Executors that join later also need the file, so create it outside any run scope.
        zip_path = (
            StoragePath(spark, Context().run(scratch_folder, spark, "library"))
            / f"{_PACKAGE_DIR.name}-modules.zip"
        )
        zip_path.create_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri())
        _shipped_contexts.add(spark.sparkContext)


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def make_list_array(
    offsets: np.ndarray,
    values: np.ndarray | pa.Array,
    null_mask: pa.BooleanArray | None = None,
) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text plus one, so that no row has zero size."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + 1


def list_sizes(column: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return column.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings, and invalid UTF-8 becomes replacement characters."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ]
