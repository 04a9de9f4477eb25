"""A merge-on-read table for streaming upserts, whose write cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from twinsite.errors import ConcurrentChange, UnreadableDataset
from twinsite.operators.changes import REMOVED, upsert
from twinsite.operators.timelines import latest_per_key
from twinsite.sources.datasets import read_dataset, write_verified
from twinsite.storage import ManagedFolders, CommitLog, StoragePath
from twinsite.streaming.feeds import for_each_batch

COMPACTION_INTERVAL = 16
# A layer is rewritten only once the newer layers add up to this fraction of its size.
_REWRITE_THRESHOLD = 0.25


class StreamTable:
    """A table under ``root`` that supports streaming upserts and deletes by key.

    Each batch is written as a delta next to the base dataset and committed atomically with one log record.
    Compaction runs once ``fold_every`` deltas are pending. ``initial_path`` is an optional initial base
    dataset, which is read in place and never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        initial_path: str | None = None,
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        # Store the checkpoint with the table, so that neither can be reset without the other.
        self.checkpoint = f"{root}/progress"
        self._spark = spark
        self._keys = list(keys)
        self._initial = initial_path
        self._fold_every = fold_every
        self._log = CommitLog(StoragePath(spark, root) / "log")
        self._folders = ManagedFolders(StoragePath(spark, root) / "data")
        self._superseded: list[str] = []

    def follow(self, updates: DataFrame) -> DataStreamWriter:
        """Return a writer that applies ``updates``, a stream that emits the current row for each changed key."""
        return for_each_batch(updates, self.checkpoint, self.apply)

    def apply(self, changes: DataFrame, batch_id: int, **metadata: Any) -> None:
        """Upsert one row per key, or delete the key if ``removed`` is true. A replayed batch is a no-op."""
        state = self._state()
        if batch_id < state["batch_id"]:
            # Only the last batch is ever replayed. Treating an earlier batch id as a replay would drop new rows.
            raise ConcurrentChange(
                f"{self.checkpoint} is behind its table; was it removed or restored from a backup?"
            )
        if batch_id == state["batch_id"]:
            # Spark commits its own state for a batch only once the batch has been consumed.
            changes.write.save(format="noop", mode="overwrite")
            return
        if REMOVED not in changes.columns:
            changes = changes.withColumn(REMOVED, lit(False))
        versioned_changes = changes.withColumn(
            "_batch_id", lit(batch_id).cast("bigint")
        )
        path = self._folders.make("batch")
        versioned_changes.write.parquet(path, mode="append")
        pending_paths = [*state["pending"], path]
        schema = versioned_changes.schema.jsonValue()
        self._log.append(
            {
                **state,
                "batch_id": batch_id,
                "pending": pending_paths,
                "schema": schema,
                "note": metadata,
            }
        )
        if len(pending_paths) >= self._fold_every:
            self._fold()

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the last committed batch."""
        return self._rows(self._state())

    def note(self) -> dict[str, Any]:
        """Return the metadata stored with the last committed batch."""
        return self._state()["note"]

    def settle(self) -> str | None:
        """Compact all deltas into the base, a plain dataset holding the whole table, and return its path."""
        if self._state()["pending"]:
            self._fold(wholly=True)
        return self._state()["base"]

    def _fold(self, wholly: bool = False) -> None:
        """Compact the newest deltas along with any older layers, including the base, that are not much larger.

        This avoids rewriting a large base for a few changes; ``wholly`` forces a full compaction. Superseded
        files are retained for active readers until the next compaction.
        """
        state = self._state()
        layers = [state["base"], *state["pending"]]
        sizes = [
            StoragePath(self._spark, path).size() if path else 0 for path in layers
        ]
        eligible_indices = (
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i + 1 :]) >= size * _REWRITE_THRESHOLD
        )
        start_index = 0 if wholly else next(eligible_indices, len(layers) - 2)
        compacted_path = self._folders.make("fold")
        if start_index == 0:
            write_verified(self._rows(state), compacted_path)
            self._log.append({**state, "base": compacted_path, "pending": []})
        else:
            write_verified(
                self._latest_changes(state, layers[start_index:]), compacted_path
            )
            self._log.append(
                {**state, "pending": [*layers[1:start_index], compacted_path]}
            )
        for path in self._superseded:
            self._folders.release(path)
        self._superseded = layers[start_index:]

    def _state(self) -> dict[str, Any]:
        return self._log.last() or {
            "batch_id": -1,
            "base": self._initial,
            "pending": [],
            "note": {},
        }

    def _rows(self, state: dict[str, Any]) -> DataFrame:
        base = read_dataset(self._spark, state["base"]) if state["base"] else None
        if not state["pending"]:
            if base is None:
                raise UnreadableDataset("the stream has not stored a batch yet")
            return base
        changes = self._latest_changes(state, state["pending"]).drop("_batch_id")
        return (
            changes.filter(f"NOT {REMOVED}").drop(REMOVED)
            if base is None
            else upsert(base, changes, self._keys)
        )

    def _latest_changes(
        self, state: dict[str, Any], delta_paths: Sequence[str]
    ) -> DataFrame:
        changes = self._spark.read.schema(StructType.fromJson(state["schema"])).parquet(
            *delta_paths
        )
        return latest_per_key(changes, self._keys, ["_batch_id"])
