"""Scratch storage shared by all executors, so that intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from twinsite.errors import InvalidSetting
from twinsite.storage import ManagedFolders, StoragePath


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    A cluster must name one. Only a local session that has none falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise InvalidSetting(
            "spark.checkpoint.dir must name a folder that all executors can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="twinsite-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory under the checkpoint directory.

    It is removed when the enclosing ``run_scope`` ends or, outside a scope, when the application exits.
    """
    return ManagedFolders(StoragePath(spark, get_checkpoint_dir(spark))).make(
        purpose, temporary=True
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates its lineage, lets several steps reuse one computation, and gives the optimizer accurate
    size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
