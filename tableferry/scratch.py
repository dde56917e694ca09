"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from tableferry.errors import ConfigurationError
from tableferry.frames import create_empty_df
from tableferry.storage import Folder, ManagedFolder

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"

_PARTITION_COLUMN = "ferry_part"

# Writes a DataFrame to storage and reads it back, e.g. `materialize` or `ScratchScope.keep`.
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    location = (
        spark.conf.get(SCRATCH_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if location:
        return Folder(spark, location)
    if not spark.sparkContext.master.startswith("local"):
        raise ConfigurationError(
            f"set {SCRATCH_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    return Folder(spark, f"file:{Path(tempfile.gettempdir()).as_posix()}")


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    folder = get_shared_folder(spark).fresh(f"tableferry-{label}")
    folder.discard_at_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, valid until the application exits.

    Besides truncating lineage, this gives the planner accurate size statistics, so Spark
    broadcasts the result exactly when it is small enough.
    """
    return IterationCheckpointer(df.sparkSession).keep(df)


class IterationCheckpointer:
    """Like :func:`materialize`, for iterative jobs: each checkpoint deletes the previous one."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark, "rows")
        self._latest: ManagedFolder | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        previous, self._latest = self._latest, self._folder.fresh("rows")
        checkpointed_df = _write_and_read_back(df, self._latest)
        if previous:
            previous.discard()
        return checkpointed_df


class ScratchScope:
    """Like :func:`materialize`, but deletes the results when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = get_shared_folder(spark).fresh("tableferry-work")

    def __enter__(self) -> ScratchScope:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard()

    def keep(self, df: DataFrame) -> DataFrame:
        return _write_and_read_back(df, self._folder.fresh("rows"))


class PartitionedScratch:
    """A DataFrame materialized in numbered partitions, so each job step reads only those it needs.

    The partitions are deleted when the application exits or :meth:`discard` is called.
    """

    def __init__(self, df: DataFrame, partition_number: Column):
        self._schema = df.schema
        self._folder = create_scratch_folder(df.sparkSession, "parts").fresh("rows")
        partitioned_df = df.withColumn(
            _PARTITION_COLUMN, partition_number.cast("bigint")
        ).hint("rebalance", _PARTITION_COLUMN)
        partitioned_df.write.parquet(self._folder.uri, partitionBy=_PARTITION_COLUMN)
        self._names = {
            int(name.partition("=")[2]): name for name in self._folder.names()
        }
        self.numbers = sorted(self._names)

    def read(self, *numbers: int) -> DataFrame:
        spark = self._folder.spark
        if paths := [
            (self._folder / self._names[n]).pattern for n in numbers if n in self._names
        ]:
            return spark.read.schema(self._schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return create_empty_df(spark, self._schema)

    def discard(self) -> None:
        self._folder.discard()


def _write_and_read_back(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.parquet(folder.uri)
    return folder.spark.read.schema(df.schema).parquet(folder.pattern)
