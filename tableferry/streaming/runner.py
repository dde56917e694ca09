"""Configure and start streaming queries that write micro-batches with ``foreachBatch``."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tableferry.storage import Folder

_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"

# Exact deduplication retains every key, so its state outgrows the heap. RocksDB keeps state on
# disk, and changelog checkpointing uploads only each batch's changes.
_ROCKSDB_SETTINGS = {
    _STATE_STORE_CONF_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint, trigger and state settings for a streaming query.

    ``checkpoint`` must be on shared storage; restarting with the same location resumes the query.
    ``every`` is a processing-time trigger interval, such as ``"1 minute"``. If set, the query runs
    until stopped; otherwise it processes the available data and terminates. ``state_partitions``
    overrides the session's shuffle partition count for the state store. Spark fixes that count on
    the first run, so size it for growth.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        df: DataFrame,
        write_fn: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_fn(batch_df, batch_label)`` for each micro-batch.

        A batch may be replayed after a restart, with the same rows and label. Labels are unique
        across all batches and streams, so they can serve as idempotency keys.
        """
        spark = df.sparkSession
        checkpoint = Folder(spark, self.checkpoint)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_fn(batch_df, f"{checkpoint.read_record('metadata')['id']}-{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = df.writeStream.foreachBatch(write_batch).trigger(**trigger)
        with _start_lock, _temporary_settings(spark, self._settings(spark)):
            return writer.start(
                outputMode=output_mode, checkpointLocation=checkpoint.uri
            )

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        """Return this query's config overrides, respecting existing state store settings."""
        settings = {
            key: value
            for key, value in _ROCKSDB_SETTINGS.items()
            if not spark.conf.get(key, None)
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
