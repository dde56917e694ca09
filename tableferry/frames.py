"""Helpers for creating DataFrames, collecting metrics and estimating sizes."""

from __future__ import annotations

import time
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tableferry.errors import FerryError

# Seconds to wait for observed metrics after a write completes.
MEASURES_TIMEOUT = 600

# Spark's minimum file split size. Inputs with less than this per core leave cores idle.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 128 << 10


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, struct)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = [
        F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema
    ]
    return spark.range(0).select(*null_cols).where(F.lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, ObservedMetrics]:
    """Compute aggregates and a ``rows`` count while ``df`` is written, avoiding a second scan."""
    observation = Observation()
    exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.observe(observation, F.count("*").alias("rows"), *exprs), ObservedMetrics(
        observation
    )


class ObservedMetrics:
    """Metrics from :func:`observe_metrics`. Read them only after the DataFrame has been written."""

    def __init__(self, observation: Observation):
        self._observation = observation
        self._values: dict[str, Any] | None = None

    def __getitem__(self, name: str) -> Any:
        if self._values is None:
            self._wait()
            self._values = self._observation.get
        return self._values[name]

    def _wait(self) -> None:
        """Wait for the metrics, with a timeout.

        They arrive in a listener event that Spark may drop under load, which would hang ``get``.
        """
        future = self._observation._jo.future()
        deadline = time.monotonic() + MEASURES_TIMEOUT
        while not future.isCompleted():
            if time.monotonic() > deadline:
                raise FerryError(
                    "Spark did not report the counts of a write; run the job again"
                )
            time.sleep(0.001)


def collect_distinct_values(df: DataFrame, col: Column | str) -> list:
    """Collect a column's distinct non-null values, such as runs, polls or months, in order."""
    distinct_df = (
        df.select(col).toDF("step").where(F.col("step").isNotNull()).distinct()
    )
    return sorted(row.step for row in distinct_df.collect())


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large when statistics are missing."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive per-row work is spread across the cores.

    Large inputs already have enough partitions and are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df)
    n_tasks = min(cores, size // _MIN_TASK_BYTES)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and size < cores * _MIN_SPLIT_BYTES
        else df
    )
