"""Sort a table globally."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.frames import estimate_size_bytes
from tableferry.functions.hashing import to_comparable, row_salt

BYTES_PER_TASK = 256 << 20

# Spark samples at most a million rows to choose range boundaries, too few for more partitions.
_MAX_TASKS = 50_000
# A larger estimate only means that the planner does not know the size.
_MAX_KNOWN_BYTES = 1 << 52


def sort_by_first_column(
    df: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Sort ascending by the first column, nulls last. The order of ties is unspecified.

    Range partitioning sends equal keys to one task, so the sort key is salted to spread a skewed
    value over many tasks. One session serves tables of all sizes, so the partition count is raised
    when a table is too large for ``spark.sql.shuffle.partitions``.
    """
    sort_cols = [to_comparable(df.schema[0]).asc_nulls_last(), "_tie"]
    salted_df = df.withColumn("_tie", row_salt(df.schema))
    size_bytes = estimate_size_bytes(df)
    num_partitions = (
        min(size_bytes // bytes_per_task, _MAX_TASKS)
        if size_bytes <= _MAX_KNOWN_BYTES
        else 0
    )
    if num_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return (
            salted_df.repartitionByRange(num_partitions, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .drop("_tie")
        )
    return salted_df.orderBy(*sort_cols).drop("_tie")
