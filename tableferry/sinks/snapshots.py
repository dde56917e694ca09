"""Full table snapshots in Parquet, one per run or one per logical date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField

from tableferry.functions.columns import columns
from tableferry.functions.lineage import SOURCE_FILE
from tableferry.model import TableName
from tableferry.operators.evolution import evolve_target_schema
from tableferry.operators.joins import lookup_join
from tableferry.operators.ordering import sort_by_first_column
from tableferry.operators.reconcile import compute_fingerprint
from tableferry.scratch import materialize
from tableferry.sinks.published import ExternalTable
from tableferry.sinks.table import STORED_FILE_COLUMN, Table, partition_label_column
from tableferry.sources.formats import MAX_ROWS_PER_FILE, PARQUET
from tableferry.sources.stage import Stage, scan_stage, table_prefix
from tableferry.storage import Folder


def write_capped_parquet(
    df: DataFrame, path: str, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> int:
    """Write Parquet to a new folder, capping rows per file and row group; return the row count."""
    return PARQUET.write(df, path, max_rows_per_file)


def write_run_snapshot(
    df: DataFrame, stage: Stage, table: TableName, run_id: str
) -> int:
    """Stage a full snapshot, globally sorted by its first column, and return the row count."""
    return stage.publish(sort_by_first_column(df), table, run_id)


def write_run_if_changed(
    df: DataFrame,
    stage: Stage,
    table: TableName,
    run_id: str,
    metadata: Mapping | None = None,
) -> str:
    """Stage a full snapshot unless it matches the latest run; return the run ID holding the data.

    Each run is published with its fingerprint, so the comparison scans ``df`` once and reads no
    staged data. ``df`` must be deterministic across evaluations.
    """
    fingerprint = {
        "schema": df.schema.simpleString(),
        **compute_fingerprint(df)._asdict(),
    }
    for latest_run_id in stage.runs(table)[-1:]:
        if fingerprint.items() <= stage.run_record(table, latest_run_id).items():
            return latest_run_id
    stage.publish(
        sort_by_first_column(df), table, run_id, {**(metadata or {}), **fingerprint}
    )
    return run_id


def read_in_stored_order(stage: Stage, table: TableName, run_id: str) -> DataFrame:
    """Read a Parquet run, adding 1-based ``row_no`` and ``file_no`` columns in storage order.

    Rows are not sorted: ``row_no`` is the position in the file plus the row count of earlier files.
    """
    df = scan_stage(stage, table, run_id).withColumn(
        "_place", F.col("_metadata.row_index")
    )
    # Task and file numbers can exceed Spark's zero-padding width, so compare them as integers.
    sort_keys = [
        F.regexp_extract(
            SOURCE_FILE, r"/part-(\d+)-[^/]*c(\d+)\.[^/]*$", group
        ).try_cast("int")
        for group in (1, 2)
    ]
    file_window = Window.orderBy(*sort_keys, SOURCE_FILE)
    file_offsets_df = (
        df.groupBy(SOURCE_FILE)
        .count()
        .select(
            SOURCE_FILE,
            F.row_number().over(file_window).alias("file_no"),
            (F.sum("count").over(file_window) - F.col("count")).alias("_rows_before"),
        )
    )
    row_no = (F.col("_rows_before") + F.col("_place") + 1).alias("row_no")
    joined_df = lookup_join(df, materialize(file_offsets_df), [SOURCE_FILE])
    numbered_df = joined_df.select(row_no, "file_no", *columns(df.columns))
    return numbered_df.drop(SOURCE_FILE, "_place")


class DailySnapshots:
    """One table snapshot per logical date, stored in ``ds=<date>`` under the table's prefix.

    Use a dedicated root, or a load would mistake these files for staged runs. A date's folder also
    retains snapshots superseded by later jobs, so for external readers ``publish`` maintains a
    table in the session catalog whose partitions point at the current snapshots.
    """

    def __init__(
        self, spark: SparkSession, root: str, table: TableName, publish: bool = False
    ):
        self.table = Table(spark, Folder(spark, root) / table_prefix(table))
        self._entry = ExternalTable(spark, table) if publish else None

    def show_in_catalog(self, changed_date: date) -> None:
        if self._entry:
            folders = {
                ds: folder for ds, (folder,) in self.table.current().slices().items()
            }
            self._entry.show(self.table, StructField("ds", DateType()), folders)
            if folder := folders.get(changed_date.isoformat()):
                self._entry.move_partition(
                    "ds", changed_date.isoformat(), self.table.folder / folder
                )

    def dates(self) -> list[date]:
        """Return the dates that have data, in ascending order."""
        return sorted(
            date.fromisoformat(label) for label in self.table.current().slices()
        )

    def read(self, *dates: date) -> DataFrame:
        """Read the snapshots for the given dates (all by default), adding a ``ds`` column."""
        labels = [ds.isoformat() for ds in dates or self.dates()]
        df = self.table.read_slices(labels, with_file=True)
        return df.withColumn("ds", partition_label_column().cast("date")).drop(
            STORED_FILE_COLUMN
        )


def write_daily_snapshot(df: DataFrame, snapshots: DailySnapshots, ds: date) -> int:
    """Overwrite only the ``ds`` partition with ``df`` and return the row count.

    A rerun replaces the partition atomically, and an empty rerun clears it. The schema may evolve
    between dates by adding or widening columns.
    """
    with snapshots.table.change() as txn:
        row_count = txn.put_slice(
            evolve_target_schema(txn, df), ds.isoformat(), kind="ds"
        )
    snapshots.show_in_catalog(ds)
    snapshots.table.tidy()
    return row_count
