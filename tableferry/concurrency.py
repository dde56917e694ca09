"""Submit independent Spark jobs side by side, so that small tables do not leave a cluster idle."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tableferry.errors import TableFailed
from tableferry.model import TableName

Item = TypeVar("Item")
Result = TypeVar("Result")

_log = logging.getLogger(__name__)


def run_in_parallel(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    max_parallel: int = 8,
) -> list[Result]:
    """The results of ``work`` for each item, in order, with a bounded number in progress.

    After a failure no further item is started; those in progress finish before it is raised.
    """
    if max_parallel < 1:
        raise ValueError("max_parallel must be at least 1")
    items = list(items)
    if max_parallel == 1 or len(items) < 2:
        return [work(item) for item in items]
    failed = threading.Event()

    def attempt(item: Item) -> Result | None:
        if failed.is_set():
            return None
        try:
            return work(item)
        except BaseException:
            failed.set()
            raise

    pool = ThreadPoolExecutor(max_parallel)
    try:
        # Wrapped once per item: each needs its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(attempt), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def for_each_table(
    spark: SparkSession,
    work: Callable[[TableName], Result],
    tables: Iterable[TableName],
    max_parallel: int = 1,
) -> dict[TableName, Result]:
    """Run ``work`` per table, stopping at the first failure with a :class:`TableFailed`."""
    tables = list(tables)
    finished: dict[TableName, Result] = {}

    def attempt(table: TableName) -> None:
        started = time.monotonic()
        try:
            finished[table] = work(table)
        except Exception as error:
            raise TableFailed(table, error, {}) from error
        seconds = time.monotonic() - started
        _log.info("%s %s: %s in %.1f s", work.__name__, table, finished[table], seconds)

    try:
        run_in_parallel(spark, attempt, tables, max_parallel)
    except TableFailed as failure:
        failure.finished.update(finished)
        raise
    return {table: finished[table] for table in tables}
