"""A two-level index that maps URLs to the file locations of their captures.

The first level has one line per capture, sorted by a URL key with the host reversed, and stored in
independently compressed blocks. The second is a sparse directory of each block's first and last
key. A lookup searches the directory and then reads only the blocks that may contain its key.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.gzip_members import GzipMemberWriter, read_members
from tableferry.storage import Folder

CAPTURE_SCHEMA = "page_id long, url string, file string, offset long, length long"
PLACEHOLDER_URL = "about:blank"

# To bound the directory's size, blocks grow with the index and only key prefixes are stored.
_MAX_BLOCKS = 100_000
_DIRECTORY_KEY_LENGTH = 128
_LINES_PER_SHARD = 1_000_000

_LOCATION_COLUMNS = ["file", "offset", "length"]
_DIRECTORY_SCHEMA = "first string, last string, file string, offset long, length long"
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(?::(\d*))?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style sort key, such as ``com,example,blog)/a?x=1&y=2``.

    Case, scheme, user info, a leading ``www``, default ports, the fragment and query parameter
    order are ignored. Keys contain no spaces or control characters. A null URL is treated as
    ``about:blank``.
    """
    lowered = F.lower(F.trim(F.coalesce(url, F.lit(PLACEHOLDER_URL))))
    cleaned = F.regexp_replace(F.regexp_replace(lowered, r"\p{Cntrl}", ""), " ", "%20")
    host, port, path, query = (
        F.regexp_extract(cleaned, _URL_PATTERN, group) for group in range(1, 5)
    )
    labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.when(port.isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), port)),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )


class CaptureIndex:
    """An index stored in a folder as CDXJ lines in ``blocks`` and a Parquet ``directory`` table."""

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._blocks = (folder / "blocks").uri
        self._directory = folder / "directory"

    def build(self, captures: DataFrame, lines_per_block: int) -> None:
        """Index materialized captures. A single URL may span any number of blocks and tasks."""
        n_captures = captures.count()
        blocks_uri = self._blocks
        lines_per_block = max(lines_per_block, n_captures // _MAX_BLOCKS + 1)
        cores = self._spark.sparkContext.defaultParallelism
        n_shards = max(
            n_captures // _LINES_PER_SHARD,
            min(n_captures // lines_per_block + 1, cores),
        )

        def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            with GzipMemberWriter(blocks_uri, ".cdxj.gz") as writer:
                for block in batched(rows, lines_per_block):
                    text = "".join(f"{row['key']} {row['fields']}\n" for row in block)
                    first, last = (
                        block[i]["key"][:_DIRECTORY_KEY_LENGTH] for i in (0, -1)
                    )
                    entry = {"first": first, "last": last} | writer.append(
                        text.encode()
                    )
                    yield pa.RecordBatch.from_pylist([entry])

        fields = F.to_json(F.struct("page_id", "url", *_LOCATION_COLUMNS))
        lines = captures.select(
            url_key(F.col("url")).alias("key"), fields.alias("fields")
        )
        shards = lines.repartitionByRange(min(n_shards, _MAX_BLOCKS), *lines.columns)
        entries = shards.sortWithinPartitions(*lines.columns).mapInArrow(
            write_blocks, _DIRECTORY_SCHEMA
        )
        entries.write.parquet(self._directory.uri)

    def find(self, urls: DataFrame) -> DataFrame:
        """Return each capture whose key matches that of any ``url`` in ``urls``, exactly once."""
        keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
        lines = self._lines(
            keys.select(F.col("key").alias("low"), F.col("key").alias("high"))
        )
        return lines.join(keys, "key", "left_semi").select("capture.*")

    def find_domain(self, domain: str) -> DataFrame:
        """Return the captures of a domain and its subdomains, which are adjacent in key order."""
        host = ",".join(reversed(domain.lower().removeprefix("www.").split(".")))
        bounds = F.lit(f"{host})").alias("low"), F.lit(f"{host};").alias("high")
        lines = self._lines(self._spark.range(1, numPartitions=1).select(*bounds))
        prefix = F.substring("key", 1, len(host) + 1)
        return lines.where(prefix.isin(f"{host})", f"{host},", f"{host}:")).select(
            "capture.*"
        )

    def _lines(self, ranges: DataFrame) -> DataFrame:
        """Read ``key`` and ``capture`` from all blocks overlapping a ``low`` to ``high`` range."""
        table = (
            self._spark.read.schema(_DIRECTORY_SCHEMA)
            .parquet(self._directory.pattern)
            .toArrow()
        )
        sorted_table = table.sort_by([("first", "ascending"), ("last", "ascending")])
        directory = self._spark.sparkContext.broadcast(sorted_table.to_pydict())
        blocks_uri = self._blocks

        def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_keys = directory.value["first"]
            last_keys = directory.value["last"]
            block_ranges = set()
            for batch in batches:
                for low, high in zip(
                    batch["low"].to_pylist(), batch["high"].to_pylist()
                ):
                    start = bisect_left(last_keys, low[:_DIRECTORY_KEY_LENGTH])
                    block_ranges.add(
                        range(
                            start,
                            bisect_right(first_keys, high[:_DIRECTORY_KEY_LENGTH]),
                        )
                    )
            yield pa.record_batch(
                {"block": pa.array(set().union(*block_ranges), pa.int32())}
            )

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block_ids = (
                block_id for batch in batches for block_id in batch["block"].to_pylist()
            )
            locations = (
                {name: directory.value[name][i] for name in _LOCATION_COLUMNS}
                for i in block_ids
            )
            for _, block in read_members(blocks_uri, locations):
                keys, fields = zip(
                    *(line.decode().split(" ", 1) for line in block.splitlines())
                )
                yield pa.record_batch({"key": keys, "fields": fields})

        # Block ids are tiny compared with their lines, so Spark must not size these tasks by bytes.
        n_tasks = max(1, min(len(table), self._spark.sparkContext.defaultParallelism))
        blocks = (
            ranges.mapInArrow(find_blocks, "block int")
            .repartition(n_tasks, "block")
            .distinct()
        )
        lines = blocks.sortWithinPartitions("block").mapInArrow(
            read_blocks, "key string, fields string"
        )
        return lines.select(
            "key", F.from_json("fields", CAPTURE_SCHEMA).alias("capture")
        )
