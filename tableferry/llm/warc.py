"""Store web pages as WARC 1.1 files, and read them back by URL through a capture index.

Each record is its own gzip member, so one range read returns one page. Payloads are deduplicated:
later pages with the same payload become revisit records that refer to the first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tableferry.errors import FerryError
from tableferry.frames import ensure_parallelism
from tableferry.llm.capture_index import CAPTURE_SCHEMA, PLACEHOLDER_URL, CaptureIndex
from tableferry.llm.corpus import CheckpointScope, store
from tableferry.llm.gzip_members import GzipMemberWriter, read_members
from tableferry.llm.texts import split_batches
from tableferry.operators.joins import lookup_join
from tableferry.scratch import Materializer
from tableferry.storage import Folder

_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, refers_to_url string, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
# Files are divided into byte ranges of this size; records in one range are read by the same task.
_STRETCH_BYTES = 1 << 16


class WarcArchive:
    """A WARC archive in a folder that every executor can access through PyArrow filesystems.

    The folder contains ``records/*.warc.gz`` and an ``index``. The index is written last and is
    the source of truth for the archive's contents, so orphan files from failed tasks are never read.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        self._records = (self._folder / "records").uri
        self.index = CaptureIndex(self._folder / "index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        block_lines: int = 1_000,
        max_file_bytes: int = 1 << 30,
    ) -> None:
        """Write one record per ``(page_id, url, html)`` row. The folder must be empty.

        The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among identical
        payloads of at least ``min_revisit_bytes``, the page with the smallest id is written as a
        response and the others as revisits. Duplicate rows each get a record of the same type. A
        row with a null id is always a response and is never the target of a revisit. A null URL is
        archived and looked up as ``about:blank``.
        """
        if self._folder.names():
            raise FerryError(f"{self._folder} is not empty")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        payloads = ensure_parallelism(pages).select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            F.coalesce(F.col("html").cast("string"), F.lit(""))
            .cast("binary")
            .alias("payload"),
        )
        open_writer = partial(_WarcWriter, self._records, date, max_file_bytes)
        schema = _ddl_to_arrow_schema(CAPTURE_SCHEMA)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with open_writer() as writer:
                for batch in split_batches(batches, _BATCH_BYTES, "payload"):
                    captures = [writer.add(**page) for page in batch.to_pylist()]
                    yield pa.RecordBatch.from_pylist(captures, schema)

        with CheckpointScope(pages.sparkSession) as checkpoints:
            records = _with_revisit_references(
                payloads, min_revisit_bytes, checkpoints.keep
            )
            self.index.build(
                checkpoints.keep(records.mapInArrow(write_partition, CAPTURE_SCHEMA)),
                block_lines,
            )

    def records(self, captures: DataFrame) -> DataFrame:
        """Read the records for captures looked up in :attr:`index`. A corrupt record fails the read.

        Returns ``page_id``, ``url``, ``record_type``, the size and base32 SHA-1 of the full
        payload, and either the ``payload`` or the page that a revisit ``refers_to``.
        """
        n_tasks = self._folder.spark.sparkContext.defaultParallelism
        partitioned = captures.repartition(
            n_tasks, "file", F.floor(F.col("offset") / _STRETCH_BYTES)
        )
        read_partition = partial(
            _read, folder=self._records, schema=_ddl_to_arrow_schema(_RECORD_SCHEMA)
        )
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            read_partition, _RECORD_SCHEMA
        )

    def pages(self, captures: DataFrame) -> DataFrame:
        """Return ``(page_id, url, html)`` for each capture, resolving revisits through the index."""
        records = store(self.records(captures))
        referenced_urls = records.where("record_type = 'revisit'").selectExpr(
            "refers_to_url AS url"
        )
        responses = self.records(self.index.find(referenced_urls)).where(
            "record_type = 'response'"
        )
        join_keys = ["refers_to", "payload_digest"]
        originals = responses.select("page_id", "payload_digest", "payload").toDF(
            *join_keys, "original"
        )
        html = F.coalesce("payload", "original").cast("string").alias("html")
        resolved = lookup_join(
            records, store(originals.dropDuplicates(join_keys)), join_keys
        )
        return resolved.select("page_id", "url", html)


def _with_revisit_references(
    df: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Add an ``original`` column with the id and URL of the first page for duplicate payloads."""
    # Compare payloads by SHA-256, because SHA-1 collisions can be crafted.
    hashed = df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    eligible = hashed.where((F.length("payload") >= min_bytes) & F.isnotnull("page_id"))
    first_occurrences = eligible.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        hashed, materialize(first_occurrences.where("copies > 1")), ["digest"]
    )
    original = F.when(F.col("page_id") > F.col("first.page_id"), F.col("first"))
    return joined.select(*df.columns, original.alias("original"))


class _WarcWriter(GzipMemberWriter):
    def __init__(self, folder: str, date: str, max_bytes: int):
        super().__init__(folder, ".warc.gz", max_bytes)
        self._date = date

    def preamble(self, filename: str) -> bytes:
        headers = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
        fields = b"software: tableferry\r\nformat: WARC File Format 1.1\r\n"
        return self._record("warcinfo", filename, headers, fields)

    def add(
        self,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        original: dict | None,
    ) -> dict:
        digest = _payload_digest(payload)
        headers = {
            "WARC-Target-URI": _sanitize_target_uri(url),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        record_type = "response"
        block = _format_headers("HTTP/1.1 200 OK", http_headers)
        if original:
            record_type, payload = "revisit", b""
            headers |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": self._id(
                    f"{original['page_id']} {original['url']} {digest}"
                ),
                "WARC-Refers-To-Target-URI": _sanitize_target_uri(original["url"]),
                "WARC-Refers-To-Date": self._date,
                "Refers-To-Page-ID": original["page_id"],
            }
        record = self._record(
            record_type, f"{page_id} {url} {digest}", headers, block + payload
        )
        return {"page_id": page_id, "url": url} | self.append(record)

    def _record(
        self, record_type: str, record_key: str, headers: dict, block: bytes
    ) -> bytes:
        common_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._id(record_key),
            "WARC-Date": self._date,
        }
        header_bytes = _format_headers(
            "WARC/1.1", common_headers | headers | {"Content-Length": len(block)}
        )
        return b"".join([header_bytes, block, b"\r\n\r\n"])

    def _id(self, record_key: str) -> str:
        """Return a deterministic record id that any task can derive from the record's contents."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self._date} {record_key}').urn}>"


def _read(
    batches: Iterable[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    captures = (capture for batch in batches for capture in batch.to_pylist())
    rows, buffered_bytes = [], 0
    for capture, record in read_members(folder, captures):
        rows.append(_parse_record(record) | {"url": capture["url"]})
        buffered_bytes += len(record)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_record(record: bytes) -> dict:
    headers, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(headers["Content-Length"])]
    )
    row = {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "record_type": headers["WARC-Type"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
    }
    if row["record_type"] == "revisit":
        page_id = int(headers["Refers-To-Page-ID"])
        url = headers["WARC-Refers-To-Target-URI"]
        return row | {"refers_to": page_id, "refers_to_url": url}
    if (len(payload), _payload_digest(payload)) != (
        row["payload_bytes"],
        row["payload_digest"],
    ):
        raise ValueError(
            f"record {headers['WARC-Record-ID']} does not match its digest"
        )
    return row | {"payload": payload}


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )


def _sanitize_target_uri(url: str | None) -> str:
    """Sanitize a URL the same way as its index key, to prevent header injection via line breaks."""
    if url is None:
        return PLACEHOLDER_URL
    return re.sub(r"[\x00-\x1f\x7f]", "", url.strip(" ")).replace(" ", "%20")


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
