"""Tests for WARC archives and their capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableferry.errors import FerryError
from tableferry.frames import create_local_df
from tableferry.llm.capture_index import url_key
from tableferry.llm.warc import WarcArchive
from tests.llm.support import NO_BROADCAST_SETTINGS, add_conflicting_columns
from tests.support import (
    to_multiset,
    inject_transient_task_failure,
    session_settings,
    values,
)

PAGE_SCHEMA = "page_id long, url string, html string"
HOT_URL = "http://hot.example.net/"
LONG_URL = "http://example.org/" + "p" * 300
PAGE_ROWS = [
    *[
        (n, f"https://s{n % 7}.example.com/{n}", f"<p>é {n % 90}</p>")
        for n in range(120)
    ],
    *[(n, HOT_URL, "<p>the same</p>") for n in range(120, 200)],
    *[(200 + n, f"{LONG_URL}{n}", f"{n}") for n in range(25)],
    (300, None, None),
    (301, "", ""),
    (302, "http://a.test/x y\r\nWARC-Type: forged ", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (303, "http://notexample.com/", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (304, "http://example.com:8080/", random.Random(15).randbytes(1_000_000).hex()),
    (305, "http://twice.test/", "twice"),
    (305, "http://twice.test/", "twice"),
    (None, "http://nobody.test/", "twice"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write ``PAGE_ROWS`` to an archive, with each task failing once, and return its path."""
    path = tmp_path_factory.mktemp("warc") / "an archive"
    pages = add_conflicting_columns(
        inject_transient_task_failure(
            create_local_df(spark, PAGE_ROWS, PAGE_SCHEMA).coalesce(3)
        )
    )
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        WarcArchive(spark, str(path)).write(
            pages, block_lines=10, max_file_bytes=20_000
        )
    return path


@pytest.fixture
def archive(spark, folder):
    return WarcArchive(spark, str(folder))


def test_pages_round_trip_with_null_html_as_empty_string(archive, frame):
    expected = [(page_id, url, html or "") for page_id, url, html in PAGE_ROWS]
    assert to_multiset(
        archive.pages(archive.index.find(frame(PAGE_SCHEMA, PAGE_ROWS)))
    ) == to_multiset(expected)


def test_duplicate_payloads_become_revisit_records(archive, frame):
    expected = []
    for page_id, _, html in PAGE_ROWS:
        payload = (html or "").encode()
        first_id = min(
            n
            for n, _, other_html in PAGE_ROWS
            if n is not None and (other_html or "") == (html or "")
        )
        type_and_reference = (
            ("response", None) if page_id in (first_id, None) else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_reference))
    records = archive.records(archive.index.find(frame(PAGE_SCHEMA, PAGE_ROWS)))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert to_multiset(records.select(*columns)) == to_multiset(expected)


def test_lookup_by_url_and_domain(archive, frame):
    def find_page_ids(*urls: str) -> list[int]:
        return values(archive.index.find(frame("url string", urls)), "page_id")

    assert find_page_ids(
        "HTTP://www.S3.example.com:80/10#top", f"{LONG_URL}7", "http://absent/"
    ) == [10, 207]
    assert find_page_ids(HOT_URL, HOT_URL) == list(range(120, 200))
    assert values(archive.index.find_domain("Example.com"), "page_id") == [
        *range(120),
        304,
    ]


def test_output_files_are_valid_warc(folder):
    record_ids, referenced_ids = set(), set()
    for file in (folder / "records").glob("*.warc.gz"):
        data = gzip.decompress(file.read_bytes())
        assert data.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while data:
            header_block, data = data.split(b"\r\n\r\n", 1)
            version, *lines = header_block.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            size = int(headers["Content-Length"])
            assert version == "WARC/1.1" and data[size : size + 4] == b"\r\n\r\n"
            assert headers["WARC-Type"] in ("warcinfo", "response", "revisit")
            record_ids.add(headers["WARC-Record-ID"])
            referenced_ids.add(headers.get("WARC-Refers-To"))
            data = data[size + 4 :]
    assert referenced_ids - record_ids == {None} and len(referenced_ids) > 1


def test_lookup_reads_only_matching_block_and_detects_corruption(
    spark, frame, tmp_path
):
    archive = WarcArchive(spark, str(tmp_path))
    rows = [(n, f"http://h{n:02}.test/", "tiny") for n in range(40)]
    archive.write(frame(PAGE_SCHEMA, rows), min_revisit_bytes=5, block_lines=4)
    # Deliberately corrupt every index block except the one containing host h17.
    for block in pq.read_table(tmp_path / "index/directory").to_pylist():
        if not block["first"] <= "test,h17)/" <= block["last"]:
            with open(tmp_path / "index/blocks" / block["file"], "r+b") as file:
                file.seek(block["offset"])
                file.write(bytes(block["length"]))
    [record] = archive.records(
        archive.index.find(frame(PAGE_SCHEMA, rows[17:18]))
    ).collect()
    assert (record.page_id, record.record_type, record.payload) == (
        17,
        "response",
        b"tiny",
    )
    with pytest.raises(Exception, match="decompressing"):
        archive.index.find(frame(PAGE_SCHEMA, rows[:1])).collect()


def test_url_key_canonicalizes_urls(frame):
    expected_keys = {
        "https://user@WWW.Blog.Example.com:443/A?b=2&a=1#c": "com,example,blog)/a?a=1&b=2",
        "example.com:81": "com,example:81)/",
        "http://[::1]/a b": "[::1])/a%20b",
        "": ")/",
    }
    urls = frame("url string", list(expected_keys))
    assert to_multiset(urls.select("url", url_key(F.col("url")))) == to_multiset(
        expected_keys.items()
    )


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, frame, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(frame(PAGE_SCHEMA))
    assert archive.records(archive.index.find(frame("url string", [HOT_URL]))).isEmpty()
    with pytest.raises(FerryError, match="not empty"):
        archive.write(frame(PAGE_SCHEMA))
