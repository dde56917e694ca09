"""Multi-member gzip files, whose members tasks compress independently and read back by byte range."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyarrow.fs import FileSystem

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4


class GzipMemberWriter:
    """Append gzip members to files in a folder, rolling over to a new file after ``max_bytes``.

    File names are unique, so a retried task never touches the files of an earlier attempt. Only
    the locations returned by a successful task are ever read.
    """

    def __init__(self, folder: str, suffix: str, max_bytes: int = 1 << 30):
        self._files, self._folder = _open(folder)
        self._suffix, self._max_bytes = suffix, max_bytes
        self._name = self._stream = None

    def __enter__(self) -> GzipMemberWriter:
        return self

    def __exit__(self, *_: object) -> None:
        self._close()

    def preamble(self, file_name: str) -> bytes:
        """Return the content of the header member that starts the file, or empty bytes for none."""
        return b""

    def append(self, content: bytes) -> dict:
        """Write one member and return its ``file``, ``offset`` and ``length``."""
        if self._stream is None or self._stream.tell() >= self._max_bytes:
            self._start_file()
        offset = self._stream.tell()
        length = self._stream.write(
            zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        )
        return {"file": self._name, "offset": offset, "length": length}

    def _start_file(self) -> None:
        self._close()
        self._name = uuid.uuid4().hex + self._suffix
        self._files.create_dir(self._folder)
        path = f"{self._folder}/{self._name}"
        self._stream = self._files.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        )
        if preamble := self.preamble(self._name):
            self._stream.write(zlib.compress(preamble, _COMPRESSION_LEVEL, _GZIP_WBITS))

    def _close(self) -> None:
        if self._stream is not None:
            self._stream.close()


def read_members(
    folder: str, locations: Iterable[dict]
) -> Iterator[tuple[dict, bytes]]:
    """Yield each location with its decompressed member. Consecutive reads of a file open it once."""
    fs, path = _open(folder)
    for file_name, file_locations in groupby(locations, itemgetter("file")):
        with fs.open_input_file(f"{path}/{file_name}") as file:
            for location in file_locations:
                yield location, zlib.decompress(
                    file.read_at(location["length"], location["offset"]), _GZIP_WBITS
                )


def _open(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
