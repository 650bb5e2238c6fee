"""Files on shared storage as tasks see them: written whole, read through or by byte range."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

MAX_OPEN_FILES = 32
READ_AHEAD_BYTES = 8 << 20
CHUNK_BYTES = 32 << 10
BYTE_RANGE = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}


class Folder:
    """A folder at a qualified address such as `hdfs://...`, `s3a://...` or `file:/...`."""

    def __init__(self, address: str) -> None:
        uri = quote(address.replace("s3a://", "s3://", 1), safe=":/@")
        self._storage, self._path = fs.FileSystem.from_uri(uri)
        self._open: dict[str, pa.NativeFile] = {}

    def __enter__(self) -> "Folder":
        return self

    def __exit__(self, *_: object) -> None:
        while self._open:
            self._open.popitem()[1].close()

    @contextmanager
    def create(self, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
        """A new file and its name, which no other attempt of a task can have.

        The name ends in `.open` until the file is complete.
        """
        name = f"{uuid.uuid4().hex}{suffix}"
        path = f"{self._path}/{name}"
        self._storage.create_dir(self._path)
        with self._storage.open_output_stream(
            f"{path}.open", compression=None
        ) as output:
            yield name, output
        self._storage.move(f"{path}.open", path)

    def chunks(self, name: str) -> Iterator[bytes]:
        """A file from start to end, a little at a time."""
        path = f"{self._path}/{name}"
        with self._storage.open_input_stream(path, None, READ_AHEAD_BYTES) as stream:
            yield from iter(lambda: stream.read(CHUNK_BYTES), b"")

    def read(self, name: str, offset: int, length: int) -> bytes:
        """A range of a file. The files read last stay open."""
        file = self._open.pop(name, None) or self._storage.open_input_file(
            f"{self._path}/{name}"
        )
        self._open[name] = file
        if len(self._open) > MAX_OPEN_FILES:
            self._open.pop(next(iter(self._open))).close()
        return file.read_at(length, offset)
