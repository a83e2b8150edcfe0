"""Streaming binary file I/O within tasks, for formats that have no Spark sink.

Each file is written under a temporary name and renamed once complete. The final name includes the content
digest, so task retries are idempotent and files are never overwritten. Readers find files through a
manifest, never by listing the directory.
"""

import hashlib
import uuid
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tallyhall.sources.folders import Folder


def resolve_files_uri(spark: SparkSession, target: str) -> str:
    """Return the Arrow-compatible URI of `<target>/files`."""
    return f"{Folder(spark, target).uri.rstrip('/')}/files".replace(
        "s3a://", "s3://", 1
    )


def open_file(address: str, name: str) -> pa.NativeFile:
    """Open a committed file for random-access reads."""
    filesystem, root = fs.FileSystem.from_uri(address)
    return filesystem.open_input_file(f"{root}/{name}")


class CommittedFile(NamedTuple):
    """Manifest entry for a committed file."""

    name: str
    n_bytes: int
    sha256: str


class PendingFile:
    """A file being written. Exiting its `with` block without calling `commit` discards it."""

    def __init__(self, address: str):
        self._files, self._root = fs.FileSystem.from_uri(address)
        self._files.create_dir(self._root)
        self._path = f"{self._root}/.pending-{uuid.uuid4().hex}"
        self._output = self._files.open_output_stream(
            self._path, compression=None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.n_bytes = 0

    def __enter__(self) -> "PendingFile":
        return self

    def __exit__(self, *exc_info) -> None:
        self._output.close()
        if self._files.get_file_info(self._path).is_file:
            self._files.delete_file(self._path)

    def write(self, content: bytes) -> None:
        """Append `content`."""
        self._output.write(content)
        self._digest.update(content)
        self.n_bytes += len(content)

    def commit(self, stem: str, suffix: str) -> CommittedFile:
        """Rename the file to its final name, unless a previous attempt already committed the same content there."""
        self._output.close()
        sha256 = self._digest.hexdigest()
        name = f"{stem}-{sha256[:20]}{suffix}"
        if not self._files.get_file_info(f"{self._root}/{name}").is_file:
            self._files.move(self._path, f"{self._root}/{name}")
        return CommittedFile(name, self.n_bytes, sha256)
