"""Small control files, such as manifests and markers, on any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory of control files that are written atomically and never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including its scheme."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def holds(self, name: str) -> bool:
        """Return whether the file or subdirectory `name` exists."""
        return self._files.exists(self._at(name))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each entry matching the glob `pattern`, keyed and sorted by name."""
        entries = self._files.globStatus(self._at(pattern)) or []
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def last_number(self, subdir: str) -> int:
        """Return the highest `numbered_file_name` sequence number in `subdir`, or 0 if there is none.

        Numbers must be contiguous from 1. Uses exponential search instead of a listing, so the cost is logarithmic.
        """
        upper_bound = 1
        while self.holds(numbered_file_name(subdir, upper_bound)):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates,
            True,
            key=lambda number: not self.holds(numbered_file_name(subdir, number)),
        )

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        return json.loads(self.read_file(name))

    def read_file(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def add_json(self, name: str, content: Any) -> None:
        """Create a JSON file. Dates and timestamps in `content` are serialised as strings."""
        self.add_file(name, json.dumps(content, indent=1, default=str).encode())

    def add_file(self, name: str, content: bytes) -> None:
        """Write a hidden temporary file and rename it to `name`. Raises `FileExistsError` if `name` already exists."""
        final_path = self._at(name)
        temp_path = self._path_class(
            final_path.getParent(), f".pending-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")


def numbered_file_name(subdir: str, number: int) -> str:
    """Return the relative path of the JSON file in `subdir` with the given sequence number."""
    return f"{subdir}/{number:010d}.json"


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by `DataFrame.inputFiles`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(uri)
    )
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )
