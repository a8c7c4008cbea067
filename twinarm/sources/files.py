"""Directory listings and small-file I/O on the Hadoop file system that Spark resolves for each path."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    """File or directory metadata. `path` is fully qualified and `modified` is in epoch milliseconds."""

    path: str
    is_folder: bool
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip a file with this name, even when given its path explicitly."""
        return self.name.startswith(("_", ".")) or self.name.endswith("._COPYING_")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """A minimal wrapper around the Hadoop FileSystem API. No operation deletes files."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    @staticmethod
    def _entry(status: JavaObject) -> Entry:
        return Entry(
            status.getPath().toString(),
            status.isDirectory(),
            status.getLen(),
            status.getModificationTime(),
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the path as a percent-encoded URI."""
        return self._path(path).toUri().toString()

    def find(self, path: str) -> Entry | None:
        """Return the metadata for `path`, or None if it does not exist."""
        fs, hadoop_path = self._locate(path)
        return (
            self._entry(fs.getFileStatus(hadoop_path))
            if fs.exists(hadoop_path)
            else None
        )

    def children(self, directory: str) -> list[Entry]:
        """Return a directory's immediate children sorted by path, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(map(self._entry, statuses), key=lambda entry: entry.path)

    def first_line(self, path: str) -> str:
        """Read the first line of a UTF-8 file, stripping the line terminator and any byte order mark."""
        fs, hadoop_path = self._locate(path)
        line = self._hadoop.io.Text()
        with closing(self._hadoop.util.LineReader(fs.open(hadoop_path))) as reader:
            reader.readLine(line)
        return line.toString().removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(content)
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def publish(self, path: str, line: str) -> None:
        """Atomically create a single-line commit marker file."""
        self.create(path, f"{line}\n".encode())
