"""Direct file operations on the Hadoop file system that Spark resolves for a path."""

import copy
import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

# Maximum number of commit attempts when concurrent writes conflict.
MAX_ATTEMPTS = 10
# File system schemes with atomic directory rename, and the config key for adding more.
ATOMIC_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs", "swebhdfs", "abfs", "abfss")
EXTRA_SCHEMES_CONF = "spark.listenhouse.atomicRenameSchemes"


class ConcurrentWriteError(RuntimeError):
    """Raised when every commit attempt conflicts with a concurrent write."""


class UnsafeFileSystemError(ValueError):
    """Raised when rename may not be atomic, so two writers could commit the same version."""


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._system.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child._path, child.path = self._path.suffix(f"/{name}"), f"{self.path}/{name}"
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match in name order, without fetching the others from the JVM."""
        entries = self._system.globStatus(self._path.suffix(f"/{pattern}"))
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete a scratch directory created by this run."""
        self._system.delete(self._path, True)

    def rename(self, target: "Folder") -> None:
        self._system.mkdirs(target._path.getParent())
        self._system.rename(self._path, target._path)


class Manifest:
    """A small, versioned JSON document that tracks the active Parquet directories.

    Plain Parquet has no transactions, so jobs write to new directories and then commit the next
    manifest version with a single rename. Readers see each change atomically, and a failed job
    cannot leave a stale lock. The file system must support atomic directory rename, as HDFS and
    object stores with a hierarchical namespace do.
    """

    def __init__(self, root: Folder):
        self._root = root

    def require_atomic_rename(self) -> None:
        """Raise `UnsafeFileSystemError` unless the scheme is known to support atomic rename."""
        scheme = self._root.path.partition(":")[0]
        if scheme not in (
            *ATOMIC_SCHEMES,
            *self._root.spark.conf.get(EXTRA_SCHEMES_CONF, "").split(","),
        ):
            raise UnsafeFileSystemError(
                f"{self._root.path} may not rename folders atomically; if it does, "
                f"add {scheme} to {EXTRA_SCHEMES_CONF}"
            )

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version number and content, or `(0, {})` if there is none."""
        name = (self._root / "_versions").last_name("[0-9]*")
        if name is None:
            return 0, {}
        return int(name), self._read(int(name))["content"]

    def attempts(self) -> Iterator[tuple[int, dict[str, Any]]]:
        """Yield the latest version for each attempt of a retry loop that exits once it commits."""
        for _ in range(MAX_ATTEMPTS):
            yield self.latest()
        raise ConcurrentWriteError(
            f"{self._root.path} changed during each of {MAX_ATTEMPTS} attempts"
        )

    def publish(self, version_number: int, content: dict[str, Any]) -> bool:
        """Commit `content` as `version_number`. Return False if another writer committed it first."""
        self.require_atomic_rename()
        writer_id = uuid.uuid4().hex
        draft_dir = self._root / f"_draft-{writer_id}"
        (draft_dir / "manifest.json").write_text(
            json.dumps({"writer": writer_id, "content": content})
        )
        # Renaming a directory never replaces an existing one. File systems report the conflict
        # differently, so read the manifest back to verify the commit.
        draft_dir.rename(self._root / f"_versions/{version_number:012d}")
        return self._read(version_number)["writer"] == writer_id

    def _read(self, version_number: int) -> dict[str, Any]:
        return json.loads(
            (self._root / f"_versions/{version_number:012d}/manifest.json").read_text()
        )
