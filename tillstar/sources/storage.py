"""File system helpers for shared storage, and scratch space that survives executor loss.

All operations use the Hadoop file system that Spark resolves for the path, so any URI that Spark
can read is supported.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Applied to a DataFrame reused by several outputs: ``ScratchFolder.hold`` or ``as_planned``.
Materializer = Callable[[DataFrame], DataFrame]


class StoragePath:
    """A file or folder on storage shared by the whole cluster."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this folder."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def count_files(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def _matches(self, pattern: str):
        return self._fs.globStatus((self / pattern)._path) or []

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes) -> None:
        """Create this file atomically; fail if it already exists."""
        temp_file = StoragePath(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        self.adopt(temp_file)

    def adopt(self, source: StoragePath) -> None:
        """Rename the fully written ``source`` to this path; fail if the path already exists."""
        if self.exists() or not self._fs.rename(source._path, self._path):
            raise FileExistsError(self.uri)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return context.getCheckpointDir()


class ScratchFolder(StoragePath):
    """A temporary folder under the session's shared checkpoint directory.

    It is deleted when the application ends, or on exit when used as a context manager.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark, f"{_get_scratch_root(spark).rstrip('/')}/tillstar-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def hold(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` to this folder as Parquet and return a DataFrame that reads it back."""
        uri = f"{self.uri}/{uuid.uuid4().hex}"
        frame.write.parquet(uri)
        return self._spark.read.schema(frame.schema).parquet(uri)

    def discard(self) -> None:
        """Delete the folder immediately, including every DataFrame materialized in it."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and store the result in shared scratch space.

    This truncates its lineage in a way that survives executor loss, freezes nondeterministic
    values, and lets Spark plan downstream joins using its actual size.
    """
    return ScratchFolder(frame.sparkSession).hold(frame)


def as_planned(frame: DataFrame) -> DataFrame:
    """Return ``frame`` without materializing it, so each consumer recomputes it."""
    return frame
