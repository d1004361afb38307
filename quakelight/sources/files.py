"""Path utilities for any file system accessible to the Spark session. All direct JVM calls live in this module."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from quakelight.errors import ConflictError

# Inputs up to this size can be broadcast, or processed by a single task faster than a skew detection job would run.
SMALL_BYTES = 4 * 2**20

# The size Spark reports for a source with no statistics.
UNKNOWN_SIZE_BYTES = 2**63 - 1


class StoragePath:
    """A Hadoop file or directory path, for lightweight metadata operations around Spark's reads and writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(
            str(path)
        )
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(hadoop_path)
        self.path = self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size of the file or directory in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[StoragePath]:
        """Create a temporary subdirectory that is deleted when the context exits."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)

    def folder_until_exit(self) -> StoragePath:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def publish_as(self, target: StoragePath) -> None:
        """Rename a completed file or directory to ``target``, so that readers never see a partial write."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise ConflictError(f"another writer has already published {target.path}")

    def fingerprint(self) -> str:
        """Return a short hash of the path, size and modification time of every file under this path, recursively."""
        status = self._fs.getFileStatus(self._path)
        if status.isDirectory():
            files_df = self.spark.read.format("binaryFile").load(
                self.path, recursiveFileLookup=True
            )
            file_stats = tuple(
                files_df.selectExpr(
                    "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
                ).first()
            )
        else:
            file_stats = (status.getLen(), status.getModificationTime())
        return hashlib.sha256(f"{self.path} {file_stats}".encode()).hexdigest()[:12]


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate total input size from plan statistics, without running a job. Unknown sizes count as very large."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )


def estimate_input_bytes_or_zero(df: DataFrame) -> int:
    """Like :func:`estimate_input_bytes`, but return 0 if the size is unknown."""
    size = estimate_input_bytes(df)
    return size if size < UNKNOWN_SIZE_BYTES else 0


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated input size is at most ``SMALL_BYTES``."""
    return estimate_input_bytes(df) <= SMALL_BYTES
