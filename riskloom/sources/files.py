"""File and directory utilities for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskloom.errors import RiskloomError, SourceNotFoundError
from riskloom.session import is_local_mode

SHARED_DIR_SETTING = "spark.checkpoint.dir"


class Location:
    """A path bound to its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def holds_data(self) -> bool:
        """Return whether this is a file or a directory that contains data.

        Entries starting with ``_`` or ``.`` are ignored, since an interrupted write can leave them behind.
        """
        return self.is_file() or self.last_child("[^_.]*") is not None

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def last_child(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching the glob pattern, or None.

        Only that name is transferred from the JVM.
        """
        sorted_statuses = self._fs.globStatus((self / pattern)._path)
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Write text to a new file; fail if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> None:
        """Move this file or directory; fail if the target already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise RiskloomError(
                f"Could not publish {target.path}; is another run writing there?"
            )


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if it is unset.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RiskloomError(
                f"Set {SHARED_DIR_SETTING} to a folder on shared storage."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the job's output location, defaulting to a unique directory on shared storage."""
    return Location(
        spark, output_dir or f"{ensure_shared_dir(spark)}/riskloom-{uuid.uuid4().hex}"
    )


def resolve_source(
    spark: SparkSession, source: str | None, fallbacks: Sequence[str]
) -> str:
    """Return ``source`` if specified, otherwise the first fallback path that exists.

    An explicit source that does not exist raises an error, to avoid silently reading other data.
    """
    candidates = [source] if source else list(fallbacks)
    for candidate in candidates:
        if Location(spark, candidate).exists():
            return candidate
    raise SourceNotFoundError(f"No source found at: {', '.join(candidates)}")
