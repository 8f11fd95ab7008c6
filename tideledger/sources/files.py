"""File operations missing from the DataFrame API, for any Hadoop file system Spark is configured to use."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

# Parquet codec for warehouse writes. It compresses IDs and names much better than Snappy.
COMPRESSION = "zstd"

# Spark output directories owned by this process. Directories it didn't create are never deleted.
_claimed: set[str] = set()


class Folder:
    """A directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __getitem__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def modified_at(self, name: str) -> datetime:
        return datetime.fromtimestamp(
            self._files.getFileStatus(self._child(name)).getModificationTime() / 1_000,
            UTC,
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists.

        Concurrent write conflicts are only detected on file systems where rename never
        overwrites, such as HDFS. On an object store, the scheduler must serialize writers.
        """
        temp_path = self._child(f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"another writer has published {self.path}/{name}")

    def claim(self) -> "Folder":
        """Register the directory as owned by this process. It must not exist yet."""
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        _claimed.add(self.path)
        return self

    def move_to(self, target: "Folder") -> None:
        """Rename the directory to an unused path, transferring ownership only if the source was claimed."""
        if self._files.exists(target._location) or not self._files.rename(
            self._location, target._location
        ):
            raise FileExistsError(f"can't rename {self.path} to {target.path}")
        if self.path in _claimed:
            _claimed.remove(self.path)
            _claimed.add(target.path)

    def discard_if_own(self) -> bool:
        """Delete Spark output files if this is a claimed directory or a partition of one.

        Return whether this process owns the directory. If it contains other files, those files
        and the directory are left in place.
        """
        parent = self.path.rpartition("/")[0]
        if self.path not in _claimed and parent not in _claimed:
            return False
        for name in self.names():
            if name == "_SUCCESS" or name.startswith("part-"):
                self._files.delete(self._child(name), False)
        if not self.names():
            self._files.delete(self._location, True)
        return True

    def create_until_exit(self) -> None:
        """Create the directory, which must not exist, and schedule its deletion on application exit."""
        self._create_new()
        self._files.deleteOnExit(self._location)

    @contextmanager
    def created_for_block(self) -> Iterator[None]:
        """Create the directory, which must not exist, and delete it when the context exits."""
        self._create_new()
        try:
            yield
        finally:
            self._files.delete(self._location, True)

    def _create_new(self) -> None:
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)
