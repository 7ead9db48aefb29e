"""Hadoop file system operations that Spark's readers and writers don't provide."""

from collections.abc import Callable

from pyspark.sql import SparkSession

# Much of the data is hex-encoded hashes, which zstd halves in size and Spark's default codec can't.
# Parquet v2 pages use delta encoding for ids and timestamps, and prefix encoding for strings.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        self._files.mkdirs(self._path)

    def create_until_exit(self) -> Callable[[], None]:
        """Create a new folder that is deleted on exit; return a callback to delete it earlier."""
        if self._files.exists(self._path):
            raise FileExistsError(self._path.toString())
        self.create()
        self._files.deleteOnExit(self._path)

        def remove() -> None:
            if self._files.delete(self._path, True):
                self._files.cancelDeleteOnExit(self._path)

        return remove

    def size(self) -> int:
        """Return the folder's recursive size in bytes, or 0 if it doesn't exist."""
        if not self._files.exists(self._path):
            return 0
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the names of direct children from one listing; empty if the folder is missing."""
        if not self._files.exists(self._path):
            return []
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the paths as a single string to avoid one Py4J call per path.
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        prefix = f"{self._files.makeQualified(self._path).toString()}/"
        return sorted(name.removesuffix(",") for name in joined_paths.split(prefix)[1:])

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or folder exists at `relative_path`."""
        return self._files.exists(self._path.suffix(f"/{relative_path}"))

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
