"""Basic file operations for jobs, on any Hadoop-compatible file system that Spark writes to."""

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system containing `root`. Paths are plain strings."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._hadoop.isDirectory(self._path(path))

    def uri(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def size(self, path: str) -> int:
        return self._hadoop.getFileStatus(self._path(path)).getLen()

    def names(self, path: str) -> list[str]:
        """Return the sorted, non-hidden names in a directory, or [] if it doesn't exist."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def rename(self, source: str, target: str) -> None:
        """Move `source` to `target`, which must not exist."""
        destination = self._path(target)
        if self._hadoop.exists(destination):
            raise FileExistsError(target)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class OwnFolder(FileSystem):
    """A uniquely named temporary directory under `parent`. The library deletes nothing else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def discard(self) -> None:
        self._hadoop.delete(self._path(self.path), True)

    def discard_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        self._hadoop.deleteOnExit(self._path(self.path))


def reads_few_small_files(df: DataFrame, max_files: int, max_bytes: int) -> bool:
    """Return whether `df` reads between 1 and `max_files` files, each at most `max_bytes`."""
    # Keep the list in the JVM: `DataFrame.inputFiles` would fetch a large table's paths one by one.
    files = df._jdf.inputFiles()
    sizes = (
        FileSystem(df.sparkSession, file).size(file) for file in map(unquote, files)
    )
    return 0 < len(files) <= max_files and max(sizes) <= max_bytes


def list_input_file_names(df: DataFrame) -> DataFrame:
    """Return the `file_name` of each input file of `df`, including empty files that Spark skips."""
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    return paths_df.selectExpr("substring_index(value, '/', -1) AS file_name")
