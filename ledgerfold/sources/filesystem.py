"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from pyspark.sql import DataFrame, SparkSession


def listed_files(scan: DataFrame) -> list[str]:
    """Fetch a scan's input file URIs in bulk, since ``DataFrame.inputFiles`` makes one JVM call per file."""
    joined = getattr(scan.sparkSession._jvm, "org.apache.hadoop.util.StringUtils").join(
        "\n", scan._jdf.inputFiles()
    )
    return joined.split("\n") if joined else []


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI that tasks can use to open this path."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def empty_matches(self) -> list[str]:
        """Return the paths of zero-byte files matching this glob pattern."""
        return [
            entry.getPath().toString()
            for entry in self._files.globStatus(self._path)
            if not entry.getLen()
        ]

    def read(self) -> bytes:
        """Read the entire file into memory. Intended for small files only."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, content: bytes = b"", overwrite: bool = False) -> None:
        stream = self._files.create(self._path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.uri()} to {target.uri()}")

    def remove(self) -> None:
        """Delete this path recursively. Use only for temporary directories created by this process."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this path on application exit. The same restriction as for ``remove`` applies."""
        self._files.deleteOnExit(self._path)
