"""Hadoop FileSystem wrapper for file operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class Location:
    """A file or folder on HDFS, an object store or a local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the names in this folder that match a glob pattern, in sorted order."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus((self / pattern)._path) or []
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        if not self.exists():
            raise FileNotFoundError(f"there is no file {self.path}")
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)
