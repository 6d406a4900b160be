"""File system utilities for any storage that Spark can access, using the session's Hadoop configuration."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._storage = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def full_path(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._storage.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def is_file(self) -> bool:
        return self._storage.isFile(self._path)

    def holds(self, name: str) -> bool:
        return self._storage.exists(self._inside(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._storage.globStatus(self._inside(pattern)) or ()
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def create_temporary(self) -> None:
        """Create this directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(f"{self._path.toString()} already exists")
        self._storage.mkdirs(self._path)
        self._storage.deleteOnExit(self._path)

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._inside(name))
        try:
            return bytes(
                getattr(self._jvm, "org.apache.commons.io.IOUtils").toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._storage.create(self._inside(name))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def copy_file(self, name: str, target: "Folder", new_name: str) -> None:
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        source = self._inside(name)
        destination = target._inside(new_name)
        copy(
            self._storage,
            source,
            target._storage,
            destination,
            False,
            self._storage.getConf(),
        )

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._storage.setTimes(self._inside(name), epoch_millis, -1)

    def _inside(self, name: str):
        return self._to_path(self._path, name)
