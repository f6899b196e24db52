"""File operations through the Hadoop FileSystem API, which works on any storage that Spark can write to."""

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the file system that contains ``root``. It exposes no delete operation."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def count(self, path: str) -> int:
        """Return the number of files under a directory, or 1 for a file."""
        return self._system.getContentSummary(self._path(path)).getFileCount()

    def fingerprint(self, path: str) -> str:
        """Return a fingerprint that changes when the file or directory is replaced or grows."""
        status = self._system.getFileStatus(self._path(path))
        summary = self._system.getContentSummary(self._path(path))
        full_path = status.getPath().toString()
        return f"{full_path}:{status.getModificationTime()}:{summary.getFileCount()}:{summary.getLength()}"
