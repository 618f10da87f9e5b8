"""File system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    @property
    def uri(self) -> str:
        """The fully qualified URI of the path."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._files.globStatus(self._child(pattern)) or ())

    def find(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._child(pattern)) or ()
        ]

    def signature(self) -> str:
        """Return a fingerprint for detecting added, removed or replaced files."""
        summary = self._files.getContentSummary(self._root)
        mtime = self._files.getFileStatus(self._root).getModificationTime()
        return f"{self.uri} files={summary.getFileCount()} bytes={summary.getLength()} modified={mtime}"

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raises `FileExistsError` if it already exists."""
        temp_path = self._draft(content)
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def set_pointer(self, name: str, text: str) -> None:
        """Atomically create or overwrite a small metadata file owned by this library."""
        hadoop_fs = self._gateway.jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._draft(text.encode()), self._child(name), options)

    def _draft(self, content: bytes):
        temp_path = self._child(f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_path


class TemporaryFolder(Folder):
    """A uniquely named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(
            spark, f"{Folder(spark, parent).uri}/{prefix}-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)
        self._handed_out: set[str] = set()

    def new_path(self, prefix: str) -> str:
        path = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        self._handed_out.add(path)
        return path

    def take_back(self, path: str) -> None:
        """Recursively delete a path returned by `new_path`. Raises `KeyError` for any other path."""
        self._handed_out.remove(path)
        self._files.delete(self._hadoop_path(path), True)
