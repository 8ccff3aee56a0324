"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a Hadoop path or URI. It doesn't have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of a child entry."""
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether this path exists and is a directory."""
        return self._system.isDirectory(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether a child entry exists."""
        return self._system.exists(self._resolve(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in this folder or ``subfolder``, or an empty list if it doesn't exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._resolve(subfolder))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._resolve("")).toString()

    def signature(self) -> str:
        """Return a fingerprint of this path's size and modification time, for detecting rewritten files."""
        status = self._system.getFileStatus(self._resolve(""))
        return f"{status.getLen()}-{status.getModificationTime()}"

    def count_files(self) -> int:
        """Count files recursively."""
        return self._system.getContentSummary(self._resolve("")).getFileCount()

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        self._system.mkdirs(self._resolve(""))

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._draft(name, text)
        if self.has(name) or not self._system.rename(temp_path, self._resolve(name)):
            raise FileExistsError(self.child(name))

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create or overwrite a library-managed pointer file, so readers never see a partial write."""
        target = self._system.makeQualified(self._resolve(name))
        if target.toUri().getScheme() == "file":
            # Hadoop would add a checksum file, and two files can't be replaced atomically.
            temp_path = Path(f"{target.toUri().getPath()}.{uuid.uuid4().hex}.draft")
            temp_path.write_text(text, encoding="utf-8")
            temp_path.replace(target.toUri().getPath())
            return
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            target.toUri(), self._system.getConf()
        )
        file_context.rename(
            self._system.makeQualified(self._draft(name, text)), target, options
        )

    def _draft(self, name: str, text: str):
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        return temp_path

    def _resolve(self, name: str):
        return self._hadoop_path(self.child(name))


class TemporaryFolder(Folder):
    """A new, randomly named folder under ``parent``, deleted on application exit unless removed earlier.

    This is the only kind of folder that the library deletes.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/temporary-{uuid.uuid4().hex}")
        self._own_path = self._hadoop_path(self.path)
        self.create()
        self._system.deleteOnExit(self._own_path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._own_path, True)
        self._system.cancelDeleteOnExit(self._own_path)
