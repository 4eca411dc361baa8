"""Helpers for accessing small files on Spark's configured file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Subfolders for in-progress output, and for replaced output until the retention policy expires it.
STAGED, REPLACED = "staged", "replaced"


def staging_name() -> str:
    """Return a unique staging path under ``STAGED``."""
    return f"{STAGED}/{uuid.uuid4().hex}"


class Folder:
    """A folder on a Hadoop-compatible file system. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, which resolves the same way on every machine."""
        return self._fs.makeQualified(self._at("")).toString()

    def make(self, name: str = "") -> None:
        """Create the folder, or the subfolder ``name``."""
        self._fs.mkdirs(self._at(name))

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or its entry ``name``, exists."""
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted non-hidden entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        # Fetch all paths from the JVM in a single Py4J call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._at(name))
        )
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        basenames = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
        return sorted(
            entry for entry in basenames if entry and not entry.startswith((".", "_"))
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or ``None`` if nothing matches."""
        matches = self._fs.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises ``FileExistsError`` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def swap_in(self, staged_name: str, name: str) -> None:
        """Move ``staged_name`` to ``name``, backing up any existing entry under ``REPLACED``."""
        if self.exists(name):
            backup_name = f"{REPLACED}/{uuid.uuid4().hex}/{name}"
            self.make(backup_name.rpartition("/")[0])
            self.move(name, backup_name)
        self.make(name.rpartition("/")[0])
        self.move(staged_name, name)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if the file already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent``, deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/tickstrata-{uuid.uuid4().hex}")
        self._made = self._at("")
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def discard(self) -> None:
        """Delete the temporary folder and its contents."""
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
