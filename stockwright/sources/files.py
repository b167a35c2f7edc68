"""Small-file I/O and directory listings on any Hadoop-compatible file system the cluster can access."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on the file system identified by its URI: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.uri).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the URI of an entry in this directory."""
        return f"{self.uri}/{name}"

    def full_uri(self, name: str) -> str:
        """Return an entry's fully qualified, percent-encoded URI, for readers other than Spark."""
        return self._fs.makeQualified(self._locate(name)).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        """Return whether the named entry is a regular file."""
        return self._fs.isFile(self._locate(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._locate(name)) if self.exists(name) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def last_number_in(self, name: str) -> int:
        """Return the highest numeric stem among a subdirectory's entry names, or 0 if there is none."""
        stems = (entry.partition(".")[0] for entry in self.names_in(name))
        return max((int(stem) for stem in stems if stem.isdecimal()), default=0)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._fs.create(self._locate(name))
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory in one operation; raise ``FileExistsError`` if the target exists."""
        target = self._locate(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._locate(name), target):
            raise FileExistsError(self.path(new_name))

    def _locate(self, name: str):
        return self._new_path(self.path(name))


class ScratchFolder(Folder):
    """A new, empty temporary directory, deleted by ``discard`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._made_here = self._new_path(self.uri)
        self._fs.mkdirs(self._made_here)
        self._fs.deleteOnExit(self._made_here)

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._made_here, True)
        self._fs.cancelDeleteOnExit(self._made_here)
