"""Path operations for any Hadoop-compatible file system: local disk, HDFS or object stores."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Location:
    """A file or directory path, with the operations that DataFrame readers and writers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when any data file under this path is added, removed or replaced.

        Spark lists the files recursively, in parallel if there are many, without opening them.
        """
        if not self.exists():
            return "absent"
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        digest = F.bit_xor(
            F.xxhash64("_metadata.file_name", "length", "modificationTime")
        )
        return "{} files, digest {}".format(*files_df.agg(F.count("*"), digest).first())

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file, creating parent directories as needed."""
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location, modified_ms: int) -> None:
        """Set the file's modification time, then move it atomically into an existing directory."""
        self._file_system.setTimes(self._hadoop_path, modified_ms, -1)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def create(self) -> None:
        """Create this directory if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def create_until_exit(self) -> None:
        """Create a temporary directory that is deleted when the application exits."""
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Recursively delete a directory created by this application."""
        self._file_system.delete(self._hadoop_path, True)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
