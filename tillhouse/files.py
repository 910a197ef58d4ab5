"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from contextlib import closing
from itertools import filterfalse

from pyspark.sql import SparkSession


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore files with this name."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified_path = self._path_class(str(path))
        self._system = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each regular file in this directory, keyed by name."""
        entries = self._system.listStatus(self._path)
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(
            filterfalse(is_hidden, (entry.getPath().getName() for entry in entries))
        )

    def depth(self) -> int:
        """Return the number of components in this path."""
        return self._path.depth()

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def rename_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"Cannot create {target}: it exists or is not writable."
            )

    def join_from(self, parts: list["Location"]) -> None:
        """Create this file by concatenating ``parts``, which may be deleted in the process.

        File systems with native concat support, such as HDFS, copy no data. On others, the bytes
        are streamed through a fixed-size buffer.
        """
        first, *rest = parts
        if rest and self._system.hasPathCapability(
            self._path, "fs.capability.paths.concat"
        ):
            paths = self._spark.sparkContext._gateway.new_array(
                self._path_class, len(rest)
            )
            for index, part in enumerate(rest):
                paths[index] = part._path
            self._system.concat(first._path, paths)
            first.rename_to(self)
            return
        with closing(self._system.create(self._path, False)) as output_stream:
            for part in parts:
                with closing(self._system.open(part._path)) as input_stream:
                    input_stream.transferTo(output_stream)

    def make_temporary_folder(self) -> "TemporaryFolder":
        """Create this directory, which must not exist, and mark it for deletion on exit."""
        if self.exists() or not self._system.mkdirs(self._path):
            raise FileExistsError(
                f"Cannot create {self}: it exists or is not writable."
            )
        self._system.deleteOnExit(self._path)
        return TemporaryFolder(self._spark, str(self))


class TemporaryFolder(Location):
    """A temporary directory created by this application, and the only kind it ever deletes."""

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
