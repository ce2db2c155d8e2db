"""File system operations for local paths and distributed storage.

These call Hadoop through the session's JVM, so they require a classic session, not Spark Connect.
"""

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system of `root`. Reads, creates and renames; never deletes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def first_entry(self, folder: str) -> str | None:
        """Return the path of the first entry in `folder` visible to Spark's readers, or None."""
        statuses = self._system.globStatus(self._path(f"{folder}/[^_.]*"))
        return statuses[0].getPath().toString() if statuses else None

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def matches(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to `folder`."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._path(f"{folder}/{pattern}")) or []
        paths = (status.getPath().toString() for status in statuses)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def touch(self, path: str) -> None:
        """Create an empty file and its parent directories if the file does not exist."""
        self._system.createNewFile(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def sizes(self, folder: str) -> dict[str, int]:
        """Return the size of each file under `folder` visible to Spark, keyed by relative path."""
        sizes = {}
        for status in self._system.globStatus(self._path(f"{folder}/[^_.]*")) or []:
            name = status.getPath().getName()
            if status.isFile():
                sizes[name] = status.getLen()
            else:
                sizes |= {
                    f"{name}/{path}": size
                    for path, size in self.sizes(f"{folder}/{name}").items()
                }
        return sizes

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, creating parent directories. The file must not exist yet."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def rename(self, folder: str, target: str) -> None:
        """Rename a directory. If `target` exists, `folder` is moved into it or left in place."""
        self._system.rename(self._path(folder), self._path(target))
