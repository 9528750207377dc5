"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Return a random name that will not collide with other writes."""
    return uuid.uuid4().hex


class HadoopFolder:
    """A folder on a Hadoop file system. Names are ``/``-separated paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._new_path(self.path).getFileSystem(self._settings)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._system.makeQualified(self._new_path(self / name))

    def create(self, name: str) -> None:
        """Create a subfolder, including any missing parents."""
        self._system.mkdirs(self._locate(name))

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._system.exists(self._locate(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._locate(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def find_last(self, pattern: str) -> str | None:
        """Return the file name of the last match in sort order, fetching only it from the JVM."""
        statuses = self._system.globStatus(self._locate(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str, replace: bool = False) -> None:
        """Write a small file atomically by renaming a temporary file into place.

        Raises an error if the file already exists, unless ``replace`` is set.
        """
        target_path = self._locate(name)
        temp_path = self._new_path(
            target_path.getParent(), f".{generate_unique_name()}.draft"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_enum = getattr(self._hadoop, "Options$Rename")
        rename_options = self._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        file_context = self._hadoop.FileContext.getFileContext(
            target_path.toUri(), self._settings
        )
        file_context.rename(temp_path, target_path, rename_options)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, publishing its contents atomically."""
        target_path = self._locate(new_name)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._locate(name), target_path):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Replace a file name suffix, listing lazily to support any number of files."""
        statuses = self._system.listStatusIterator(self._new_path(self.path))
        while statuses.hasNext():
            path = statuses.next().getPath()
            if (name := path.getName()).endswith(old_suffix):
                if not self._system.rename(
                    path, self._locate(name.removesuffix(old_suffix) + new_suffix)
                ):
                    raise OSError(f"could not rename {self / name}")

    def discard(self, name: str) -> None:
        """Recursively delete a file or subfolder. Use only on paths the caller created this run."""
        self._system.delete(self._locate(name), True)

    def discard_on_exit(self, name: str) -> None:
        """Like ``discard``, but defer the deletion until the application exits."""
        self._system.deleteOnExit(self._locate(name))
