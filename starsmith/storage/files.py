"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._spark = spark

    def absolute(self) -> str:
        """Return the fully qualified URI, which resolves identically in every process."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a Hadoop glob, relative to this directory."""
        matches = self._files.globStatus(self._to_path(self._path, pattern)) or []
        prefix_length = len(self.absolute()) + 1 if matches else 0
        return sorted(entry.getPath().toString()[prefix_length:] for entry in matches)

    def file_paths(self) -> list[str]:
        """Recursively list file paths relative to this directory, skipping hidden entries."""
        paths = []
        for entry in self._files.listStatus(self._path):
            name = entry.getPath().getName()
            if name.startswith((".", "_")):
                continue
            child = Folder(self._spark, entry.getPath().toString())
            paths += (
                [f"{name}/{path}" for path in child.file_paths()]
                if entry.isDirectory()
                else [name]
            )
        return sorted(paths)

    def move_to(self, path: str) -> None:
        """Atomically rename this directory or file to `path`, which must not already exist."""
        target = self._to_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise FileExistsError(f"{path} was written by another job")

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._to_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, name: str, text: str) -> None:
        """Atomically create or overwrite a small file, so readers never see a partial write."""
        # Bypass local checksums, whose sidecar file cannot be replaced atomically with the data.
        is_local = self._files.getUri().getScheme() == "file"
        fs = self._files.getRawFileSystem() if is_local else self._files
        temp_path = fs.makeQualified(self._to_path(self._path, f".draft-{uuid4().hex}"))
        target = fs.makeQualified(self._to_path(self._path, name))
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not (is_local and fs.rename(temp_path, target)):
            self._rename_over(temp_path, target)

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the Spark application exits."""
        path = self._new_subfolder(prefix)
        self._files.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def short_lived_subfolder(self) -> Iterator[str]:
        """Create a temporary subdirectory that is deleted when the context exits."""
        path = self._new_subfolder("short-lived")
        try:
            yield path.toString()
        finally:
            self._files.delete(path, True)

    def _rename_over(self, source, target) -> None:
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(source, target, options)

    def _new_subfolder(self, prefix: str):
        path = self._files.makeQualified(
            self._to_path(self._path, f"{prefix}-{uuid4().hex}")
        )
        self._files.mkdirs(path)
        return path
