"""File listing, renaming and small text file I/O on any Hadoop file system, selected by path scheme."""

import re
from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaGateway, is_instance_of
from pyspark.sql import SparkSession


@dataclass(frozen=True, order=True)
class ListedFile:
    """A file with its path relative to the listed folder, and its full location."""

    file_path: str
    location: str
    size_bytes: int
    modified_ms: int
    # The location in the format Spark uses for ``_metadata.file_path``.
    uri: str

    @property
    def needs_alias(self) -> bool:
        """Whether the file name causes Spark's readers to skip the file or prevents Hadoop from opening it."""
        name = self.file_path.rpartition("/")[2]
        return name.startswith(("_", ".")) or ":" in name


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


@cache
def _make_java_getter(
    gateway: JavaGateway, method: str, interface: str = "UnaryOperator"
):
    """Wrap a getter such as ``FileStatus.getLen`` in a Java function, so one Py4J call can map a whole list."""
    java_lang, (class_name, method_name) = gateway.jvm.java.lang, method.split(".")
    reflected_method = java_lang.Class.forName(
        f"org.apache.hadoop.fs.{class_name}"
    ).getMethod(method_name, None)
    handle = java_lang.invoke.MethodHandles.publicLookup().unreflect(reflected_method)
    interface_class = java_lang.Class.forName(f"java.util.function.{interface}")
    return java_lang.invoke.MethodHandleProxies.asInterfaceInstance(
        interface_class, handle
    )


class FileSystem:
    """Hadoop file system operations that PySpark does not expose, run with the session's credentials."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def are_within(self, uris: Iterable[str], max_bytes: int) -> bool:
        """Check whether files from ``DataFrame.inputFiles`` total at most ``max_bytes``, stopping once it is exceeded."""
        resolved_paths = (self._resolve(unquote(uri)) for uri in uris)
        sizes = (fs.getFileStatus(path).getLen() for fs, path in resolved_paths)
        return all(total <= max_bytes for total in accumulate(sizes))

    def parquet_rows(self, uris: Iterable[str]) -> int:
        """Count the rows in Parquet files from ``DataFrame.inputFiles`` using their footer metadata."""
        to_input_file = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath
        open_reader = getattr(
            self._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        ).open
        row_count = 0
        for uri in uris:
            with closing(
                open_reader(to_input_file(self._path(unquote(uri)), self._conf))
            ) as reader:
                row_count += reader.getRecordCount()
        return row_count

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def list_files(self, folder: str, recursive: bool = False) -> list[ListedFile]:
        """List the files in a folder, sorted by path. Return an empty list if the folder does not exist.

        Each directory level takes a fixed number of JVM calls, regardless of how many files it contains.
        """
        fs, listing_target = self._resolve(folder)
        if not fs.isDirectory(listing_target):
            return []
        iterator_utils = getattr(
            self._jvm, "org.apache.commons.collections4.IteratorUtils"
        )
        all_files, depth = [], 1
        while statuses := iterator_utils.toList(
            iterator_utils.arrayIterator(fs.listStatus(listing_target))
        ):
            files = self._files_among(statuses, depth)
            all_files += files
            if not recursive or len(files) == len(statuses):
                break
            statuses.removeIf(
                _make_java_getter(self._gateway, "FileStatus.isFile", "Predicate")
            )
            subfolders = self._each(statuses, "FileStatus.getPath").toArray()
            listing_target = self._gateway.new_array(self._path, len(subfolders))
            depth = depth + 1
            getattr(self._jvm, "java.lang.System").arraycopy(
                subfolders, 0, listing_target, 0, len(subfolders)
            )
        return sorted(all_files)

    def _each(self, items, method: str):
        values = items.clone()
        values.replaceAll(_make_java_getter(self._gateway, method))
        return values

    def _files_among(self, statuses, depth: int) -> list[ListedFile]:
        getters = ("isFile", "getPath", "getLen", "getModificationTime")
        columns = [self._each(statuses, f"FileStatus.{name}") for name in getters]
        join = getattr(self._jvm, "org.apache.commons.lang3.StringUtils").join
        serialized_columns = (
            join(values, "\0")
            for values in (*columns, self._each(columns[1], "Path.toUri"))
        )
        # Spark omits an empty authority from URIs.
        fields = (text.replace(":///", ":/").split("\0") for text in serialized_columns)
        return [
            ListedFile(
                "/".join(location.split("/")[-depth:]),
                location,
                int(size),
                int(modified_ms),
                uri,
            )
            for is_file, location, size, modified_ms, uri in zip(*fields, strict=True)
            if is_file == "true"
        ]

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        fs, target_path = self._without_checksums(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")

    def _without_checksums(self, path: str):
        fs, hadoop_path = self._resolve(path)
        if is_instance_of(self._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
            fs = fs.getRawFileSystem()
        return fs, hadoop_path

    def can_concat(self, path: str) -> bool:
        """Check whether the file system supports concatenation. HDFS concatenates without moving data."""
        fs, hadoop_path = self._without_checksums(path)
        return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")

    def concat(self, chunk_paths: Sequence[str], target: str) -> None:
        """Concatenate files into ``target``, which must not already exist."""
        # HDFS can only concatenate files that are in the same folder.
        temp_path = f"{chunk_paths[0]}-joined"
        sources = self._gateway.new_array(self._path, len(chunk_paths))
        for index, chunk_path in enumerate(chunk_paths):
            self.rename(chunk_path, f"{temp_path}-{index}")
            sources[index] = self._path(f"{temp_path}-{index}")
        fs, hadoop_path = self._without_checksums(temp_path)
        fs.createNewFile(hadoop_path)
        fs.concat(hadoop_path, sources)
        self.rename(temp_path, target)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. The path must not already exist."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
        fs, hadoop_path = self._without_checksums(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def temporary_folder(self, parent: str, prefix: str) -> "TemporaryFolder":
        return TemporaryFolder(*self._resolve(f"{parent}/{prefix}-{uuid4().hex}"))


class TemporaryFolder:
    """A uniquely named folder that is deleted by ``remove`` or when the application exits.

    This is the only place where the library deletes anything, and it deletes only what it created.
    """

    def __init__(self, system, path):
        self._system, self._path = system, path
        system.mkdirs(path)
        system.deleteOnExit(path)
        self.location: str = system.makeQualified(path).toString()

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
