"""Filesystem-agnostic file operations that Spark's writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path, as tasks have no JVM gateway."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads within a task."""
    filesystem, file_path = _resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task. A retried task overwrites it."""
    filesystem, file_path = _resolve_filesystem(path)
    parent = file_path.rpartition("/")[0]
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, file_path)


class Folder:
    """A folder on HDFS, an object store or a local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_type = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._path_type(self.path).getFileSystem(hadoop_conf)
        self._made: set[str] = set()

    def _at(self, name: str) -> JavaObject:
        return self._path_type(f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports file paths."""
        return self._system.makeQualified(self._at("")).toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Check whether the named file or folder exists."""
        return self._system.exists(self._at(name))

    def make(self) -> None:
        """Create the folder if it is missing."""
        self._system.mkdirs(self._at(""))

    def is_file(self) -> bool:
        """Check whether the path is a file rather than a folder."""
        return self._system.getFileStatus(self._at("")).isFile()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it is missing."""
        if not self.exists(subfolder):
            return []
        return sorted(
            e.getPath().getName() for e in self._system.listStatus(self._at(subfolder))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file using `create`."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Fails if it already exists."""
        parent, separator, _ = name.rpartition("/")
        temp_name = f"{parent}{separator}.draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Fails if the destination already exists."""
        destination = self._at(new_name)
        self._system.mkdirs(destination.getParent())
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name} exists")
        if not self._system.rename(self._at(name), destination):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def new_name(self, prefix: str) -> str:
        """Generate a unique subfolder name that this instance is allowed to `discard` later."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def is_own(self, name: str) -> bool:
        """Check whether `name` is within a subfolder allocated by this instance's `new_name`."""
        parts = name.split("/")
        return parts[0] in self._made and ".." not in parts

    def discard(self, name: str) -> None:
        """Recursively delete a path owned by this instance. Fails for any other path."""
        if not self.is_own(name):
            raise PermissionError(f"{self.path}/{name} was not made by this run")
        self._system.delete(self._at(name), True)


def prepare_output_folder(spark: SparkSession, path: str) -> str:
    """Return an output folder's qualified path. Fails if it is non-empty, to avoid overwrites."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    return folder.full_path()
