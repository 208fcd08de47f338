"""Folder utilities for the file system shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path
from uuid import uuid4

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import DataFrame, SparkSession

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    uri: str
    _fs: JavaObject = field(repr=False)
    _jvm: JVMView = field(repr=False)

    @staticmethod
    def at(spark: SparkSession, location: str) -> "Folder":
        """Resolve a path or URI to a fully qualified Folder."""
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        return Folder(fs.makeQualified(path).toString(), fs, spark._jvm)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(f"{self.uri}/{name}", self._fs, self._jvm)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    @property
    def _path(self) -> JavaObject:
        return getattr(self._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    def exists(self) -> bool:
        """Check whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def make(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)
        return self

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        entries = self._fs.listStatus(
            self._path, self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small text file from this folder."""
        stream = self._fs.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to this folder. Fail if the file already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file to this folder. Fail if the file already exists."""
        stream = self._fs.create((self / name)._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename this entry. If `target` is an existing folder, move the entry into it."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder. It is not created until the first write."""
        return OwnFolder(self, prefix)


class OwnFolder(Folder):
    """A uniquely named folder owned by this run. Only this folder type supports deletion."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(f"{parent.uri}/{prefix}{uuid4().hex}", parent._fs, parent._jvm)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path, True)


def new_work_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """A fresh place under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        root = _local_temp_root()
    return Folder.at(spark, root).new_child(f"{purpose}-")


@cache
def _local_temp_root() -> str:
    return Path(tempfile.mkdtemp(prefix="dimledger-")).as_uri()


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[OwnFolder]:
    """Yield a temporary work folder and delete it on exit."""
    folder = new_work_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.remove()


def materialize(df: DataFrame, folder: Folder) -> DataFrame:
    """Write `df` to a new folder as Parquet and read it back. Unlike caching, this survives executor loss."""
    df.write.parquet(folder.uri)
    return df.sparkSession.read.schema(df.schema).parquet(folder.uri)
