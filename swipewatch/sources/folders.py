"""Hadoop file system utilities, and scratch space shared by all executors."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or cloud storage path, accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._location)

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted file and subfolder names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, since one Py4J call per entry would make large listings slow.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._location)
        )
        if not len(paths):
            return []
        prefix = paths[0].toString().rpartition("/")[0]
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        return sorted(f",{listing}".split(f",{prefix}/")[1:])

    def numbers(self, label: str) -> list[int]:
        """Return the sorted partition values of the subfolders named `label=<number>`."""
        matches = (re.fullmatch(rf"{label}=(-?\d+)", name) for name in self.names())
        return sorted(int(match[1]) for match in matches if match)

    def glob(self, pattern: str) -> Iterator["Folder"]:
        """Return the paths under this folder that match a Hadoop glob pattern."""
        statuses = self._system.globStatus((self / pattern)._location) or []
        return (Folder(self.spark, status.getPath().toString()) for status in statuses)

    def depth(self) -> int:
        """Return the number of path components from the file system root to this folder."""
        return self._system.makeQualified(self._location).depth()

    def read_text(self) -> str:
        """Read the file at this path as UTF-8 text. Intended for small files."""
        with closing(self._system.open(self._location)) as stream:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")

    def write_text(self, text: str) -> None:
        """Write a small text file to this path, which must not already exist."""
        with closing(self._system.create(self._location, False)) as stream:
            stream.write(text.encode())

    def touch(self, millis: int) -> None:
        """Set the modification time, in milliseconds since the epoch."""
        self._system.setTimes(self._location, millis, -1)

    def size(self) -> int:
        """Return the total size in bytes of everything under this path."""
        return self._system.getContentSummary(self._location).getLength()

    def modified(self) -> float:
        """Return the modification time, in seconds since the epoch."""
        return self._system.getFileStatus(self._location).getModificationTime() / 1000

    def move_to(self, target: "Folder") -> None:
        """Move the folder with a single rename; `target` must not already exist."""
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self, at_exit: bool = False) -> None:
        """Delete the folder, now or on application exit. Use only for folders created by this run."""
        if at_exit:
            self._system.deleteOnExit(self._location)
        else:
            self._system.delete(self._location, True)

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*])?", context.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = Folder(spark, tempfile.mkdtemp(prefix="swipewatch-"))
    temp_dir.remove(at_exit=True)
    context.setCheckpointDir(temp_dir.path)
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared scratch space and return its path. It is deleted on application exit."""
    folder = Folder(spark, _shared_root(spark)) / f"{label}-{uuid4().hex}"
    folder.create()
    folder.remove(at_exit=True)
    return folder.path


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the path for the job output `name`: under `output` if given, otherwise in scratch space."""
    return f"{output or scratch_path(spark, name)}/{name}"


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write `rows` to Parquet in shared scratch space and read them back.

    This truncates the lineage, survives executor loss, and enables column pruning
    in every later pass.
    """
    path = output_path(rows.sparkSession, None, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
