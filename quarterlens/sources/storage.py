"""Shared storage paths accessible to all executors, and checkpoints that survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarterlens.settings import DEFAULTS, Settings

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_shared_folder_lock = threading.Lock()


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system that Spark supports."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def split(self) -> tuple[Location, str]:
        """Return the parent directory and base name. A root is its own parent."""
        _, path = self._open()
        return (
            Location(self.spark, (path.getParent() or path).toString() or "."),
            path.getName(),
        )

    def beside(self, suffix: str) -> Location:
        """Return the hidden sibling path ``_NAME.SUFFIX``, which Spark skips when listing the parent directory."""
        parent_dir, name = self.split()
        return parent_dir / f"_{name}.{suffix}"

    def uri(self) -> str:
        """Return the fully qualified URI."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._open()
        return fs.exists(path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        fs, path = self._open()
        return fs.getFileStatus(path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        fs, path = self._open()
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def fingerprint(self) -> str:
        """Return a metadata fingerprint that changes when files are added, removed or rewritten."""
        fs, path = self._open()
        status = fs.getFileStatus(path)
        if not status.isDirectory():
            return (
                f"{status.getPath()}-{status.getLen()}-{status.getModificationTime()}"
            )
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        count, digest = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return f"{count}-{digest}"

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        fs, path = self._open()
        if fs.exists(path):
            raise FileExistsError(self.path)
        temp_path = self.spark._jvm.org.apache.hadoop.fs.Path(
            path.getParent(), f"_draft-{unique_name()}"
        )
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not publish {self.path}")

    def move_to(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must be on the same file system and must not exist."""
        (fs, path), (_, target_path) = self._open(), target._open()
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        if not (fs.mkdirs(target_path.getParent()) and fs.rename(path, target_path)):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _open(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def unique_name() -> str:
    """Generate a random name that is unique across runs."""
    return uuid.uuid4().hex[:16]


def shared_folder(spark: SparkSession) -> Location:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        path = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not path:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {_CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            path = tempfile.mkdtemp(prefix="quarterlens-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
    return Location(spark, path)


def job_folder(
    spark: SparkSession, job_name: str, settings: Settings = DEFAULTS
) -> Location:
    """Return a job's output directory: a stable path under ``output_dir`` if set, otherwise a unique shared path."""
    if settings.output_dir:
        return Location(spark, settings.output_dir) / job_name
    return shared_folder(spark) / f"{job_name}-{unique_name()}"


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, near: Location | None = None
) -> Iterator[Location]:
    """Yield a temporary directory, next to ``near`` or in the shared directory, and delete it on exit."""
    name = f"{purpose}-{unique_name()}"
    temp_dir = near.beside(name) if near else shared_folder(spark) / name
    fs, path = temp_dir._open()
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
