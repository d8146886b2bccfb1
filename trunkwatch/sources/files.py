"""File and folder utilities for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrameWriter, SparkSession

from trunkwatch.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temp_folders: ContextVar[list[tuple[Any, Any]] | None] = ContextVar(
    "short_lived_folders", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def iter_file_sizes(spark: SparkSession, pattern: str) -> Iterator[int]:
    """Lazily yield the size in bytes of each file at or below the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for status in fs.globStatus(hadoop_path) or ():
        file_iterator = fs.listFiles(status.getPath(), True)
        while file_iterator.hasNext():
            yield file_iterator.next().getLen()


def get_modification_time_ms(spark: SparkSession, path: str) -> int:
    """Return the file's modification time in epoch milliseconds, according to the file system's clock."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_once(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        return
    _, staging_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/_staging-{uuid.uuid4().hex}"
    )
    with closing(fs.create(staging_path, False)) as stream:
        stream.write(content)
    if not fs.rename(staging_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def claim_folder_for_stream(spark: SparkSession, path: str) -> None:
    """Mark a folder as owned by the running query. Another checkpoint's batches would be dropped as replays."""
    owner_marker = (
        f"_stream_{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
    )
    if any(
        not marker_path.endswith(owner_marker)
        for marker_path in glob(spark, f"{path}/_stream_*")
    ):
        raise ValueError(f"{path} holds the output of another checkpoint")
    make_folder(spark, f"{path}/{owner_marker}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder for intermediate results that must survive executor loss.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. Only a local session falls
    back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="trunkwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder inside the shared folder. By default it is deleted on application exit."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    if (created_folders := _temp_folders.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        created_folders.append((fs, hadoop_path))
    return path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created in this context when it exits. Intended for long-running applications."""
    created_folders: list[tuple[Any, Any]] = []
    token = _temp_folders.set(created_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for fs, hadoop_path in created_folders:
            fs.delete(hadoop_path, True)


class AtomicFolderWriter:
    """Writes subfolders atomically. An instance can only delete the output it wrote itself."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self._parent = base_path
        self._written: dict[str, Any] = {}

    def write_once(
        self, name: str, writer: DataFrameWriter, subfolders: tuple[str, ...] = ()
    ) -> bool:
        """Write the rows to the subfolder ``name``, or return False if an earlier attempt already committed it.

        The rows are written to a hidden staging folder, which is then renamed. Like Spark's own
        streaming checkpoints, this requires a file system with atomic renames.
        """
        fs, target_path = _resolve_hadoop_path(self._spark, f"{self._parent}/{name}")
        if fs.exists(target_path):
            return False
        staging_path = f"{self._parent}/_staging-{uuid.uuid4().hex}"
        writer.save(staging_path)
        for subfolder in subfolders:
            make_folder(self._spark, f"{staging_path}/{subfolder}")
        if fs.exists(target_path) or not fs.rename(
            _resolve_hadoop_path(self._spark, staging_path)[1], target_path
        ):
            raise OSError(
                f"could not commit {self._parent}/{name}; is another job writing there?"
            )
        self._written[name] = target_path
        return True

    def write_file_once(self, name: str, text: str) -> None:
        """Write the text to the file ``name``, unless an earlier attempt already committed it."""
        fs, target_path = _resolve_hadoop_path(self._spark, f"{self._parent}/{name}")
        if not fs.exists(target_path):
            write_once(self._spark, f"{self._parent}/{name}", text.encode())
            self._written[name] = target_path

    def discard_if_own(self, name: str) -> None:
        """Delete the subfolder or file ``name`` if this instance created it."""
        if name in self._written:
            _resolve_hadoop_path(self._spark, self._parent)[0].delete(
                self._written.pop(name), True
            )
