"""File operations and scratch folders on any file system that Spark is configured for."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def has_folder(self, name: str) -> bool:
        return self._fs.isDirectory(self._hadoop_path(self / name))

    def names(self) -> list[str]:
        """Return the sorted names of this folder's immediate children."""
        if not self.has("."):
            return []
        statuses = self._fs.listStatus(self._hadoop_path(self.path))
        return sorted(status.getPath().getName() for status in statuses)

    def signature(self, name: str) -> list[int]:
        """Return an entry's file count, byte size and modification time for change detection."""
        entry_path = self._hadoop_path(self / name)
        summary = self._fs.getContentSummary(entry_path)
        modified_at = self._fs.getFileStatus(entry_path).getModificationTime()
        return [summary.getFileCount(), summary.getLength(), modified_at]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Raise ``FileExistsError`` if the target already exists."""
        source, target = (
            self._hadoop_path(self / entry_name) for entry_name in (name, new_name)
        )
        if self.has(new_name) or not self._fs.rename(source, target):
            raise FileExistsError(self / new_name)


def parquet_row_counts(spark: SparkSession, uris: Iterable[str]) -> Iterator[int]:
    """Yield the row count of each Parquet file, reading only its footer."""
    uri_cls, path_cls, input_file_cls, reader_cls = (
        getattr(spark._jvm, class_name)
        for class_name in (
            "java.net.URI",
            "org.apache.hadoop.fs.Path",
            "org.apache.parquet.hadoop.util.HadoopInputFile",
            "org.apache.parquet.hadoop.ParquetFileReader",
        )
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    options = (
        getattr(spark._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf)
        .build()
    )
    for uri in uris:
        input_file = input_file_cls.fromPath(path_cls(uri_cls(uri)), hadoop_conf)
        with closing(reader_cls.open(input_file, options)) as reader:
            row_count = reader.getRecordCount()
        yield row_count


class _ScratchFolder(Folder):
    """A uniquely named folder under the shared scratch root, deleted on application exit."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark, f"{_shared_folder(spark)}/tallyhouse-{uuid.uuid4().hex}"
        )
        self._own_path = self._hadoop_path(self.path)
        self._fs.mkdirs(self._own_path)
        self._fs.deleteOnExit(self._own_path)

    def discard(self) -> None:
        self._fs.delete(self._own_path, True)
        self._fs.cancelDeleteOnExit(self._own_path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder for temporary output, accessible to all executors, and return its path."""
    folder = _ScratchFolder(spark)
    if scope := _scratch_scope.get():
        scope.callback(folder.discard)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the block."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a new scratch folder and delete it when the block exits."""
    folder = _ScratchFolder(spark)
    try:
        yield folder.path
    finally:
        folder.discard()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
