"""Hadoop file system utilities and the shared workspace for staging intermediate tables."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _open(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _open(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way on every node."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Like :func:`qualified_uri`, but without percent-encoding, as Spark's readers and writers expect."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _open(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _open(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def file_sizes(spark: SparkSession, directory: str, name: str) -> dict[str, int]:
    """Return the size in bytes of each file at or under ``directory/name``.

    Keys are paths relative to ``directory``. The result is empty if the path does not exist.
    """
    file_system, hadoop_path = _open(spark, f"{directory}/{name}")
    if not file_system.exists(hadoop_path):
        return {}
    sizes = {}
    unvisited = [(name, file_system.getFileStatus(hadoop_path))]
    while unvisited:
        path, status = unvisited.pop()
        if status.isDirectory():
            children = file_system.listStatus(status.getPath())
            unvisited += [
                (f"{path}/{child.getPath().getName()}", child) for child in children
            ]
        else:
            sizes[path] = status.getLen()
    return sizes


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _open(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    (file_system, source_path), (_, target_path) = _open(spark, source), _open(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Cannot move {source} to {target}")


def workspace(spark: SparkSession) -> str:
    """The library's folder inside ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{(checkpoint_dir or _session_folder()).rstrip('/')}/routeshift"


def _session_folder() -> str:
    """Return a path under the local session's SparkFiles root, which Spark deletes when the session ends."""
    return f"file:{SparkFiles.getRootDirectory()}/workspace"


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique workspace path for intermediate files, cleaned up by :func:`temporary_staging`."""
    return ScratchFolder(spark, purpose).path


def new_persistent_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique workspace path that the library never deletes."""
    return ManagedFolder(spark, workspace(spark), purpose).path


class ManagedFolder:
    """A new, uniquely named directory. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self._parent = parent
        self._name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent}/{self._name}"
        self._made = [self.path]

    def leave_marker(self, subdirectory: str) -> None:
        """Write an empty marker file, named after this directory, to a subdirectory of its parent."""
        marker_path = f"{self._parent}/{subdirectory}/{self._name}"
        write_text(self._spark, marker_path, "")
        self._made.append(marker_path)

    def discard(self) -> None:
        """Delete any marker files first, then the directory."""
        for path in reversed(self._made):
            file_system, hadoop_path = _open(self._spark, path)
            file_system.delete(hadoop_path, True)


class ScratchFolder(ManagedFolder):
    """A temporary workspace directory, deleted on discard or when the enclosing :func:`temporary_staging` exits."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        super().__init__(spark, workspace(spark), purpose)
        self._scope = _scope.get(set())
        self._scope.add(self)

    def discard(self) -> None:
        super().discard()
        self._scope.discard(self)


class StagedTable(ScratchFolder):
    """A DataFrame materialized as Parquet in a new workspace directory and read back as ``rows``.

    Staging truncates the lineage, tolerates executor loss, lets multiple consumers share a single scan of
    the input, and gives the query planner accurate size statistics.
    """

    def __init__(self, rows: DataFrame, purpose: str) -> None:
        super().__init__(rows.sparkSession, purpose)
        rows.write.parquet(self.path)
        self.rows = self._spark.read.schema(rows.schema).parquet(self.path)


_scope: ContextVar[set[ScratchFolder]] = ContextVar("staging_scope")


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a :class:`StagedTable` and return its rows, keeping the files for downstream lazy evaluation."""
    return StagedTable(rows, purpose).rows


@contextmanager
def temporary_staging() -> Iterator[None]:
    """Delete the intermediate data written in the block on exit. Results must be consumed inside the block.

    Concurrent jobs in other threads are not affected.
    """
    scope: set[ScratchFolder] = set()
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in list(scope):
            folder.discard()
