"""Shared storage directory for jobs, plus basic file system utilities.

Paths are resolved through the Hadoop FileSystem API, so any URI the cluster can read is supported.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured root directory shared by all executors.

    If none is configured, local sessions fall back to a temporary directory and clusters raise.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caseload-"))
    return sc.getCheckpointDir()


def generate_folder_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path under `parent`, which defaults to the shared root."""
    return f"{parent or get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Write `rows` to a new Parquet directory and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics. Without a `parent` or a `scratch_space`, the files are not cleaned up.
    """
    spark = rows.sparkSession
    path = generate_folder_path(spark, "rows", parent or _SCRATCH_FOLDER.get())
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def bucketed(rows: DataFrame, key: str, buckets: int) -> Iterator[DataFrame]:
    """Materialize `rows` as a temporary bucketed table, so joins on `key` avoid shuffling it.

    Spark stores bucketing metadata in the catalog, so the table is registered in the current
    database until the context exits. Input already partitioned by `key` into `buckets` partitions
    produces one file per bucket.
    """
    spark = rows.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    with WorkFolder(spark, "bucketed") as folder:
        path = qualify_path(spark, f"{folder}/rows")
        rows.write.bucketBy(buckets, key).saveAsTable(table_name, "parquet", path=path)
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def for_arrow(uri: str) -> tuple[fs.FileSystem, str]:
    """Convert a URI from `qualify_path` to an Arrow file system and path, for use in Python tasks."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, True).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


class WorkFolder:
    """A temporary directory for intermediate files; the only kind of path this library deletes.

    As a context manager, it returns its path on entry and is deleted on exit.
    """

    def __init__(self, spark: SparkSession, purpose: str, parent: str | None = None):
        self._spark = spark
        self._path = generate_folder_path(spark, purpose, parent)
        make_folder(spark, self._path)

    @property
    def path(self) -> str:
        return self._path

    def discard(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        file_system.delete(hadoop_path, True)

    def __enter__(self) -> str:
        return self._path

    def __exit__(self, *_exc_info) -> None:
        self.discard()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Default this thread's `materialize` output to a directory that is deleted on exit.

    The enclosed block must write its final result elsewhere.
    """
    with WorkFolder(spark, "scratch") as folder:
        token = _SCRATCH_FOLDER.set(folder)
        try:
            yield
        finally:
            _SCRATCH_FOLDER.reset(token)
