"""Checkpointing and staging on shared storage, to truncate lineage and survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch directories are deleted when the innermost ``staging_scope`` exits, or at process exit.
_process_exit_stack = ExitStack()
atexit.register(_process_exit_stack.close)
_cleanup_stack: ContextVar[ExitStack] = ContextVar(
    "staging_cleanup", default=_process_exit_stack
)

# Acts as a reference count: a session appears once per thread inside ``transient_shuffles``.
_cleanup_sessions: list[SparkSession] = []
_cleanup_sessions_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    In local mode, a session without the setting gets a temporary directory that is deleted at
    process exit. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="halfstar-")
            _process_exit_stack.callback(
                shutil.rmtree, checkpoint_dir, ignore_errors=True
            )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new path in the shared directory and register it for cleanup."""
    path = new_staging_path(spark, prefix)
    _cleanup_stack.get().callback(filesystem.make_cleanup_callback(spark, path))
    return path


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as it finishes.

    They would otherwise remain until the next garbage collection, so a job would need disk space
    for all of its shuffles at once. A value explicitly set on the session is not overridden.
    """
    with _cleanup_sessions_lock:
        is_managed = (
            spark in _cleanup_sessions
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if is_managed:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            _cleanup_sessions.append(spark)
    try:
        yield
    finally:
        with _cleanup_sessions_lock:
            if is_managed:
                _cleanup_sessions.remove(spark)
                if spark not in _cleanup_sessions:
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a narrow or per-key table as a reliable checkpoint."""
    shared_folder(df.sparkSession)
    with transient_shuffles(df.sparkSession):
        # A DataFrame captures the shuffle cleanup setting when it is created.
        configured_df = df.select("*")
    return configured_df.checkpoint()


def stage(df: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Materialize a large table as Parquet, so that later scans benefit from column pruning.

    The ``read_as`` schema may give a column another type with the same physical representation.
    """
    return write_staging_table(df, new_scratch_path(df.sparkSession, "staged"), read_as)


def stage_compressed(df: DataFrame) -> DataFrame:
    """Like ``stage``, but with zstd, which is a little slower and compresses numbers far better."""
    return write_staging_table(
        df, new_scratch_path(df.sparkSession, "staged"), codec="zstd"
    )


def stage_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate tables that it staged."""
    path = new_scratch_path(spark, "staged")
    with staging_scope():
        return write_staging_table(compute(), path)


def write_staging_table(
    df: DataFrame,
    path: str,
    read_as: StructType | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Write an intermediate table to a new directory as Parquet and read it back."""
    spark = df.sparkSession
    with transient_shuffles(spark):
        df.write.options(**plain_encoding_options(df)).parquet(path, compression=codec)
    return spark.read.schema(read_as or df.schema).parquet(path)


def plain_encoding_options(df: DataFrame) -> dict[str, bool]:
    """Return Parquet options that disable dictionary encoding for bigint columns.

    These hold ids, timestamps and hashes, which would overflow the dictionary.
    """
    bigint_cols = [name for name, dtype in df.dtypes if dtype == "bigint"]
    return {f"parquet.enable.dictionary#{name}": False for name in bigint_cols}


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete the tables that ``stage`` wrote inside the block."""
    with ExitStack() as stack:
        token = _cleanup_stack.set(stack)
        stack.callback(_cleanup_stack.reset, token)
        yield


class IterationStager:
    """Staging scopes for the iterations of a loop.

    Each iteration may read only the tables staged by itself or by the previous iteration.
    """

    def __init__(self) -> None:
        self._scopes: list[ExitStack] = []

    @contextmanager
    def next(self) -> Iterator[None]:
        """Start an iteration, first deleting the staged tables that are no longer needed."""
        if len(self._scopes) == 2:
            self._scopes.pop(0).close()
        self._scopes.append(_cleanup_stack.get().enter_context(ExitStack()))
        token = _cleanup_stack.set(self._scopes[-1])
        try:
            yield
        finally:
            _cleanup_stack.reset(token)
