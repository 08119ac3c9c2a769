"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from typing import Any

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_files_recursive(
    spark: SparkSession, folder: str, name: str
) -> list[tuple[str, int]]:
    """Recursively list the path and size of each file whose name matches the glob ``name``."""
    files, dir_glob = [], str(folder)
    while True:
        fs, children_glob = _resolve_hadoop_path(spark, f"{dir_glob}/*")
        if not fs.globStatus(children_glob):
            return files
        matches = (
            fs.globStatus(_resolve_hadoop_path(spark, f"{dir_glob}/{name}")[1]) or []
        )
        files += [
            (status.getPath().toString(), status.getLen())
            for status in matches
            if status.isFile()
        ]
        dir_glob += "/*"


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the percent-encoded ``uri`` of each input file, reusing Spark's file listing."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def scanned_bytes(scan_df: DataFrame) -> int:
    """Return the total size of a scan's input files, reusing Spark's file listing."""
    return int(str(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def claim(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty file if absent. Exactly one concurrent caller gets True.

    Remote storage must support exclusive creation, as HDFS does, or conditional writes.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system has a check-then-create race, so two callers could succeed.
        fs.mkdirs(hadoop_path.getParent())
        return fs.pathToFile(hadoop_path).createNewFile()
    builder = fs.createFile(hadoop_path).overwrite(False).recursive()
    try:
        builder.opt("fs.option.create.conditional.overwrite", True).build().close()
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a newly written file to its final path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}")


def make_cleanup_callback(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Return a callback that deletes this process's temp directory, even after session shutdown."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)

    def cleanup() -> None:
        # Best effort: leftover temp files should not fail the job, and the JVM may be gone at exit.
        with suppress(Py4JError, OSError):
            fs.delete(hadoop_path, True)

    return cleanup


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
