"""List and read input files, splitting large ones into byte ranges for parallel reads.

Spark loads small files whole, which takes one request and works on any storage backend. Files above
the range size are opened on the executors through PyArrow. Readers run the same code in both cases,
so file size affects the query plan but never the result. No file is skipped, even if it is empty,
very large or named like a marker file.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.tabulate import create_literal_table
from halfstar.session import total_cores, shuffle_parallelism
from halfstar.sources import filesystem

RANGE_SETTING = "spark.halfstar.rangeBytes"
# Approximate size of the text chunks that readers emit for Spark to parse.
CHUNK_SIZE = 256 * 1024

_RANGE_BYTES_BOUNDS = (256 * 1024, 32 * 1024 * 1024)
_BATCH_ROWS = 4_096
_MAX_TASK_WAVES = 16
_URI_PREFIX_PATTERN = r"^[^:/]+:(?://[^/]*)?"

Reader = Callable[..., Iterable[dict[str, Any]]]


class StoreError(Exception):
    """Raised when storage fails or a file changes mid-read, so the task fails and is retried.

    Deliberately not an ``OSError``, which parsers and codecs treat as a sign of a corrupt file.
    """


@dataclass(frozen=True)
class InputFiles:
    """All files under a directory, each identified by its relative path in ``file_name``.

    ``loaded`` holds the ``content`` of small files. ``ranged`` holds the ``path`` and ``size`` of
    the remaining files, and is None if there cannot be any.
    """

    names: DataFrame
    loaded: DataFrame
    ranged: DataFrame | None
    range_bytes: int

    @classmethod
    def list(cls, spark: SparkSession, folder: str, suffix: str) -> InputFiles:
        """List input files, skipping ``_``-prefixed marker files unless they end in ``suffix``."""
        scan_df = spark.read.load(
            str(folder), format="binaryFile", recursiveFileLookup=True
        )
        prefix_pattern = f"{_URI_PREFIX_PATTERN}(?:\\Q{filesystem.absolute_path(spark, folder)}/\\E)?"
        file_name = F.regexp_replace("path", prefix_pattern, "").alias("file_name")
        hidden_files = filesystem.list_files_recursive(spark, folder, f"_*{suffix}")
        hidden_df = create_literal_table(
            spark, hidden_files, "path string, length bigint"
        )
        listed_df = filesystem.list_scan_files(scan_df).select(
            F.expr("url_decode(replace(uri, '+', '%2B')) AS path")
        )
        # Spark lists zero-byte files but never scans them.
        empty_df = (
            listed_df.select(file_name)
            .subtract(scan_df.select(file_name))
            .withColumn("content", F.lit(b""))
        )

        n_bytes = filesystem.scanned_bytes(scan_df)
        range_bytes = _range_bytes(spark, n_bytes)
        splittable = n_bytes > range_bytes and _reachable(
            filesystem.qualified_path(spark, folder)
        )
        is_large = (F.col("length") > range_bytes) & F.lit(splittable)
        ranged_df = scan_df.where(is_large).select("path", "length").union(hidden_df)
        return cls(
            listed_df.union(hidden_df.select("path")).select(file_name),
            scan_df.where(~is_large).select(file_name, "content").union(empty_df),
            (
                ranged_df.select(file_name, "path", ranged_df.length.alias("size"))
                if splittable or hidden_files
                else None
            ),
            range_bytes,
        )

    def read_whole(self, read: Reader, schema: str) -> DataFrame:
        """Apply ``read`` to each file without splitting it. Large files are fetched on demand."""
        df = flat_map_files(self.loaded, read, schema)
        return (
            df
            if self.ranged is None
            else df.union(flat_map_files(self.ranged, read, schema))
        )

    def unclear_ids(self, id_col: str) -> DataFrame:
        """Return files with a missing or duplicate ID, with the ID in ``id_col`` and a ``reason``."""
        files_df = self.names.select(file_id().alias(id_col), "file_name")
        invalid_ids_df = (
            files_df.groupBy(id_col).count().where(f"count > 1 OR {id_col} IS NULL")
        )
        invalid_files_df = lookup(
            files_df, KeyedTable.compute(invalid_ids_df, [id_col]), how="left_semi"
        )
        return invalid_files_df.selectExpr(
            "*", f"IF({id_col} IS NULL, 'no_id', 'repeated_id') AS reason"
        )


def file_id() -> Column:
    """Extract the number in the base name of ``file_name``, or null unless there is exactly one."""
    base_name = F.substring_index("file_name", "/", -1)
    return F.regexp_extract(
        base_name, r"\A[^0-9]*?((?:\A-)?[0-9]+)[^0-9]*\z", 1
    ).try_cast("bigint")


def flat_map_files(files_df: DataFrame, read: Reader, schema: str) -> DataFrame:
    """Flat-map ``read`` over files specified by ``content``, or by ``path`` and ``size``.

    ``read`` receives a seekable stream, plus any extra columns as keyword arguments. ``file_name``,
    ``path`` and ``size`` are added to its output rows if they appear in ``schema``.
    """
    spark_schema = StructType.fromDDL(schema)
    return files_df.mapInArrow(
        partial(_read_batches, read, to_arrow_schema(spark_schema)), spark_schema
    )


def repartition_work_items(work_items: KeyedTable) -> DataFrame:
    """Repartition to one work item per partition, capped at a multiple of cluster parallelism."""
    max_partitions = _MAX_TASK_WAVES * shuffle_parallelism(
        work_items.frame.sparkSession
    )
    return work_items.frame.repartitionByRange(
        min(max(work_items.n_rows, 1), max_partitions), *work_items.keys
    )


def open_stored(path: str) -> pa.NativeFile:
    """Open a Spark-style file URI with PyArrow for range reads."""
    arrow_fs, fs_path = _resolve_filesystem(path)
    return arrow_fs.open_input_file(fs_path)


class _RandomAccessFile(io.RawIOBase):
    """A seekable file of known size that raises ``StoreError`` on any storage failure."""

    def __init__(self, path: str, size: int) -> None:
        self.path = path
        self.size = size
        self.place = 0
        self.file = None
        with self._asking_store():
            self.file = open_stored(path)
            if self.file.size() != size:
                raise OSError("its size has changed since it was listed")

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self.place = max((0, self.place, self.size)[whence] + offset, 0)
        return self.place

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = max(min(len(buffer), self.size - self.place), 0)
        with self._asking_store():
            data = self.file.read_at(n_bytes, self.place) if n_bytes else b""
            if len(data) != n_bytes:
                raise OSError("it ended before its listed size")
        buffer[:n_bytes] = data
        self.place += n_bytes
        return n_bytes

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
        super().close()

    @contextmanager
    def _asking_store(self) -> Iterator[None]:
        try:
            yield
        except (OSError, pa.ArrowException) as error:
            raise StoreError(f"{self.path}: {error}") from error


def _range_bytes(spark: SparkSession, n_bytes: int) -> int:
    """Return the configured range size, or aim for one range per core as Spark's splits do."""
    min_bytes, max_bytes = _RANGE_BYTES_BOUNDS
    configured_bytes = spark.conf.get(RANGE_SETTING, None)
    return int(
        configured_bytes
        or min(max(n_bytes // total_cores(spark), min_bytes), max_bytes)
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri_prefix = re.match(_URI_PREFIX_PATTERN, path)[0]
    arrow_fs, root = fs.FileSystem.from_uri(uri_prefix.replace("s3a:", "s3:") + "/")
    return arrow_fs, root.rstrip("/") + path.removeprefix(uri_prefix)


def _reachable(folder: str) -> bool:
    """Return whether PyArrow can access a directory.

    If it cannot, Spark loads every file whole, subject to its 2 GB limit.
    """
    try:
        arrow_fs, fs_path = _resolve_filesystem(folder)
        return arrow_fs.get_file_info(fs_path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def _read_batches(
    read: Reader, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending, n_chars = [], 0
    for batch in batches:
        for index in range(len(batch)):
            (row,) = batch.slice(index, 1).to_pylist()
            file_info = {
                name: row.pop(name, None)
                for name in ("file_name", "path", "size", "content")
            }
            with _open_file(file_info) as stream:
                for record in read(stream, **row):
                    pending.append({**file_info, "content": None, **record})
                    n_chars += sum(
                        len(v) for v in record.values() if isinstance(v, str | bytes)
                    )
                    if n_chars >= CHUNK_SIZE or len(pending) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(pending, schema)
                        pending, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(pending, schema)


def _open_file(file_info: dict[str, Any]) -> BinaryIO:
    if file_info["content"] is not None:
        return io.BytesIO(file_info["content"])
    return io.BufferedReader(
        _RandomAccessFile(file_info["path"], file_info["size"]), 4 * CHUNK_SIZE
    )
