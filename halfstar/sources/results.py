"""Versioned output store in which results are published atomically and never overwritten.

A result called ``name`` is stored in ``name/v000001``, ``name/v000002`` and so on. A version is
committed once it contains a ``_PUBLISHED`` marker, and readers use the latest committed version. A
failed job therefore leaves the previous version current, and a job can read the table it replaces.

Writers reserve a version number before writing, so concurrent writers never share a directory. Each
publishes a complete version, and the version from the writer that started last becomes current.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.functions.ratings import first_validation_error, is_valid_rating
from halfstar.operators.staging import new_staging_path, transient_shuffles
from halfstar.session import run_concurrently, default_settings
from halfstar.sources import csv_files, filesystem

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_GLOB = "v[0-9]*"
_CLAIM_PREFIX = "_claimed_"


class Results:
    """Named, versioned results under ``root``, which defaults to a new shared staging directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.chosen_root = root
        self.root = (
            str(root).rstrip("/") if root else new_staging_path(spark, "results")
        )

    def published(self, name: str) -> list[str]:
        """Return the paths of all published versions, oldest first. ``name`` may be a glob."""
        markers = filesystem.glob(
            self.spark, f"{self.root}/{name}/{_VERSION_GLOB}/{_PUBLISHED_MARKER}"
        )
        return [marker.rpartition("/")[0] for marker in markers]

    def has(self, name: str) -> bool:
        """Return whether a published version exists."""
        return bool(self.published(name))

    def current(self, name: str) -> str:
        """Return the path of the latest published version."""
        versions = self.published(name)
        if not versions:
            raise FileNotFoundError(f"{self.root}/{name} has no published version")
        return versions[-1]

    def tied_to(self, name: str, folder: str) -> Results:
        """Return a sub-store under ``folder`` scoped to the current version of ``name``."""
        version = self.current(name).rpartition("/")[2]
        return Results(self.spark, f"{self.root}/{folder}/{version}")

    def for_inputs(self, folder: str, inputs: object) -> Results:
        """Return a sub-store under ``folder`` keyed by a hash of the given inputs and settings."""
        digest = hashlib.sha256(repr(inputs).encode()).hexdigest()
        return Results(self.spark, f"{self.root}/{folder}/{digest[:16]}")

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield the path of a new version and publish it if the block succeeds."""
        folder = f"{self.root}/{name}/{self._claim_version(name)}"
        yield folder
        filesystem.create_text(self.spark, f"{folder}/{_PUBLISHED_MARKER}")

    def provide(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Return the path of the current version, creating it with ``write_fn`` if none exists."""
        if not self.has(name):
            with self.publishing(name) as folder:
                write_fn(folder)
        return self.current(name)

    def write(self, name: str, frame: DataFrame) -> DataFrame:
        """Publish a Parquet table and read it back."""
        with self.publishing(name) as folder:
            return self._write_parquet(frame, folder)

    def write_together(
        self, name: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Publish related tables atomically as one version and read them back."""
        with self.publishing(name) as folder:
            write_fns = [
                partial(self._write_parquet, df, f"{folder}/{member}")
                for member, df in tables.items()
            ]
            return dict(
                zip(tables, run_concurrently(self.spark, *write_fns), strict=True)
            )

    def write_subsets(
        self, name: str, df: DataFrame, subsets: Sequence[str]
    ) -> DataFrame:
        """Publish a table partitioned by ``subset`` in a single pass and read it back."""
        # Keep one file writer open per subset to avoid a sort.
        settings = {"spark.sql.maxConcurrentOutputFileWriters": str(len(subsets) + 1)}
        with self.publishing(name) as folder, default_settings(self.spark, settings):
            df.write.partitionBy("subset").parquet(folder)
            for subset in subsets:
                if not filesystem.glob(
                    self.spark, partition_path := f"{folder}/subset={subset}"
                ):
                    df.drop("subset").limit(0).write.parquet(partition_path)
        return self.spark.read.schema(df.schema).parquet(folder)

    def read_subset(self, name: str, subset: str) -> DataFrame:
        """Read one partition of a table published by ``write_subsets``."""
        return self.read(name, f"subset={subset}")

    def read(self, name: str, member: str = "") -> DataFrame:
        """Read the current version of a Parquet table, or one ``member`` of a table group."""
        return self.spark.read.parquet(f"{self.current(name)}/{member}")

    def write_csv(self, name: str, frame: DataFrame, n_rows: int = 0) -> DataFrame:
        """Publish CSV files with headers, gzipped if ``n_rows`` is large, and read them back."""
        with self.publishing(name) as folder:
            csv_files.write_csv(frame, folder, n_rows)
        return csv_files.read_csv(self.spark, folder, frame.schema)

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the current version of a CSV result."""
        return csv_files.read_csv(self.spark, self.current(name), schema)

    def quarantine(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Write rejected rows, with their ``reason``, to ``quarantine/name``."""
        return self.write(f"quarantine/{name}", rejected_df)

    def quarantine_invalid(self, name: str, ratings_df: DataFrame) -> DataFrame:
        """Quarantine the invalid rows in ``ratings_df``."""
        return self.quarantine(name, invalid_ratings(ratings_df))

    def _claim_version(self, name: str) -> str:
        result_path = f"{self.root}/{name}"
        existing_paths = filesystem.glob(
            self.spark, f"{result_path}/{{{_CLAIM_PREFIX},}}{_VERSION_GLOB}"
        )
        version = 1 + max(
            (int(path.rpartition("v")[2]) for path in existing_paths), default=0
        )
        while not filesystem.claim(
            self.spark, f"{result_path}/{_CLAIM_PREFIX}v{version:06d}"
        ):
            version += 1
        return f"v{version:06d}"

    def _write_parquet(self, frame: DataFrame, folder: str) -> DataFrame:
        with transient_shuffles(frame.sparkSession):
            frame.write.parquet(folder)
        return self.spark.read.schema(frame.schema).parquet(folder)


def invalid_ratings(ratings_df: DataFrame) -> DataFrame:
    """Return the invalid rows of a batch or streaming ratings DataFrame, each with a ``reason``."""
    return ratings_df.where(~is_valid_rating()).withColumn(
        "reason", first_validation_error()
    )
