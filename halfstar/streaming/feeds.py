"""Helpers for reading input tables as streams and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from halfstar.functions.ratings import is_valid_rating
from halfstar.operators.staging import staging_scope
from halfstar.session import total_cores, default_settings, temporary_settings
from halfstar.sources.results import Results
from halfstar.sources.tables import SCHEMAS, table_path

BATCH_BYTES_SETTING = "spark.halfstar.streamBatchBytes"
STATE_PARTITIONS_SETTING = "spark.halfstar.statePartitions"

_BATCH_BYTES_PER_CORE = 32 * 1024 * 1024
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a recursive file stream reader that processes a backlog in size-limited batches."""
    batch_bytes = spark.conf.get(
        BATCH_BYTES_SETTING, str(_BATCH_BYTES_PER_CORE * total_cores(spark))
    )
    # By default, Spark ignores files more than a week older than the newest file.
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True, maxFileAge="36500d"
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, *further: str
) -> DataFrame:
    """Read an input table as a file stream, adding any DDL fields in ``further`` to its schema."""
    reader = file_stream_reader(spark).schema(", ".join([SCHEMAS[name], *further]))
    # The file source requires a directory unless the path is a glob; the braces make it a glob.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def read_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid ``rating_feed`` events, deduplicated by ``event_id``."""
    valid_events = read_stream(spark, data_dir, "rating_feed").where(is_valid_rating())
    return deduplicate_stream(valid_events, "event_id")


def deduplicate_stream(stream: DataFrame, *ids: str) -> DataFrame:
    """Drop redelivered rows, using ``ids`` as the deduplication key.

    Duplicates can arrive arbitrarily late, so there is no watermark and every key stays in state.
    Unlike ``dropDuplicates``, an aggregation combines hot keys before the shuffle. A row is new if
    its key was first and last seen in the same batch.
    """
    timestamped = stream.withColumn("_batch", F.current_timestamp())
    value_aggs = (F.max(name).alias(name) for name in stream.columns if name not in ids)
    aggregated = timestamped.groupBy(*ids).agg(
        *value_aggs, F.expr("min(_batch) = max(_batch) AS _new")
    )
    return aggregated.where("_new").select(*stream.columns)


def state_partitions(spark: SparkSession) -> str:
    """Return the state partition count for a new stream. It cannot be changed afterwards.

    The core count is the default only in local mode, since a cluster may start with few cores.
    """
    shuffle_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
    if configured_partitions := spark.conf.get(
        STATE_PARTITIONS_SETTING, shuffle_partitions
    ):
        return configured_partitions
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    return (
        str(total_cores(spark))
        if is_local_mode
        else spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    )


def each_batch(
    stream: DataFrame, process: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Build a sink that passes each micro-batch's new or updated rows to ``process``.

    The batch is cached, so ``process`` can read it more than once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist().count()
        try:
            with staging_scope():
                process(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def parquet_append_sink(
    stream: DataFrame, results: Results, name: str
) -> DataStreamWriter:
    """Build a sink that appends a stream to a Parquet directory with exactly-once semantics."""
    return stream.writeStream.format("parquet").option("path", f"{results.root}/{name}")


def run_streams(
    results: Results, sinks: Mapping[str, DataStreamWriter], every: str | None
) -> None:
    """Run named queries until all available input is processed, or until stopped if ``every`` is set.

    Progress and state are checkpointed in the output directory so that later runs can resume.
    """
    spark = results.spark
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # State grows with the input, so keep it on disk in RocksDB.
    state_store_settings = {
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }
    partition_settings = {_SHUFFLE_PARTITIONS_SETTING: state_partitions(spark)}
    queries = []
    try:
        with default_settings(spark, state_store_settings), temporary_settings(
            spark, partition_settings
        ):
            for name, sink in sinks.items():
                checkpoint_dir = f"{results.root}/stream_progress/{name}"
                queries.append(
                    sink.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
                )
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
