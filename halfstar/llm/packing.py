"""Pack token chunks into fixed-length sequences, and assemble those sequences.

Only the length histogram is collected to the driver. The resulting plan assigns the n-th chunk of
each length, so a chunk's index within its length determines its sequence and offset. Assignments
are joined back without moving the chunks, so token ids are shuffled only once, during assembly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.expressions import quoted
from halfstar.llm.frames import nest_columns, with_group_index, unnest_columns
from halfstar.llm.packing_plan import PackingStrategy, plan_packing
from halfstar.operators.staging import new_scratch_path
from halfstar.session import shuffle_parallelism
from halfstar.sources.colocated import MAX_BUCKETS, Colocation, read_colocated

_RUN_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "first_sequence",
    "per_sequence",
    "first_offset",
)
# A bucket (the ``lot`` column) holds up to 16,384 consecutive chunks from one task. Their
# assignments are shuffled as a single array.
_BUCKET_BITS = 14


def pack_chunks(chunks: DataFrame, window: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with a ``doc_id``, ``start`` and ``length``.

    Both are contiguous from 0, and no sequence exceeds ``window``. Every row is assigned exactly
    once, including duplicates and rows with a null id, and keeps its other columns. The layout is
    independent of input order. Empty or oversized chunks raise an error.
    """
    spark = chunks.sparkSession
    keys = {name: F.col(name) for name in ("doc_id", "start", "length")}
    colocation = Colocation(
        "lot", min(shuffle_parallelism(spark), MAX_BUCKETS), n_lanes="1"
    )
    nested = nest_columns(chunks, piece=F.monotonically_increasing_id(), **keys)
    folder = new_scratch_path(spark, "packing")
    colocation.write_in_place(
        nested.selectExpr("*", f"piece >> {_BUCKET_BITS} AS lot"), f"{folder}/pieces"
    )
    staged = read_colocated(spark, f"{folder}/pieces")
    # Clip lengths to [0, window + 1] to bound the size of the collected histogram.
    clipped_length = F.expr(f"least(greatest(length, 0), {window + 1})")
    strategies = plan_packing(
        dict(staged.groupBy(clipped_length).count().collect()), window
    )

    indexed = with_group_index(staged.drop("row"), "length", ["doc_id", "start"])
    assignments = (
        indexed.join(F.broadcast(_build_assignment_runs(spark, strategies)), "length")
        .where("number >= first_number AND number < end_number")
        .selectExpr(
            "lot",
            "piece",
            "first_sequence + (number - first_number) div per_sequence AS sequence_id",
            "first_offset + (number - first_number) % per_sequence * length AS offset",
        )
    )
    sorted_assignments = F.sort_array(
        F.collect_list(F.struct("piece", "sequence_id", "offset"))
    )
    by_bucket = assignments.groupBy("lot").agg(sorted_assignments.alias("own"))
    colocation.write_dimension(
        by_bucket.select("lot", "own.sequence_id", "own.offset"), f"{folder}/places"
    )
    joined = colocation.join(staged, read_colocated(spark, f"{folder}/places"))
    assignment_cols = {
        name: F.expr(f"{name}[piece % {2**_BUCKET_BITS}]")
        for name in ("sequence_id", "offset")
    }
    return unnest_columns(joined.withColumns(assignment_cols), *assignment_cols)


def assemble_sequences(
    packed_chunks: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``window``, ``n_tokens`` and ``pieces``.

    ``pieces`` records where each document begins, for attention masks and position ids, along with
    the chunks' other columns. Token ids keep their byte width, which ``pad_id`` must fit. All chunks
    are included, even duplicates and those with a null id. Empty input produces no sequences.
    """
    other_columns = packed_chunks.drop("sequence_id", "offset").columns
    chunk_struct = F.struct("offset", *map(quoted, other_columns))
    grouped = (
        packed_chunks.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.collect_list(chunk_struct).alias("pieces"),
        )
        .withColumn(
            "pieces", F.expr("array_sort(pieces, (a, b) -> int(a.offset - b.offset))")
        )
        .withColumn("ids", F.array_join(F.col("pieces.ids").cast("array<string>"), ""))
    )
    id_bytes = F.expr("int(octet_length(ids) div n_tokens)")
    padding = F.lit(pad_id.to_bytes(4, "little")).substr(F.lit(1), id_bytes)
    return grouped.select(
        "sequence_id",
        F.rpad(grouped.ids.cast("binary"), id_bytes * window, padding).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def unpack_sequences(sequences: DataFrame, window: int) -> DataFrame:
    """Explode the output of ``assemble_sequences`` into chunks, each with its slice of ``ids``."""
    chunks = sequences.select("sequence_id", "ids", F.inline("pieces"))
    id_bytes = f"(length(ids) div {window})"
    slice_sql = (
        f"substring(ids, int(offset * {id_bytes}) + 1, int(length * {id_bytes}))"
    )
    return chunks.withColumn("ids", F.expr(slice_sql))


def _build_assignment_runs(
    spark: SparkSession, strategies: Sequence[PackingStrategy]
) -> DataFrame:
    """Return the range of chunk indices for each strategy and length, placing longer chunks first.

    Each strategy exhausts either a combination or all but the last few chunks of a length, so the
    size of this table scales with the window rather than the data.
    """
    runs, n_assigned, n_sequences = [], Counter(), 0
    for strategy in strategies:
        offset = 0
        for length, count in sorted(strategy.pieces.items(), reverse=True):
            end = n_assigned[length] + count * strategy.repeats
            runs.append((length, n_assigned[length], end, n_sequences, count, offset))
            n_assigned[length] = end
            offset += count * length
        n_sequences += strategy.repeats
    columns = np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_RUN_COLUMNS))
