"""Split CSV files at record boundaries so that large files can be read in parallel.

Quoted fields may contain line breaks, so a task that starts mid-file cannot tell where a record
begins. At the start of a line, however, the parser is either inside or outside quotes. The first
pass scans each byte range under both assumptions, recording the final quote state and the offset of
the first record for each. A prefix scan over these summaries resolves the actual initial state of
every range. The second pass then reads between the resolved record boundaries.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator
from typing import Any, BinaryIO

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.lookup import KeyedTable
from halfstar.sources.ranges import (
    CHUNK_SIZE,
    InputFiles,
    repartition_work_items,
    flat_map_files,
)

_FILE_COLUMNS = ("file_name", "path", "size")
_RANGE_KEYS = ("file_name", "start")
_SUMMARY_SCHEMA = (
    "file_name string, path string, size bigint, start bigint,"
    " ends_quoted array<int>, first_record array<bigint>"
)
_CHUNK_SCHEMA = "file_name string, place bigint, text string"


def read_record_chunks(input_files: InputFiles) -> DataFrame:
    """Read all files as ``text`` chunks of complete records, with the byte offset in ``place``."""
    chunks_df = flat_map_files(input_files.loaded, _read_whole_records, _CHUNK_SCHEMA)
    if input_files.ranged is None:
        return chunks_df
    range_bytes = input_files.range_bytes
    starts_sql = (
        f"explode(sequence(0L, greatest(size - 1, 0L), {range_bytes}L)) AS start"
    )
    ranges_df = input_files.ranged.selectExpr("*", starts_sql).withColumn(
        "stop", F.col("start") + range_bytes
    )
    ranges = KeyedTable.compute(ranges_df, _RANGE_KEYS)
    if not ranges.n_rows:
        return chunks_df
    summaries_df = flat_map_files(
        repartition_work_items(ranges), _summarise_range, _SUMMARY_SCHEMA
    )
    spans = KeyedTable.compute(_resolve_record_spans(summaries_df), _RANGE_KEYS)
    return chunks_df.union(
        flat_map_files(
            repartition_work_items(spans), _read_whole_records, _CHUNK_SCHEMA
        )
    )


def find_record_ends(lines: bytes, in_quotes: bool) -> tuple[np.ndarray, bool]:
    """Return the record end offsets in a block of complete lines, and whether it ends in quotes.

    Only odd-length runs of quotes affect the state. At the start of a field, such a run toggles it.
    Elsewhere the run is a closing quote or literal text, so it resets the state to unquoted.
    """
    data = np.frombuffer(b"\n" + lines, np.uint8)
    run_edges = np.flatnonzero(np.diff(data == ord('"'), append=False))
    before_odd_runs = run_edges[0::2][np.diff(run_edges)[0::2] % 2 == 1]
    at_field_start = (data[before_odd_runs] == ord(",")) | (
        data[before_odd_runs] == ord("\n")
    )
    toggles = np.concatenate([[False, in_quotes], at_field_start])
    n_toggles = np.cumsum(toggles)
    is_quoted = (
        n_toggles - np.maximum.accumulate(np.where(toggles, 0, n_toggles))
    ) % 2 == 1
    line_ends = np.flatnonzero(data == ord("\n"))[1:]
    return line_ends[~is_quoted[np.searchsorted(before_odd_runs, line_ends) + 1]], bool(
        is_quoted[-1]
    )


def _resolve_record_spans(summaries_df: DataFrame) -> DataFrame:
    """Resolve record-aligned byte spans with a prefix scan over the range summaries.

    A range preserves the quote state, flips it, or resets it to a fixed value. The initial state of
    a range is therefore the parity of the flips since the last reset. Each window partition holds
    just one small row per range of a single file.
    """
    file_window = Window.partitionBy("file_name").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_unquoted = F.col("ends_quoted")[0]
    end_if_quoted = F.col("ends_quoted")[1]
    flips_df = summaries_df.withColumn(
        "flips", F.coalesce(F.sum(end_if_unquoted).over(preceding_window), F.lit(0))
    )
    flips_at_reset = F.max(
        F.when(end_if_unquoted == end_if_quoted, F.col("flips"))
    ).over(preceding_window)
    in_quotes = ((F.col("flips") - F.coalesce(flips_at_reset, F.lit(0))) % 2).cast(
        "int"
    )
    starts_df = flips_df.withColumn("first", F.col("first_record")[in_quotes]).where(
        "first IS NOT NULL"
    )
    stop = F.coalesce(F.lead("first").over(file_window), "size")
    return starts_df.withColumn("stop", stop).selectExpr(
        *_FILE_COLUMNS, "first AS start", "stop"
    )


def _summarise_range(
    stream: BinaryIO, start: int, stop: int
) -> Iterator[dict[str, Any]]:
    """Summarise the lines that begin in a range for both initial states: unquoted and quoted."""
    if start:
        stream.seek(start - 1)
        if not stream.readline(stop - start).endswith(b"\n"):
            return
    states, first_record = [False, True], [stream.tell(), None]
    for offset, lines in _read_line_blocks(stream, stop):
        scans = {
            state: find_record_ends(_mask_bom(lines, offset), state)
            for state in set(states)
        }
        record_ends, _ = scans[states[1]]
        if first_record[1] is None and len(record_ends):
            first_record[1] = offset + int(record_ends[0])
        states = [scans[state][1] for state in states]
    yield {
        "start": start,
        "ends_quoted": list(map(int, states)),
        "first_record": first_record,
    }


def _read_whole_records(
    stream: BinaryIO, start: int = 0, stop: int | None = None
) -> Iterator[dict[str, Any]]:
    """Yield the text between two record boundaries as chunks of complete records."""
    stop = stream.seek(0, io.SEEK_END) if stop is None else stop
    stream.seek(start)
    pending, in_quotes = [], False
    for offset, lines in _read_line_blocks(stream, stop):
        if offset + len(lines) >= stop:
            record_ends = [len(lines)]
        else:
            record_ends, in_quotes = find_record_ends(
                _mask_bom(lines, offset), in_quotes
            )
        if not len(record_ends):
            pending.append(lines)
            continue
        end = int(record_ends[-1])
        chunk = b"".join([*pending, lines[:end]])
        yield {
            "place": start,
            "text": chunk.decode("utf-8" if start else "utf-8-sig", "replace"),
        }
        start, pending = offset + end, [lines[end:]]


def _read_line_blocks(stream: BinaryIO, stop: int) -> Iterator[tuple[int, bytes]]:
    """Yield ``(byte offset, block)`` pairs covering the lines that begin before ``stop``."""
    while (offset := stream.tell()) < stop and (
        block := stream.read(min(stop - offset, CHUNK_SIZE))
    ):
        yield offset, block if block.endswith(b"\n") else block + stream.readline()


def _mask_bom(lines: bytes, offset: int) -> bytes:
    """Replace a leading BOM with delimiters so it is not scanned as part of the first field."""
    if offset == 0 and lines.startswith(codecs.BOM_UTF8):
        return lines.replace(codecs.BOM_UTF8, b"," * len(codecs.BOM_UTF8), 1)
    return lines
