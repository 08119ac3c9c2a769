"""Read the rating and movie members from a folder of zip archives, decompressing each once.

For a large archive, one task reads only the central directory. Each requested member is then
fetched by byte range and decompressed in its own task; small adjacent members are batched into one.
Lines are emitted in chunks, which are repartitioned across the cluster for parsing.

An archive is marked corrupt only because of its contents. Storage errors fail the task instead.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.staging import stage
from halfstar.session import shuffle_parallelism
from halfstar.sources.ranges import (
    CHUNK_SIZE,
    InputFiles,
    file_id,
    repartition_work_items,
    flat_map_files,
)

RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"
WANTED_MEMBERS = (RATINGS_MEMBER, MOVIES_MEMBER)

Row = dict[str, Any]

# Raised by zipfile and its codecs for truncated, corrupt, encrypted or unsupported archives.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# Local file header fields: signature, flags, file name length and extra field length.
_LOCAL_HEADER_FORMAT = "<4s2xH18x2H"
_LOCAL_SIGNATURE = b"PK\x03\x04"
_UTF8_FLAG = 0x800
_ENCRYPTED_OR_PATCHED_FLAGS = 0x61

_ENTRY_SCHEMA = (
    "member string, stored_name string, method int, flags int, checksum bigint,"
    " start bigint, stop bigint, packed_bytes bigint, n_bytes bigint"
)
_MEMBER_BATCH_SCHEMA = f"file_name string, path string, size bigint, lot int, entries array<struct<{_ENTRY_SCHEMA}>>"
_CHUNK_SCHEMA = (
    "file_name string, member string, place bigint, text string, reason string"
)


@dataclass(frozen=True)
class UnpackedArchives:
    """The result of reading a folder of archives.

    ``lines`` has ``archive_id``, ``file_name``, ``member``, ``line_no`` and ``line``. ``damaged``
    has ``archive_id``, ``file_name`` and ``reason`` for corrupt archives, which yield no lines.
    ``unclear`` has the same columns for archives with an ambiguous id, which can only be
    distinguished by ``file_name``.
    """

    lines: DataFrame
    damaged: DataFrame
    unclear: DataFrame

    def lines_of(self, member: str) -> DataFrame:
        """Return the lines of all members with this base name, in any folder of an archive."""
        return self.lines.where(F.substring_index("member", "/", -1) == member)


def read_archives(
    spark: SparkSession, folder: str, names: Sequence[str] = WANTED_MEMBERS
) -> UnpackedArchives:
    """Extract the members matching ``names`` from every archive under a folder, recursively.

    An archive's id is the number in its file name. If members share a full path, the last is used.
    """
    input_files = InputFiles.list(spark, folder, ".zip")
    decompressed = decompress_members(input_files, names).select(
        file_id().alias("archive_id"), "*"
    )
    chunks = stage(
        decompressed.repartition(
            shuffle_parallelism(spark), "file_name", "member", "place"
        )
    )
    errors_by_archive = chunks.where("reason IS NOT NULL").groupBy(
        "archive_id", "file_name"
    )
    corrupt_archives = KeyedTable.compute(
        errors_by_archive.agg(F.min("reason").alias("reason")), ["file_name"]
    )
    # Corruption may only be detected at the end of a member, after earlier chunks were emitted.
    valid_chunks = lookup(chunks, corrupt_archives.select(), how="left_anti")
    lines = valid_chunks.select(
        "*", F.posexplode(F.split("text", "\n")).alias("step", "line")
    ).selectExpr("archive_id", "file_name", "member", "place + step AS line_no", "line")
    return UnpackedArchives(
        lines, corrupt_archives.frame, input_files.unclear_ids("archive_id")
    )


def decompress_members(
    input_files: InputFiles, names: Sequence[str] = WANTED_MEMBERS
) -> DataFrame:
    """Return chunks of whole lines with their first line number, and a ``reason`` row per error."""
    chunks = flat_map_files(
        input_files.loaded, partial(_unpack_archive, names), _CHUNK_SCHEMA
    )
    if input_files.ranged is None:
        return chunks
    plan_batches = partial(_batch_members, names, input_files.range_bytes)
    batches_df = flat_map_files(
        input_files.ranged, plan_batches, f"{_MEMBER_BATCH_SCHEMA}, reason string"
    )
    batches = KeyedTable.compute(batches_df, ["file_name", "lot"])
    if not batches.n_rows:
        return chunks
    return chunks.union(
        flat_map_files(
            repartition_work_items(batches).drop("lot"),
            _unpack_member_batch,
            _CHUNK_SCHEMA,
        )
    )


def list_members(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive ``member`` with its ``packed_bytes`` and ``n_bytes``, without decompressing.

    An archive whose central directory cannot be read yields a single row with the ``reason``.
    """
    schema = f"file_name string, {_ENTRY_SCHEMA}, reason string"
    entries = InputFiles.list(spark, folder, ".zip").read_whole(
        _read_zip_directory, schema
    )
    return entries.select(
        file_id().alias("archive_id"),
        "file_name",
        "member",
        "packed_bytes",
        "n_bytes",
        "reason",
    )


def _read_zip_directory(stream: BinaryIO) -> list[Row]:
    """Return the central directory entries sorted by byte offset, or a single error row."""
    try:
        archive = zipfile.ZipFile(stream)
        offsets = sorted(
            {archive.start_dir, *(info.header_offset for info in archive.infolist())}
        )
        latest_by_name = {info.filename: info for info in archive.infolist()}
        return sorted(
            (_build_entry(info, offsets) for info in latest_by_name.values()),
            key=lambda e: e["start"],
        )
    except _CORRUPTION_ERRORS as error:
        return [_error_row(error)]


def _build_entry(info: zipfile.ZipInfo, offsets: Sequence[int]) -> Row:
    """Build a member's entry, with ``stop`` at the next offset and values clamped to fit a bigint."""
    next_index = min(bisect_right(offsets, info.header_offset), len(offsets) - 1)
    bigint_fields = {
        "start": info.header_offset,
        "stop": offsets[next_index],
        "packed_bytes": info.compress_size,
        "n_bytes": info.file_size,
    }
    return {
        "member": info.filename,
        "stored_name": info.orig_filename,
        "method": info.compress_type,
        "flags": info.flag_bits,
        "checksum": info.CRC,
        **{name: min(max(value, -1), 2**62) for name, value in bigint_fields.items()},
    }


def _batch_members(
    names: Sequence[str], lot_bytes: float, stream: BinaryIO
) -> Iterator[Row]:
    """Yield the requested members in batches of up to ``lot_bytes``; larger ones get their own."""
    batches, batch_bytes = [], 0
    for entry in _read_zip_directory(stream):
        if "reason" in entry:
            yield {"lot": 0, "entries": [], **entry}
        elif entry["member"].rpartition("/")[2] in names:
            n_bytes = entry["stop"] - entry["start"]
            if not batches or batch_bytes + n_bytes > lot_bytes:
                batches.append([])
                batch_bytes = 0
            batches[-1].append(entry)
            batch_bytes += n_bytes
    yield from (
        {"lot": i, "entries": entries, "reason": None}
        for i, entries in enumerate(batches)
    )


def _unpack_archive(names: Sequence[str], stream: BinaryIO) -> Iterator[Row]:
    for batch in _batch_members(names, float("inf"), stream):
        yield from _unpack_member_batch(stream, batch["entries"], batch["reason"])


def _unpack_member_batch(
    stream: BinaryIO, entries: Sequence[Row], reason: str | None
) -> Iterator[Row]:
    if reason:
        yield {"reason": reason}
    for entry in entries:
        try:
            with io.TextIOWrapper(
                _open_member(stream, entry), "utf-8", errors="replace"
            ) as reader:
                first_line_no = 1
                while lines := reader.readlines(CHUNK_SIZE):
                    chunk_text = "".join(lines).removesuffix("\n")
                    yield {
                        "member": entry["member"],
                        "place": first_line_no,
                        "text": chunk_text,
                    }
                    first_line_no += len(lines)
        except _CORRUPTION_ERRORS as error:
            yield _error_row(error)


def _open_member(stream: BinaryIO, entry: Row) -> BinaryIO:
    """Open a decompressing stream without reading the central directory. CRC is checked at EOF."""
    name = entry["stored_name"]
    if not 0 <= entry["start"] < stream.seek(0, io.SEEK_END):
        raise zipfile.BadZipFile(f"{name!r} lies outside the file")
    stream.seek(entry["start"])
    header = stream.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
    signature, flags, name_length, extra_length = struct.unpack(
        _LOCAL_HEADER_FORMAT, header
    )
    header_name = stream.read(name_length).decode(
        "utf-8" if flags & _UTF8_FLAG else "cp437"
    )
    if signature != _LOCAL_SIGNATURE or header_name != name:
        raise zipfile.BadZipFile(f"{name!r} is not where the directory says")
    if stream.seek(extra_length, io.SEEK_CUR) + entry["packed_bytes"] > entry["stop"]:
        raise zipfile.BadZipFile(f"{name!r} overlaps what follows it")
    if entry["flags"] & _ENCRYPTED_OR_PATCHED_FLAGS:
        raise zipfile.BadZipFile(f"{name!r} is encrypted or patched")
    info = zipfile.ZipInfo(name)
    info.compress_type, info.CRC = entry["method"], entry["checksum"]
    info.compress_size, info.file_size = entry["packed_bytes"], entry["n_bytes"]
    return zipfile.ZipExtFile(stream, "r", info)


def _error_row(error: Exception) -> Row:
    return {"reason": f"{type(error).__name__}: {error}"}
