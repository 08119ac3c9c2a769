"""Tokenize documents and split the token ids into chunks that fit a context window.

Most words in a corpus are repeats. If the tokenizer encodes words independently, each worker
encodes a distinct word once, caches the ids, and reassembles texts with vectorized operations.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from halfstar.functions.runs import (
    counts_to_offsets,
    counts_to_run_indices,
    concat_ranges,
    sums,
)
from halfstar.llm.words import dictionary_encode_words, iter_text_batches

_BATCH_BYTES = 4 * 2**20
_REMEMBERED_BYTES = 48 * 2**20
_WORDS_PER_CALL = 128
_CHUNK_SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, ids binary"
_WORD_CACHE_SCHEMA = pa.schema(
    {"word": pa.large_string(), "ids": pa.list_(pa.uint32())}
)
# Pipeline steps that never look across whitespace, and steps that discard it.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WHITESPACE_PRE_TOKENIZERS = ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
_WORD_LOCAL_PRE_TOKENIZERS = ("ByteLevel", "Digits", "Punctuation", "Split")
# A regex alternative that cannot match whitespace: a contraction or a non-space character class.
_NON_WHITESPACE_PATTERN = re.compile(
    r"'[a-z]+|(\\p\{[LMN]\}|\[(\^\\s)?(\\p\{[LMN]\})+\])\+?"
)


class CachingEncoder:
    """A tokenizer wrapper with a size-bounded cache of encoded words."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.known = _WORD_CACHE_SCHEMA.empty_table()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def goes_by_words(self) -> bool:
        """Whether the definition guarantees that a text's ids are its words' ids concatenated."""
        config = json.loads(self.definition)
        first, *rest = _get_pipeline_steps(
            config.get("pre_tokenizer"), "pretokenizers"
        ) or [{"type": None}]
        return (
            all(
                step in _LOCAL_NORMALIZERS
                for step in _get_pipeline_steps(config.get("normalizer"), "normalizers")
            )
            and _discards_whitespace(first)
            and all(step["type"] in _WORD_LOCAL_PRE_TOKENIZERS for step in rest)
            and all(map(_is_whitespace_independent, config.get("added_tokens") or ()))
            and not config["model"].get("dropout")
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.goes_by_words:
            ids_per_text = [
                np.array(self._ids(text), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), np.array(
                [len(ids) for ids in ids_per_text]
            )
        words, word_indices, offsets = dictionary_encode_words(texts)
        ids_per_word = self._recall(words).take(word_indices)
        return ids_per_word.flatten().to_numpy(), sums(
            ids_per_word.value_lengths().to_numpy(), offsets
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _recall(self, words: pa.Array) -> pa.ListArray:
        # Frequent words tend to be cached early, so evict the newer half.
        if self.known.nbytes > _REMEMBERED_BYTES:
            batches = self.known.to_batches()
            self.known = pa.Table.from_batches(
                batches[: len(batches) // 2], self.known.schema
            )
        word_indices = (
            pc.index_in(self.known["word"], value_set=words).fill_null(-1).to_numpy()
        )
        cache_rows = np.full(len(words), -1)
        cache_rows[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
        uncached_words = words.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self.known) + np.arange(len(uncached_words))
        new_entries = pa.table(
            [uncached_words, self._learn(uncached_words)], schema=self.known.schema
        )
        self.known = pa.concat_tables([self.known, new_entries])
        return self.known["ids"].take(cache_rows).combine_chunks()

    def _learn(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, mapping each token back to its word by start offset."""
        ids, counts = [], [np.zeros(0, np.int64)]
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL].to_pylist()
            encoding = self.tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_ends = np.cumsum([len(word) + 1 for word in batch])
            word_indices = np.searchsorted(
                word_ends, [start for start, _ in encoding.offsets], side="right"
            )
            counts.append(np.bincount(word_indices, minlength=len(batch)))
            ids.append(np.array(encoding.ids, np.uint32))
        flat_ids = np.concatenate([np.zeros(0, np.uint32), *ids])
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.concatenate(counts)).astype(np.int32), flat_ids
        )


def tokenize_to_chunks(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window_size: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split it every ``window_size`` ids.

    Each chunk has a ``doc_id``, its ``start`` and ``length`` within the document, an ``ids_crc32``
    checksum, the document's ``doc_tokens``, and the ``ids`` as little-endian unsigned integers:
    16-bit if all ids fit, otherwise 32-bit. A null or empty text yields only ``eos_id``. Every row
    is encoded regardless of its id. The tokenizer file only needs to exist on the driver.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    max_id = max(eos_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_dtype = "<u2" if max_id < 2**16 else "<u4"
    # Broadcast only plain values, since this package may not be installed on executors. Workers
    # reuse the dict across tasks, which preserves the encoder stored in it and its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_state.value.setdefault(
            "encoder", CachingEncoder(broadcast_state.value["definition"])
        )
        for batch in filter(len, batches):
            doc_ids = batch["doc_id"]
            for texts in iter_text_batches(batch["text"], _BATCH_BYTES):
                ids, counts = encoder.encode(texts)
                ids_with_eos = np.insert(
                    ids.astype(id_dtype), np.cumsum(counts), eos_id
                )
                yield _split_into_chunks(
                    doc_ids[: len(texts)], ids_with_eos, counts + 1, window_size
                )
                doc_ids = doc_ids[len(texts) :]
                # Arrow would otherwise hold freed memory, on top of the tokenizer, until the worker exits.
                pa.default_memory_pool().release_unused()

    texts = docs.selectExpr("doc_id", "string(text) AS text")
    return texts.mapInArrow(
        tokenize_partition, f"doc_id {texts.dtypes[0][1]}, {_CHUNK_SCHEMA}"
    )


def ids_checksum(ids: Column | str = "ids", length: Column | str = "length") -> Column:
    """Compute the CRC-32 of a chunk's ids as 32-bit integers, regardless of their stored width."""
    return F.arrow_udf(_compute_checksums, "long")(ids, length)


def _compute_checksums(ids: pa.Array, lengths: pa.Array) -> pa.Array:
    buffers = (chunk.as_buffer() for chunk in ids)
    id_arrays = (
        np.frombuffer(buffer, f"<u{len(buffer) // length}")
        for buffer, length in zip(buffers, lengths.to_pylist(), strict=True)
    )
    return pa.array(
        [zlib.crc32(chunk_ids.astype("<u4")) for chunk_ids in id_arrays], pa.int64()
    )


def _get_pipeline_steps(
    part: dict[str, Any] | None, steps_key: str
) -> list[dict[str, Any]]:
    return part.get(steps_key, [part]) if part else []


def _discards_whitespace(step: dict[str, Any]) -> bool:
    if step["type"] != "Split":
        return step["type"] in _WHITESPACE_PRE_TOKENIZERS
    keeps_only_matches = step["behavior"] == "Removed" and step["invert"]
    alternatives = step["pattern"].get("Regex", "").split("|")
    return keeps_only_matches and all(
        map(_NON_WHITESPACE_PATTERN.fullmatch, alternatives)
    )


def _is_whitespace_independent(token: dict[str, Any]) -> bool:
    return not (
        token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
    )


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, window_size: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_lengths // window_size)
    doc_indices = counts_to_run_indices(n_chunks)
    starts = window_size * concat_ranges(0, n_chunks)
    lengths = np.minimum(doc_lengths[doc_indices] - starts, window_size)
    buffers = map(
        pa.py_buffer, (counts_to_offsets(ids.itemsize * lengths).astype(np.int32), ids)
    )
    packed_ids = pa.Array.from_buffers(pa.binary(), len(lengths), [None, *buffers])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids_crc32": _compute_checksums(packed_ids, pa.array(lengths)),
            "doc_tokens": doc_lengths[doc_indices],
            "ids": packed_ids,
        }
    )
