"""Bulk text tokenization with safe split boundaries, size-balanced batches and a chunk cache.

A *safe boundary* lies between a non-whitespace character and a following space or line feed.
Tokenizers that split on whitespace never merge across one, and tokenize the text after it
independently of the text before it. The *chunks* between boundaries are mostly single words, so
each distinct chunk is encoded once and repeats are resolved with Arrow lookups.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadcast.llm.runtime import batch_by_size

BATCH_BYTES = 2**22
CHUNK_CACHE_SIZE = 2**20
# Operators return token IDs packed in a binary column, in the format that trainers memory-map.
ID_DTYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.list_(pa.int32())
_MAX_CACHED_CHUNK_BYTES = 48
_CHUNKS_PER_CALL = 4096
_WHITE_SPACE = [char.encode() for char in map(chr, range(0x3001)) if char.isspace()]
# The two common pre-tokenizer patterns: the first keeps whitespace and the second drops it.
_SPACED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class PreTokenizerRule(NamedTuple):
    """The regex and casing equivalent to preprocessing ``steps`` that respect safe boundaries."""

    pattern: str
    lower_case: bool
    steps: tuple[Mapping, ...]


_PRE_TOKENIZER_RULES = (
    PreTokenizerRule(
        _SPACED_WORD_PATTERN,
        False,
        ({"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},),
    ),
    PreTokenizerRule(
        _BARE_WORD_PATTERN,
        True,
        (
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
            {
                "pattern": {"Regex": _BARE_WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ),
    ),
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Resolve a tokenizer file in ``folder`` or ``TOKENIZER_DIR``. Every executor must have it."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def get_preprocessing_steps(config: Mapping) -> list[Mapping]:
    """Return a tokenizer config's normalizers followed by its pre-tokenizers, as a flat list."""

    def flatten(step: Mapping | None) -> list[Mapping]:
        if step and step["type"] == "Sequence":
            children = step.get("normalizers") or step.get("pretokenizers") or []
            return [leaf for child in children for leaf in flatten(child)]
        return [step] if step else []

    return flatten(config["normalizer"]) + flatten(config["pre_tokenizer"])


def match_pre_tokenizer_rule(config: Mapping) -> PreTokenizerRule | None:
    """Return the known rule matching ``config``, or None if no boundary can be assumed safe."""
    for token in config["added_tokens"]:
        if token["rstrip"] or any(map(str.isspace, token["content"])):
            return None
    steps = get_preprocessing_steps(config)
    for rule in _PRE_TOKENIZER_RULES:
        matches = (
            expected.items() <= step.items()
            for expected, step in zip(rule.steps, steps)
        )
        if len(steps) == len(rule.steps) and all(matches):
            return rule
    return None


def find_safe_boundaries(text: bytes) -> np.ndarray:
    """Return the byte offsets of all safe boundaries in UTF-8 text."""
    max_width = max(map(len, _WHITE_SPACE))
    data = np.frombuffer(b" " * max_width + text, np.uint8)
    offsets = np.flatnonzero(
        (data[max_width:] == ord(" ")) | (data[max_width:] == ord("\n"))
    )
    preceding = np.zeros(len(offsets), np.int32)
    follows_space = np.zeros(len(offsets), bool)
    for width in range(1, max_width + 1):
        preceding |= data[max_width - width :][offsets].astype(np.int32) << 8 * (
            width - 1
        )
        spaces = [
            int.from_bytes(space, "big")
            for space in _WHITE_SPACE
            if len(space) == width
        ]
        follows_space |= np.isin(preceding, spaces)
    return offsets[~follows_space]


def iter_balanced_batches(
    texts: Sequence[bytes], batch_bytes: int, splittable: bool = True
) -> Iterator[list[tuple[int, bytes]]]:
    """Yield batches of about ``batch_bytes`` as (text index, segment) pairs, in input order.

    If ``splittable``, long texts are split at the first safe boundary after each quarter batch.
    """
    step = max(1, batch_bytes // 4)

    def iter_segments() -> Iterator[tuple[int, bytes]]:
        for text_idx, text in enumerate(texts):
            splits = []
            if splittable and len(text) > step:
                offsets = find_safe_boundaries(text)
                splits = offsets[np.diff(offsets // step, prepend=0) > 0].tolist()
            for start, end in zip([0, *splits], [*splits, len(text)]):
                yield text_idx, text[start:end]

    return batch_by_size(
        iter_segments(), lambda segment: len(segment[1]) + 1, batch_bytes
    )


class BulkEncoder:
    """Encodes UTF-8 texts, passing each distinct chunk to ``encode_chunks`` roughly once.

    Caches the token IDs of up to ``capacity`` chunks and evicts the least frequently used when
    full. If ``splittable`` is false, each text is treated as a single chunk.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], pa.ListArray],
        splittable: bool,
        capacity: int = CHUNK_CACHE_SIZE,
    ):
        self._encode_chunks = encode_chunks
        self._splittable = splittable
        self._capacity = capacity
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], _ID_LIST_TYPE)
        self._uses = np.zeros(0, np.int32)

    def count(
        self, texts: Sequence[bytes], batch_bytes: int = BATCH_BYTES
    ) -> np.ndarray:
        """Return the token count of each text without assembling its token IDs."""
        counts = np.zeros(len(texts), np.int64)
        for text_idx, lengths, _, _ in self._batches(texts, batch_bytes):
            np.add.at(counts, text_idx, lengths)
        return counts

    def encode(
        self, texts: Sequence[bytes], batch_bytes: int = BATCH_BYTES
    ) -> pa.ListArray:
        """Return the token IDs of each text."""
        counts = np.zeros(len(texts) + 1, np.int64)
        parts = [pa.array([], pa.int32())]
        for text_idx, lengths, ids, chunk_idx in self._batches(texts, batch_bytes):
            np.add.at(counts[1:], text_idx, lengths)
            parts.append(ids.take(chunk_idx).flatten())
        return pa.ListArray.from_arrays(np.cumsum(counts), pa.concat_arrays(parts))

    def _batches(self, texts: Sequence[bytes], batch_bytes: int) -> Iterator[tuple]:
        """Encode the texts batch by batch.

        Each tuple holds the text index of each segment, the token count of each segment, the
        token IDs of the distinct chunks, and the dictionary index of each chunk in input order.
        """
        for batch in iter_balanced_batches(texts, batch_bytes, self._splittable):
            text_idx, segments = zip(*batch)
            data = b"".join(segments)
            ends = np.cumsum([0, *map(len, segments)])
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[ends] = True
            if self._splittable:
                is_boundary[find_safe_boundaries(data)] = True
            offsets = np.flatnonzero(is_boundary).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            chunks = pa.Array.from_buffers(
                pa.binary(), len(offsets) - 1, buffers
            ).dictionary_encode()
            ids = self._ids_of(chunks.dictionary)
            chunk_idx = chunks.indices.to_numpy()
            token_offsets = np.append(
                0, np.cumsum(ids.value_lengths().to_numpy()[chunk_idx])
            )
            yield list(text_idx), np.diff(
                token_offsets[np.searchsorted(offsets, ends)]
            ), ids, chunk_idx

    def _ids_of(self, distinct_chunks: pa.BinaryArray) -> pa.ListArray:
        input_idx = pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        self._uses[hits] += 1
        result_idx = np.full(len(distinct_chunks), -1)
        result_idx[input_idx[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(result_idx < 0)
        result_idx[misses] = len(hits) + np.arange(len(misses))

        uncached = distinct_chunks.take(misses)
        parts = [self._ids.take(hits)]
        for start in range(0, len(uncached), _CHUNKS_PER_CALL):
            batch = uncached.slice(start, _CHUNKS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            parts.append(
                self._encode_chunks([chunk.decode(errors="replace") for chunk in batch])
            )
        ids = pa.concat_arrays(parts)
        self._remember(uncached, ids.slice(len(hits)))
        return ids.take(result_idx)

    def _remember(self, chunks: pa.BinaryArray, ids: pa.ListArray) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(chunks).to_numpy() <= _MAX_CACHED_CHUNK_BYTES
        )
        chunks = pa.concat_arrays([self._chunks, chunks.take(cacheable)])
        ids = pa.concat_arrays([self._ids, ids.take(cacheable)])
        uses = np.append(self._uses, np.ones(len(cacheable), np.int32))
        if len(uses) > self._capacity:
            top_idx = np.sort(
                np.argsort(-uses, kind="stable")[: self._capacity * 3 // 4]
            )
            chunks = chunks.take(top_idx)
            ids = ids.take(top_idx)
            uses = (uses[top_idx] + 1) // 2
        self._chunks, self._ids, self._uses = chunks, ids, uses


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled."""
    # Spark gives each task one core, so the library must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _load_tokenizer_backend(
    path: str,
) -> tuple[Callable[[list[str]], list[list[int]]], bool]:
    """Return the tokenizer library's batch encode function and whether texts can be split."""
    if path.endswith(".model"):
        return (
            partial(SentencePieceProcessor(model_file=path).encode, num_threads=1),
            False,
        )
    tokenizer = load_tokenizer(path)

    def encode(chunks: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        ]

    return encode, match_pre_tokenizer_rule(json.loads(tokenizer.to_str())) is not None


def create_library_encoder(path: str) -> BulkEncoder:
    """Create an encoder for a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file."""
    encode, splittable = _load_tokenizer_backend(path)
    return BulkEncoder(
        lambda chunks: pa.array(encode(chunks), _ID_LIST_TYPE), splittable
    )


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each run of IDs between consecutive ``offsets`` into a binary value of ``ID_DTYPE``."""
    byte_offsets = pa.array(
        offsets.astype(np.int64) * ID_DTYPE.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(ids.astype(ID_DTYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def ids_as_array(packed_ids: Column | str) -> Column:
    """Unpack a binary column of token IDs into integer arrays for inspection in SQL."""

    def convert(values: pa.Array) -> pa.Array:
        id_arrays = (
            np.frombuffer(value or b"", ID_DTYPE) for value in values.to_pylist()
        )
        return pa.array([ids.astype(np.int32) for ids in id_arrays], _ID_LIST_TYPE)

    return arrow_udf(convert, "ARRAY<INT>")(packed_ids)
