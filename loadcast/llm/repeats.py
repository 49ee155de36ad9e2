"""Exact substring deduplication using a suffix array (Lee et al., 2022).

Suffix sorting costs far more per byte than reading, so text that cannot contain a repeat is
filtered out first. Each window of ``min_bytes`` has an *anchor* (a minimizer): the minimum hash of
its shorter substrings. Equal windows have equal anchors, so a window with a unique anchor is
unique. The remaining windows form *candidate spans*, whose suffixes are sorted together by
``suffix_array``; identical candidates are deduplicated and counted. Removal is always decided by
comparing bytes, so a hash collision can only add a candidate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loadcast.functions.expressions import let
from loadcast.llm.integer_arrays import pack, find_true_runs, unpack
from loadcast.llm.ranking import Ranker
from loadcast.llm.runtime import ScratchStore, batch_by_size, map_rows, settle_worker
from loadcast.llm.suffix_array import repeated_prefixes, sample_period
from loadcast.llm.text import to_keyed_rows, row_key, utf8_bytes

# Number of records that one task sorts at a time.
BLOCK_SIZE = 2**20

_BLOCK_GROWTH_THRESHOLD = 4096
# A bucket holds about one block of 8-byte anchors, or the same number of bytes of text.
_TEXT_BLOCKS_PER_BUCKET = 8
_HASH_BASE = 0x9E3779B97F4A7C15
_ANCHOR_BITS = 47
_WINDOW_BATCH_SIZE = 2**16
_OWNER_OVERHEAD = 16
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def find_repeated_spans(
    texts: DataFrame, min_bytes: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each ``key`` whose binary ``text`` contains repeats, with the repeated ``spans``.

    Spans are sorted byte ranges that are neither overlapping nor adjacent. Every block shuffles a
    row to every sort range, so beyond a few thousand blocks the block size grows with the square
    root of the input size to amortize the per-row overhead. Block size does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte.")
    scratch = ScratchStore(texts.sparkSession)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    anchor_count = _count_records(
        texts, octet_length("text") * 2 / _anchor_candidate_count(min_bytes)
    )
    anchors_per_block = _scale_block_size(block_size, anchor_count)
    ranker = Ranker(
        scratch, anchors_per_block, max(parallelism, anchor_count // anchors_per_block)
    )
    candidates = _find_candidate_spans(texts, min_bytes, ranker)

    symbol_count = _count_records(candidates.select(inline("stretches")), col("length"))
    bucket_size = _TEXT_BLOCKS_PER_BUCKET * block_size
    block_size = _scale_block_size(block_size, symbol_count)
    num_buckets = max(parallelism, symbol_count // max(bucket_size, block_size))
    ranker = Ranker(scratch, block_size // 2, num_buckets)
    period = sample_period(min_bytes)
    blocks = ranker.store_blocks(
        _build_text_blocks(candidates.join(texts, "key"), block_size, period)
    )
    scratch.release(candidates)
    repeats = repeated_prefixes(blocks.select("block", "symbols"), min_bytes, ranker)

    def extract_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, is_repeat, keys, layout in rows:
            doc_offsets, block_offsets, lengths = (
                array.astype(np.int64) for array in unpack(layout)
            )
            starts, ends = find_true_runs(*unpack(is_repeat))
            spans = np.stack([starts, ends + min_bytes - 1], axis=1)
            _, content_ids, copy_counts = np.unique(
                block_offsets, return_inverse=True, return_counts=True
            )
            lower, upper = np.searchsorted(
                starts, [block_offsets, block_offsets + lengths]
            )
            for i, key in enumerate(keys):
                # A deduplicated candidate matches its own copies, so all of it is a repeat.
                matches = spans[lower[i] : upper[i]] - block_offsets[i]
                matches = (
                    matches
                    if copy_counts[content_ids[i]] == 1
                    else np.array([[0, lengths[i]]])
                )
                yield from (
                    (key, *span) for span in (matches + doc_offsets[i]).tolist()
                )

    repeats_with_layout = repeats.join(
        blocks.select("block", "keys", "layout"), "block"
    )
    span_rows = map_rows(
        repeats_with_layout, extract_spans, "key BINARY, start INT, end INT"
    )
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    spans = scratch.store(
        span_rows.groupBy("key").agg(let(sorted_spans, _merge_spans).alias("spans"))
    )
    scratch.release(blocks, repeats)
    return spans


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    block_size: int = BLOCK_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_bytes``, removed ``spans`` and ``kept`` bytes for each input row.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere, in the
    same document or another. All occurrences are removed, including overlapping ones, and matches
    never cross document boundaries. Null text is treated as empty. Duplicate rows count as repeats,
    and ids may be null or non-unique. Text is assumed to be UTF-8: a repeat containing the byte
    0xFF may be missed. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(row_key(id_col, text_col), id_col, utf8_bytes(text_col))
    texts = texts.toDF("key", "id", "text")
    repeated_spans = find_repeated_spans(texts.drop("id"), min_bytes, block_size)
    spans = coalesce("spans", F.array().cast(_SPANS_TYPE))
    return texts.join(repeated_spans, "key", "left").select(
        col("id").alias(id_col),
        octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        array_join(_slices_outside_spans(col("text"), spans), "")
        .cast("binary")
        .alias("kept"),
    )


def strip_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    block_size: int = BLOCK_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Strip the spans found by ``remove_repeats`` from the text, preserving all rows and columns.

    Partially removed characters are dropped entirely. Text may become empty; null text stays null.
    """
    texts = docs.select(row_key(id_col, text_col), utf8_bytes(text_col)).toDF(
        "key", "text"
    )
    repeated_spans = find_repeated_spans(texts, min_bytes, block_size)

    def trim_partial_characters(part: Column) -> Column:
        trimmed = btrim(make_valid_utf8(part), lit("\N{REPLACEMENT CHARACTER}"))
        return when(is_valid_utf8(part), part).otherwise(trimmed)

    row, spans = col("row"), col("spans")
    parts = transform(
        _slices_outside_spans(row[text_col].cast("binary"), spans),
        trim_partial_characters,
    )
    text = when(spans.isNull(), row[text_col]).otherwise(array_join(parts, ""))
    joined = to_keyed_rows(docs, id_col, text_col).join(repeated_spans, "key", "left")
    return joined.select(row.withField(text_col, text).alias("row")).select("row.*")


def find_anchors(text: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive hash and first window offset of each anchor, in text order.

    An anchor is emitted once for each position where it is the minimum of some window. Two equal
    windows contain it at different positions, even if they overlap, so it is emitted at least twice.
    """
    data = np.frombuffer(text, np.uint8)
    num_candidates = _anchor_candidate_count(min_bytes)
    anchor_bytes = min_bytes - num_candidates + 1
    powers, inverse_powers = _hash_powers(_WINDOW_BATCH_SIZE + min_bytes)
    position_mask = 2 ** len(powers).bit_length() - 1
    # The high hash bits are enough to choose among a few candidates, and narrower dtypes are faster.
    dtype = np.dtype(np.uint32 if position_mask * num_candidates < 2**24 else np.uint64)
    inverted_positions = position_mask - np.arange(
        min(len(data), len(powers)), dtype=dtype
    )
    anchor_hashes = []
    first_windows = []
    last_position = -1
    for start in range(0, len(data) - min_bytes + 1, _WINDOW_BATCH_SIZE):
        chunk = data[start : start + _WINDOW_BATCH_SIZE + min_bytes - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * inverse_powers[: len(chunk)], out=prefix_sums[1:])
        hashes = prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
        hashes *= powers[anchor_bytes : len(prefix_sums)]
        # Pack the position into the low bits so the sliding-window minimum also gives the argmin.
        minima = (hashes >> 64 - 8 * dtype.itemsize).astype(dtype)
        width = 1
        minima &= ~dtype.type(position_mask)
        minima |= inverted_positions[: len(minima)]
        while step := min(width, num_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        windows = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
        positions = (~minima.take(windows) & position_mask).astype(np.intp)
        carried_over = int(positions[0] + start == last_position)
        anchor_hashes.append(hashes.take(positions[carried_over:]))
        first_windows.append(windows[carried_over:] + start)
        last_position = positions[-1] + start
    # Use the middle bits: a minimum has few high bits set, and this hash has weak low bits.
    return (
        np.concatenate(anchor_hashes) >> 10 & 2**_ANCHOR_BITS - 1
    ) + 1, np.concatenate(first_windows)


def find_anchors_batch(
    texts: Sequence[bytes], min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return concatenated anchor hashes, window counts per anchor and entry counts per text.

    Each text ends with a sentinel entry that has hash zero and no windows. Texts must be at least
    one window long. They are hashed as a single string, then windows that cross a text boundary
    are dropped.
    """
    hashes, first_windows = find_anchors(b"".join(texts), min_bytes)
    boundaries = np.cumsum([0, *map(len, texts)])
    starts = boundaries[:-1]
    stops = boundaries[1:] - min_bytes + 1
    lower = np.searchsorted(first_windows, starts, "right") - 1
    upper = np.searchsorted(first_windows, stops)
    counts = upper - lower + 1
    ends = np.cumsum(counts)
    indices = np.arange(ends[-1]) + np.repeat(upper + 1 - ends, counts)
    hashes = hashes.take(indices, mode="clip")
    first_windows = first_windows.take(indices, mode="clip")
    first_windows[ends - counts], first_windows[ends - 1] = starts, stops
    window_counts = np.diff(first_windows, append=0)
    hashes[ends - 1] = window_counts[ends - 1] = 0
    return hashes, window_counts.astype(np.min_scalar_type(min_bytes)), counts


def _anchor_candidate_count(min_bytes: int) -> int:
    """Return the anchor candidates per window. More means fewer anchors but more text to sort."""
    return min_bytes // 4 + 1


def _count_records(df: DataFrame, records_per_row: Column) -> int:
    return int(df.agg(F.sum(records_per_row)).first()[0] or 0)


def _scale_block_size(block_size: int, num_records: int) -> int:
    """Return the block size for sorting ``num_records`` records."""
    return max(
        block_size, math.isqrt(num_records * block_size // _BLOCK_GROWTH_THRESHOLD)
    )


@lru_cache(maxsize=1)
def _hash_powers(count: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


def _find_candidate_spans(
    texts: DataFrame, min_bytes: int, ranker: Ranker
) -> DataFrame:
    """Materialize the runs of windows with non-unique anchors, as ``stretches`` per ``key``.

    Long spans are split into overlapping chunks. Each span is labelled with its minimum anchor,
    whose first window starts at offset ``pivot`` in the text.
    """
    block_size = ranker.range_size
    max_windows = max(min_bytes, ranker.range_size // 8)

    def build_anchor_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        settle_worker()
        eligible_rows = (row for row in rows if len(row[1]) >= min_bytes)
        batches = (
            zip(*docs)
            for docs in batch_by_size(
                eligible_rows, lambda row: len(row[1]), block_size
            )
        )
        anchor_batches = (
            (keys, *find_anchors_batch(batch, min_bytes)) for keys, batch in batches
        )
        for group in batch_by_size(
            anchor_batches, lambda batch: len(batch[1]), block_size
        ):
            keys, *arrays = zip(*group)
            hashes, window_counts, counts = map(np.concatenate, arrays)
            yield list(chain(*keys)), pack(hashes), pack(
                np.append(0, np.cumsum(counts)), window_counts
            )

    def extract_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, keys, packed_hashes, layout, is_duplicate in rows:
            (hashes,), (doc_starts, window_counts) = unpack(packed_hashes), unpack(
                layout
            )
            window_offsets = np.append(0, np.cumsum(window_counts, dtype=np.int64))
            run_starts, run_ends = find_true_runs(*unpack(is_duplicate))
            doc_indices = np.searchsorted(doc_starts, run_starts, "right") - 1
            for doc_index, run_start, run_end in zip(
                doc_indices.tolist(), run_starts.tolist(), run_ends.tolist()
            ):
                min_index = run_start + int(hashes[run_start:run_end].argmin())
                label = int(hashes[min_index])
                indices = [doc_starts[doc_index], run_start, min_index, run_end]
                origin, start, pivot, stop = window_offsets[indices].tolist()
                for chunk_index, chunk_start in enumerate(
                    range(start, stop, max_windows)
                ):
                    length = min(max_windows, stop - chunk_start) + min_bytes - 1
                    yield keys[
                        doc_index
                    ], chunk_start - origin, length, label + chunk_index, pivot - origin

    scratch = ranker.scratch
    blocks = map_rows(
        texts, build_anchor_blocks, "keys ARRAY<BINARY>, hashes BINARY, layout BINARY"
    )
    blocks = ranker.store_blocks(_assign_block_ids(blocks))
    duplicate_flags = ranker.store(
        ranker.rank(blocks.select("block", "hashes"), unpack, ties_only=True)
    )
    schema = "key BINARY, start INT, length INT, label BIGINT, pivot INT"
    candidate_rows = map_rows(
        blocks.join(duplicate_flags, "block"), extract_candidates, schema
    )
    candidate_set = collect_set(struct("start", "length", "label", "pivot")).alias(
        "stretches"
    )
    candidates = scratch.store(candidate_rows.groupBy("key").agg(candidate_set))
    scratch.release(blocks, duplicate_flags)
    return candidates


def _build_text_blocks(texts: DataFrame, block_size: int, period: int) -> DataFrame:
    """Pack candidate spans into blocks of ``symbols``, each with its ``keys`` and ``layout``.

    Candidates are sorted by label so that duplicates tend to share a block. Within a block,
    identical candidates are stored once, and similar ones have their pivots aligned to multiples
    of ``period`` so their common content is shuffled only once. Also sorting by key limits skew by
    spreading a very common passage across many blocks.
    """

    def attach_bytes(text: Column) -> Column:
        return transform(
            "stretches",
            lambda span: span.withField(
                "bytes", substring(text, span["start"] + 1, span["length"])
            ),
        )

    def pack_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        def estimate_size(row_pair: tuple) -> int:
            previous, row = row_pair
            return _OWNER_OVERHEAD + (0 if previous[-1] == row[-1] else len(row[-1]))

        for group in batch_by_size(
            pairwise(chain([(None,)], rows)), estimate_size, block_size
        ):
            keys, doc_offsets, pivots, contents = zip(*(row for _, row in group))
            buffer, block_offsets = bytearray(), {}
            for offset, pivot, content in zip(doc_offsets, pivots, contents):
                if content not in block_offsets:
                    buffer += b"\xff" * (
                        period - (len(buffer) + pivot - offset) % period
                    )
                    block_offsets[content] = len(buffer)
                    buffer += content
            # Add one to each byte so the 0xFF padding between candidates wraps to the separator, zero.
            symbols = np.frombuffer(buffer, np.uint8) + np.uint8(1)
            layout = pack(
                doc_offsets,
                list(map(block_offsets.get, contents)),
                list(map(len, contents)),
            )
            yield list(keys), layout, pack(symbols)

    sort_keys = ("label", xxhash64("bytes"), "key", "start")
    candidates = texts.select("key", inline(let(col("text"), attach_bytes)))
    sorted_candidates = candidates.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = "keys ARRAY<BINARY>, layout BINARY, symbols BINARY"
    return _assign_block_ids(
        map_rows(
            sorted_candidates.select("key", "start", "pivot", "bytes"),
            pack_blocks,
            schema,
        )
    )


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Assign block ids. They are nondeterministic, so materialize the result before using them."""
    return blocks.select(monotonically_increasing_id().alias("block"), "*")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _slices_outside_spans(text: Column, spans: Column) -> Column:
    """Return the slices of binary text outside the spans, as strings without UTF-8 validation."""

    def extract_slices(content: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], octet_length(content))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    return let(text, extract_slices)
