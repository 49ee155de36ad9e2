"""Distributed ranking of billions of small integer records packed into DataFrame rows.

Suffix sorting produces several records per byte of text, far too many to store one per Spark row,
and orders some with a comparator that cannot be expressed as a sort key. Each row therefore holds
a *block* of about a million records, and ranks are computed in two grouped stages: each block sends
its distinct records to their range partitions, and each range returns their ranks. Positions are
never shuffled. Even a record that makes up a third of the data is sent to its range only once per
lane of a block, so there are no hot keys.

Block tables share the same bucketing, so only the ranks are shuffled back, not the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loadcast.llm.integer_arrays import (
    Columns,
    pack,
    pack_slices,
    argsort_tuples,
    tuples_precede,
    unpack,
    unpack_slices,
)
from loadcast.llm.runtime import ScratchStore, map_groups, map_rows, settle_worker

_SAMPLES_PER_RANGE = 32
_RANGES_PER_CORE = 4
# Each result stores its record's lane above these bits, so the ranks sent to a block stay sorted.
_RESULT_BITS = 30


@dataclass(frozen=True)
class Ordering:
    """A sort order: ``ranks`` returns 0-based dense ranks and ``precede`` compares record pairs.

    A block's records are assigned round-robin to lanes, and ``lane_of`` returns a record's lane.
    ``lane_keys`` returns, for each lane, the key columns that sort it lexicographically. A block
    therefore sorts each record once, and cross-lane comparisons are left to the ranges.
    """

    ranks: Callable[[Columns], np.ndarray]
    precede: Callable[[Columns, Columns], np.ndarray]
    lane_keys: Callable[[Columns], list[Columns]]
    lane_of: Callable[[Columns], np.ndarray | int]


def _tuple_ranks(records: Columns) -> np.ndarray:
    sort_indices, is_new = argsort_tuples(records)
    ranks = np.empty(len(sort_indices), np.int32)
    ranks[sort_indices] = np.cumsum(is_new, dtype=np.int32) - 1
    return ranks


LEXICOGRAPHIC = Ordering(
    _tuple_ranks, tuples_precede, lambda records: [records], lambda records: 0
)


@dataclass(frozen=True)
class RankResult:
    """A completed sort. Results stay partitioned by range until they are read for a block."""

    presorted: DataFrame
    replies: DataFrame
    ties_only: bool
    buckets: int | None

    def map_blocks(
        self,
        blocks: DataFrame | None,
        func: Callable[[Iterator[tuple]], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        """Like ``map_rows``, over each block's id, its columns in ``blocks`` and packed values."""
        rank_offsets = {}
        next_rank = 1
        ties_only = self.ties_only
        if not ties_only:
            range_sizes = self.replies.select("range_no", "size").dropna()
            for range_no, size in sorted(range_sizes.collect()):
                rank_offsets[range_no], next_rank = next_rank, next_rank + size
        rank_dtype = np.min_scalar_type(next_rank).type

        block_cols = [(self.presorted, "slots")]
        block_cols += (
            [] if blocks is None else [(blocks, name) for name in blocks.columns[1:]]
        )
        col_count = len(block_cols)
        union_df = self.replies.select("block", "range_no", "answers")
        if self.buckets:
            # A union preserves partitioning shared by all inputs, so only the results are shuffled.
            union_df = union_df.repartition(self.buckets, "block")
        for index, (df, name) in enumerate(block_cols, -col_count):
            union_df = union_df.union(df.select("block", lit(index), name))

        def process_block(rows: list[tuple]) -> Iterable[tuple]:
            rows.sort()
            slots, *sources = (packed for _, _, packed in rows[:col_count])
            responses = [
                (rank_offsets.get(idx, 0), packed)
                for _, idx, packed in rows[col_count:]
            ]
            values = pack(
                _scatter_ranks(unpack(slots)[0], responses, rank_dtype, ties_only)
            )
            return func(iter([(rows[0][0], *sources, values)]))

        return map_groups(union_df, ["block"], process_block, schema)


@dataclass(frozen=True)
class Ranker:
    """Ranks records globally across blocks, with ``range_size`` distinct records per task.

    A block table has a unique ``block`` id and binary columns, which ``get_records`` decodes into
    that block's record columns. Records with a zero in any column are excluded. If ``buckets`` is
    not set, blocks are shuffled to join them with their ranks.
    """

    scratch: ScratchStore
    range_size: int
    buckets: int | None = None

    def rank(
        self,
        blocks: DataFrame | None,
        get_records: Callable[..., Columns],
        ordering: Ordering = LEXICOGRAPHIC,
        ties_only: bool = False,
        spent: Sequence[DataFrame] = (),
        earlier: RankResult | None = None,
    ) -> RankResult:
        """Assign each record a value: its 1-based dense rank, or zero if it is excluded.

        With ``ties_only``, the value only flags whether the record ties with another. The packed
        values from an ``earlier`` sort of the same blocks are passed as their last or only column.
        That sort and the ``spent`` scratch tables are released as soon as they have been read.
        """
        presorted = self.store_blocks(
            _presort(blocks, earlier, get_records, ordering, self.range_size)
        )
        self.scratch.release(
            *spent, *((earlier.presorted, earlier.replies) if earlier else ())
        )
        requests = _build_rank_requests(
            presorted, get_records, ordering, _compute_range_bounds(presorted, ordering)
        )
        responses = self.scratch.store(
            _compute_rank_responses(requests, ordering, ties_only)
        )
        return RankResult(presorted, responses, ties_only, self.buckets)

    def store(self, ranks: RankResult) -> DataFrame:
        """Store the packed ``values`` for each ``block`` and release the sort's scratch tables."""
        values = self.store_blocks(
            ranks.map_blocks(None, iter, "block BIGINT, values BINARY")
        )
        self.scratch.release(ranks.presorted, ranks.replies)
        return values

    def store_blocks(self, blocks: DataFrame) -> DataFrame:
        """Store a block table, bucketed by ``block`` if ``buckets`` is set."""
        if not self.buckets:
            return self.scratch.store(blocks)
        return self.scratch.store_bucketed(blocks, "block", self.buckets)


def _take(records: Columns, indices: np.ndarray) -> Columns:
    return [column.take(indices) for column in records]


def _concatenate(parts: list[Columns]) -> Columns:
    return [np.concatenate(column) for column in zip(*parts)]


def assign_lane_slots(
    records: Columns, ordering: Ordering
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort each lane of a block separately and number its distinct records, lane by lane.

    Return each record's 1-based slot (zero if excluded) and, per lane, one row index for each slot.
    """
    is_valid = reduce(np.logical_and, (column != 0 for column in records))
    slots = np.zeros(len(is_valid), np.uint32)
    lanes = ordering.lane_keys(records)
    distinct_indices = []
    for lane, keys in enumerate(lanes):
        indices = np.flatnonzero(is_valid[lane :: len(lanes)]) * len(lanes) + lane
        sort_indices, is_new = argsort_tuples(_take(keys, indices))
        indices = indices.take(sort_indices)
        slots[indices] = np.cumsum(is_new, dtype=np.uint32) + sum(
            map(len, distinct_indices)
        )
        distinct_indices.append(indices.compress(is_new))
    return slots, distinct_indices


def _representative_rows(slots: np.ndarray) -> np.ndarray:
    """Return one row index for each slot, starting from slot 1."""
    indices = np.empty(int(slots.max(initial=0)) + 1, np.int32)
    indices[slots.astype(np.intp)] = np.arange(len(slots), dtype=np.int32)
    return indices[1:].astype(np.intp)


def _presort(
    blocks: DataFrame | None,
    earlier: RankResult | None,
    get_records: Callable[..., Columns],
    ordering: Ordering,
    range_size: int,
) -> DataFrame:
    """Sort each block locally, adding ``slots`` with lane offsets and a systematic ``sample``."""
    stride = max(1, range_size // _SAMPLES_PER_RANGE)

    def presort_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        settle_worker()
        for block, *sources in rows:
            records = get_records(*sources)
            slots, lanes = assign_lane_slots(records, ordering)
            start = np.random.default_rng(block).integers(stride)
            sample = _take(records, np.concatenate(lanes)[start::stride])
            yield block, pack(*sample), pack(
                slots, np.cumsum([0, *map(len, lanes)])
            ), *sources

    source_count = (0 if blocks is None else len(blocks.columns) - 1) + (
        earlier is not None
    )
    source_cols = [f"source_{index}" for index in range(source_count)]
    schema = ", ".join(f"{name} BINARY" for name in ("sample", "slots", *source_cols))
    return (earlier.map_blocks if earlier else map_rows)(
        blocks, presort_blocks, f"block BIGINT, {schema}"
    )


def _compute_range_bounds(presorted: DataFrame, ordering: Ordering) -> Columns:
    """Return the lower bound of each range after the first. Small inputs still span all cores."""
    samples = _concatenate(
        [unpack(row.sample) for row in presorted.select("sample").collect()]
    )
    if not samples:
        return [np.zeros(0, np.uint8)]
    sort_indices = np.argsort(ordering.ranks(samples))
    min_ranges = (
        _RANGES_PER_CORE * presorted.sparkSession.sparkContext.defaultParallelism
    )
    stride = min(_SAMPLES_PER_RANGE, len(sort_indices) // min_ranges + 1)
    return _take(samples, sort_indices[stride::stride])


def _build_rank_requests(
    presorted: DataFrame,
    get_records: Callable[..., Columns],
    ordering: Ordering,
    bounds: Columns,
) -> DataFrame:
    """Range-partition the distinct records of each block's lanes, one row per block and range."""

    def split_lane(records: Columns, lane: np.ndarray) -> list[np.ndarray]:
        # Vectorised binary search for the number of records that precede each bound.
        splits = np.zeros(len(bounds[0]), np.intp)
        for bit in reversed(range(len(lane).bit_length())):
            candidates = np.minimum(splits + (1 << bit), len(lane))
            is_before = ordering.precede(
                _take(records, lane.take(candidates - 1)), bounds
            )
            splits = np.where(is_before, candidates, splits)
        return [
            lane[start:end] for start, end in pairwise([0, *splits.tolist(), len(lane)])
        ]

    def partition_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block, packed_slots, *sources in rows:
            slots, lane_offsets = unpack(packed_slots)
            records, distinct_indices = get_records(*sources), _representative_rows(
                slots
            )
            lanes = [
                split_lane(records, distinct_indices[start:end])
                for start, end in pairwise(lane_offsets)
            ]
            chunks = [chunk for range_chunks in zip(*lanes) for chunk in range_chunks]
            offsets = np.cumsum([0, *map(len, chunks)])[:: len(lanes)].tolist()
            for range_no, packed in pack_slices(
                _take(records, np.concatenate(chunks)), offsets
            ):
                yield range_no, block, packed

    return map_rows(
        presorted.drop("sample"),
        partition_blocks,
        "range_no INT, block BIGINT, records BINARY",
    )


def _compute_rank_responses(
    requests: DataFrame, ordering: Ordering, ties_only: bool
) -> DataFrame:
    """Rank each range and return the results per block. Only one row per range has ``size`` set."""

    def rank_range(rows: list[tuple]) -> Iterator[tuple]:
        records, lengths = unpack_slices(packed for _, _, packed in rows)
        ranks = ordering.ranks(records)
        results = (np.bincount(ranks) > 1).take(ranks) if ties_only else ranks
        size = int(ranks.max()) + 1
        results = (
            results.astype(np.uint32)
            | np.uint32(ordering.lane_of(records)) << _RESULT_BITS
        )
        chunks = np.split(results, np.cumsum(lengths))
        for (range_no, block, _), chunk in zip(rows, chunks):
            yield block, range_no, pack(chunk), size
            size = None

    schema = "block BIGINT, range_no INT, answers BINARY, size BIGINT"
    return map_groups(requests, ["range_no"], rank_range, schema)


def _scatter_ranks(
    slots: np.ndarray,
    responses: list[tuple[int, bytes]],
    rank_dtype: type,
    ties_only: bool,
) -> np.ndarray:
    """Add each range's rank offset to its results and map them back to all records in a block."""
    chunks = [unpack(packed)[0] for _, packed in responses]
    results = np.concatenate([np.zeros(0, np.uint32), *chunks])
    ranks = np.repeat(
        np.array([offset for offset, _ in responses], rank_dtype),
        list(map(len, chunks)),
    )
    ranks += results & 2**_RESULT_BITS - 1
    lane_order = np.argsort((results >> _RESULT_BITS).astype(np.uint8), kind="stable")
    values = np.append(rank_dtype(0), ranks.take(lane_order))
    if ties_only:
        values[1:] |= np.bincount(slots)[1:] > 1
    return values.take(slots)
