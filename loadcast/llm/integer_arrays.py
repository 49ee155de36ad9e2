"""Sort and compress columns of non-negative integers within a single task."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import zstandard

Columns = Sequence[np.ndarray]

# Array header: length, bytes per stored value, and whether the values are delta-encoded.
_HEADER = struct.Struct("<QB?")
# Slice header: row count and column count, followed by one byte per column giving its width.
_SLICE_HEADER = struct.Struct("<QH")


def pack(*arrays: np.ndarray) -> bytes:
    """Compress arrays as byte planes, delta-encoding those that are sorted in ascending order."""
    parts = []
    for array in map(np.asarray, arrays):
        values = array.astype(np.min_scalar_type(int(array.max(initial=0))), copy=False)
        is_sorted = bool((values[1:] >= values[:-1]).all())
        if is_sorted:
            values = np.concatenate([values[:1], values[1:] - values[:-1]])
        planes = _to_byte_planes(values)
        parts += [_HEADER.pack(len(values), len(planes), is_sorted), *planes]
    return zstandard.compress(b"".join(parts), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decode the output of ``pack``, giving each array the smallest unsigned dtype that fits."""
    data = zstandard.decompress(packed)
    offset = 0
    arrays = []
    while offset < len(data):
        length, width, is_delta_encoded = _HEADER.unpack_from(data, offset)
        planes = np.frombuffer(data, np.uint8, length * width, offset + _HEADER.size)
        offset += _HEADER.size + length * width
        values = _from_byte_planes(planes.reshape(width, length))
        if is_delta_encoded:
            values = np.cumsum(values, dtype=np.min_scalar_type(values.sum()))
        arrays.append(values)
    return arrays


def pack_slices(
    columns: Columns, boundaries: Iterable[int]
) -> Iterator[tuple[int, bytes]]:
    """Yield the index and compressed rows of each non-empty slice between ``boundaries``.

    The columns are split into byte planes only once to keep the per-slice overhead low.
    """
    planes = [_to_byte_planes(column) for column in columns]
    widths = bytes(map(len, planes))
    compressor = zstandard.ZstdCompressor(1)
    stacked = np.array(
        [plane for column_planes in planes for plane in column_planes],
        np.uint8,
        ndmin=2,
    )
    for slice_idx, (start, end) in enumerate(pairwise(boundaries)):
        if start < end:
            header = _SLICE_HEADER.pack(end - start, len(widths)) + widths
            yield slice_idx, compressor.compress(
                header + stacked[:, start:end].copy().data
            )


def unpack_slices(slices: Iterable[bytes]) -> tuple[list[np.ndarray], list[int]]:
    """Decode slices from ``pack_slices`` into concatenated columns and per-slice row counts."""

    def parse_slice(data: bytes) -> tuple[bytes, np.ndarray]:
        num_rows, num_columns = _SLICE_HEADER.unpack_from(data)
        widths = data[_SLICE_HEADER.size : _SLICE_HEADER.size + num_columns]
        planes = np.frombuffer(data, np.uint8, offset=_SLICE_HEADER.size + num_columns)
        return widths, planes.reshape(sum(widths), num_rows)

    parts, row_counts = [], []
    parsed_slices = map(
        parse_slice, map(zstandard.ZstdDecompressor().decompress, slices)
    )
    for widths, group in groupby(parsed_slices, lambda parsed: parsed[0]):
        planes = [slice_planes for _, slice_planes in group]
        row_counts += [slice_planes.shape[1] for slice_planes in planes]
        planes_by_column = np.split(np.hstack(planes), np.cumsum(list(widths))[:-1])
        parts.append(list(map(_from_byte_planes, planes_by_column)))
    return [np.concatenate(column) for column in zip(*parts)], row_counts


def _to_byte_planes(values: np.ndarray) -> list[np.ndarray]:
    """Split values into the minimum number of byte planes, least significant first."""
    bits = int(values.max(initial=0)).bit_length()
    return [
        (values >> shift if shift else values).astype(np.uint8)
        for shift in range(0, bits, 8)
    ]


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    width, length = planes.shape
    if not width:
        return np.zeros(length, np.uint8)
    values = planes[-1].astype(np.min_scalar_type(256**width - 1))
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values


def argsort_tuples(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and a mask of sorted rows that differ from the previous row.

    Uses a radix sort starting with roughly the leading 44 bits. Those bits and the row index are
    packed into signed 64-bit keys and sorted directly, which is several times faster than NumPy's
    indirect sorts. Only runs of rows that tie on those bits but differ in later ones are re-sorted.
    """
    num_rows = len(columns[0])
    is_run_start = np.ones(num_rows, bool)
    if num_rows < 2:
        return np.arange(num_rows), is_run_start
    row_bits = num_rows.bit_length()
    keys, remaining_columns = _split_leading_bits(columns, 63 - row_bits)
    keys <<= row_bits
    keys |= np.arange(num_rows, dtype=np.min_scalar_type(num_rows))
    keys.view(np.int64).sort()
    order = (keys & (1 << row_bits) - 1).view(np.int64)
    keys >>= row_bits
    np.not_equal(keys[1:], keys[:-1], out=is_run_start[1:])
    if remaining_columns and not is_run_start.all():
        _break_ties(order, is_run_start, remaining_columns)
    return order, is_run_start


def _split_leading_bits(
    columns: Columns, bit_budget: int
) -> tuple[np.ndarray, Columns]:
    """Return each row's first ``bit_budget`` bits as a packed key, and the remaining columns."""
    keys = np.zeros(len(columns[0]), np.uint64)
    for idx, column in enumerate(columns):
        min_value = column.min()
        value_range = int(column.max() - min_value)
        values = (column - min_value).astype(
            np.min_scalar_type(value_range), copy=False
        )
        key_bits = min(value_range.bit_length(), bit_budget)
        overflow_bits = value_range.bit_length() - key_bits
        bit_budget = bit_budget - key_bits
        if key_bits:
            keys <<= key_bits
            keys |= values >> overflow_bits if overflow_bits else values
        if overflow_bits:
            values &= (1 << overflow_bits) - 1
            return keys, [values, *columns[idx + 1 :]]
    return keys, []


def _break_ties(order: np.ndarray, is_run_start: np.ndarray, columns: Columns) -> None:
    """Sort each run of tied rows in place by ``columns``, skipping runs of identical rows."""
    tied_indices = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
    rows = order.take(tied_indices)
    is_tie_start = is_run_start.take(tied_indices)
    run_ids = np.cumsum(is_tie_start, dtype=np.int32)
    columns = [column.take(rows) for column in columns]
    differs = reduce(np.logical_or, (column[1:] != column[:-1] for column in columns))
    needs_sort = np.zeros(run_ids[-1] + 1, bool)
    needs_sort[run_ids[1:].compress(differs & ~is_tie_start[1:])] = True
    to_sort = np.flatnonzero(needs_sort.take(run_ids))
    inner_order, inner_is_run_start = argsort_tuples(
        [column.take(to_sort) for column in (run_ids, *columns)]
    )
    indices = tied_indices.take(to_sort)
    order[indices], is_run_start[indices] = (
        rows.take(to_sort).take(inner_order),
        inner_is_run_start,
    )


def tuples_precede(left: Columns, right: Columns) -> np.ndarray:
    """Return a mask of the rows where ``left`` is lexicographically less than ``right``."""
    precedes = np.zeros(len(left[0]), bool)
    for left_col, right_col in zip(reversed(left), reversed(right)):
        precedes = (left_col < right_col) | (left_col == right_col) & precedes
    return precedes


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask.astype(bool), prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
