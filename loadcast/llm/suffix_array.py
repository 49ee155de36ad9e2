"""Distributed suffix sorting with DC3, the difference cover modulo 3 (Kärkkäinen and Sanders, 2003).

1. Sort the triples at positions not divisible by three (the *sample*) and assign each a
   lexicographic *name*, an integer that preserves their order.
2. Recursively sort the suffixes of the string of names to rank the sampled suffixes.
3. Merge in the remaining suffixes. Any two suffixes reach sampled positions after the same shift
   of at most two, so they can be compared using two symbols and one rank.
4. Compare adjacent suffixes in sorted order and give equal prefixes the same rank.

Suffixes are sorted by their first ``depth`` symbols, which is enough to find repeats of that
length. Each level divides the depth by three, so the recursion ends after a few levels however
repetitive the text is. Symbols left over by the division are included in the comparison, so the
order and ties are exact and never rely on hashing.

The input is a table of ``block`` ids and packed symbols. All blocks are sorted together. Symbol
zero separates strings, and a suffix is included only if ``depth`` symbols remain in its string.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from loadcast.llm.integer_arrays import Columns, argsort_tuples, tuples_precede, unpack
from loadcast.llm.ranking import Ordering, Ranker, RankResult

# Prefixes up to this length are no longer than a merge key, so they are sorted directly.
_DIRECT_DEPTH = 6
_BYTE_BITS = 8


def suffix_ranks(blocks: DataFrame, depth: int, ranker: Ranker) -> DataFrame:
    """Compute the inverse suffix array of byte text: each position's 1-based rank, per block."""
    return ranker.store(
        _sort_suffixes(blocks, _unpack_first_column, depth, ranker, of_bytes=True)
    )


def repeated_prefixes(blocks: DataFrame, depth: int, ranker: Ranker) -> DataFrame:
    """Flag the suffixes in each block that share ``depth`` bytes with a suffix array neighbour."""
    return ranker.store(
        _sort_suffixes(
            blocks, _unpack_first_column, depth, ranker, of_bytes=True, ties_only=True
        )
    )


def sample_period(depth: int) -> int:
    """Return the distance at which two copies of a string are sampled identically at every level."""
    return 1 if depth <= _DIRECT_DEPTH else 3 * sample_period(_name_depth(depth))


def _name_depth(depth: int) -> int:
    return (depth - 2) // 3


def _sort_suffixes(
    blocks: DataFrame,
    decode_symbols: Callable[[bytes], np.ndarray],
    depth: int,
    ranker: Ranker,
    of_bytes: bool = False,
    ties_only: bool = False,
    spent: Sequence[DataFrame] = (),
) -> RankResult:
    def extract_prefixes(packed: bytes) -> Columns:
        return _shift_symbols(decode_symbols(packed), range(depth))

    def extract_name_prefixes(packed: bytes) -> Columns:
        return _shift_symbols(_unpack_first_column(packed), range(name_depth))

    def extract_triples(packed: bytes) -> Columns:
        return _sampled_triples(decode_symbols(packed))

    def encode_sample(packed: bytes) -> np.ndarray:
        return _encode_triples(extract_triples(packed))

    def build_merge_keys(packed: bytes, packed_ranks: bytes) -> Columns:
        return _merge_keys(
            decode_symbols(packed),
            _unpack_first_column(packed_ranks),
            3 * name_depth,
            depth,
        )

    if depth <= _DIRECT_DEPTH:
        return ranker.rank(blocks, extract_prefixes, ties_only=ties_only, spent=spent)
    name_depth = _name_depth(depth)
    if of_bytes:
        # Three bytes packed into an integer preserve order, so they serve as a name without ranking.
        sample_ranks = _sort_suffixes(blocks, encode_sample, name_depth, ranker)
    elif name_depth <= _DIRECT_DEPTH:
        sample_ranks = ranker.rank(
            None, extract_name_prefixes, earlier=ranker.rank(blocks, extract_triples)
        )
    else:
        names = ranker.store(ranker.rank(blocks, extract_triples))
        sample_ranks = _sort_suffixes(
            names, _unpack_first_column, name_depth, ranker, spent=[names]
        )
    return ranker.rank(
        blocks, build_merge_keys, _SUFFIX_ORDER, ties_only, spent, earlier=sample_ranks
    )


def _unpack_first_column(packed: bytes) -> np.ndarray:
    return unpack(packed)[0]


def _shift_symbols(symbols: np.ndarray, shifts: range) -> Columns:
    padded = np.pad(symbols, (0, shifts.stop))
    return [padded[shift : shift + len(symbols)] for shift in shifts]


def _sampled_triples(symbols: np.ndarray) -> Columns:
    """Return the triples at positions 1, 4, 7, ... then 2, 5, 8, ... Each half ends with a zero."""
    half_length = len(symbols) // 3 + 1
    padded = np.pad(symbols, (0, 5))
    return [
        np.concatenate(
            [padded[residue + shift :: 3][:half_length] for residue in (1, 2)]
        )
        for shift in range(3)
    ]


def _encode_triples(triples: Columns) -> np.ndarray:
    encoded = reduce(lambda high, low: high << _BYTE_BITS | low, triples, np.uint32(0))
    return encoded * reduce(np.logical_and, triples)


def _merge_keys(
    symbols: np.ndarray, ranks: np.ndarray, ranked_depth: int, depth: int
) -> Columns:
    """Build each suffix's comparison key, given ``ranks`` that cover ``ranked_depth`` symbols.

    A key holds the first two symbols, the position modulo three, the ranks at the next positions
    that are one and two modulo three, and the trailing prefix symbols that a rank may not cover.
    """
    count = len(symbols)
    ranks_mod1, ranks_mod2 = (
        np.stack([half] * 3, axis=1).ravel() for half in np.split(ranks, 2)
    )
    residues = np.tile(np.arange(1, 4, dtype=np.uint8), count // 3 + 1)[:count]
    head = _shift_symbols(symbols, range(2))
    tail = _shift_symbols(symbols, range(ranked_depth, depth))
    return [*head, residues, ranks_mod1[1 : count + 1], ranks_mod2[:count], *tail]


def _shifted_key(keys: Columns, shift: int, ranks: np.ndarray) -> Columns:
    """Build the sort key for suffixes that reach the sampled ``ranks`` after ``shift`` symbols."""
    first, second, _, _, _, *tail = keys
    return [*(first, second)[:shift], ranks, *tail[shift:]]


def _residue_keys(keys: Columns) -> list[Columns]:
    """Return the sort keys that order suffixes within each residue class."""
    ranks_mod1, ranks_mod2 = keys[3:5]
    return [
        _shifted_key(keys, *args)
        for args in ((1, ranks_mod1), (0, ranks_mod1), (0, ranks_mod2))
    ]


def _merge_ranks(keys: Columns) -> np.ndarray:
    """Compute each suffix's dense rank by sorting each residue class together with the next.

    Residues are stored 1-based. The same shift moves one class to positions that are one modulo
    three, and the next class to positions that are two modulo three.
    """
    row_indices = [np.flatnonzero(keys[2] == residue + 1) for residue in range(3)]
    keys_by_residue = [
        [column.take(indices) for column in keys] for indices in row_indices
    ]
    # Each suffix is in two sorts, so offset the double-counted predecessors from its own class.
    positions = [np.arange(0, -len(indices), -1) for indices in row_indices]
    starts_group = [np.ones(len(indices), bool) for indices in row_indices]
    for residue in range(3):
        next_residue = (residue + 1) % 3
        shift = (1 - residue) % 3
        current_class = keys_by_residue[residue]
        next_class = keys_by_residue[next_residue]
        sort_keys = {
            residue: _shifted_key(current_class, shift, current_class[3]),
            next_residue: _shifted_key(next_class, shift, next_class[4]),
        }
        # The sort is stable, so all three sorts break ties by residue and then by row.
        low, high = sorted(sort_keys)
        order, is_new = argsort_tuples(
            list(map(np.concatenate, zip(sort_keys[low], sort_keys[high])))
        )
        is_high = order >= len(row_indices[low])
        for side, side_mask, offset in (
            (low, ~is_high, 0),
            (high, is_high, len(row_indices[low])),
        ):
            side_positions = np.flatnonzero(side_mask)
            positions[side] += side_positions
            starts_group[side] &= is_new.take(side_positions)
            if side == residue:
                row_indices[side] = row_indices[side].take(
                    order.take(side_positions) - offset
                )
    is_new = np.empty(len(keys[0]), bool)
    for class_positions, class_starts_group in zip(positions, starts_group):
        is_new[class_positions] = class_starts_group
    sorted_ranks = np.cumsum(is_new, dtype=np.int32) - 1
    ranks = np.empty(len(is_new), np.int32)
    for current_class, class_positions in zip(row_indices, positions):
        ranks[current_class] = sorted_ranks.take(class_positions)
    return ranks


def _suffixes_precede(left: Columns, right: Columns) -> np.ndarray:
    def build_comparison_key(keys: Columns, other_keys: Columns) -> Columns:
        first, second, residues, ranks_mod1, ranks_mod2, *tail = keys
        is_next_residue = residues == other_keys[2] % 3 + 1
        return [first, second, np.where(is_next_residue, ranks_mod2, ranks_mod1), *tail]

    return tuples_precede(
        build_comparison_key(left, right), build_comparison_key(right, left)
    )


_SUFFIX_ORDER = Ordering(
    _merge_ranks, _suffixes_precede, _residue_keys, lambda keys: keys[2] - 1
)
