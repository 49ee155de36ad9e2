"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

Each fingerprint is split into blocks. Two fingerprints within Hamming distance d agree on all but
d blocks, so they share a bucket in the table keyed by the matching blocks. Only fingerprints in
the same bucket are compared. Fingerprints are deduplicated first, and with eight blocks and d = 2
a key leaves 16 bits unconstrained, so a bucket holds at most 65,536 fingerprints for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lower,
    lpad,
    posexplode,
    size,
    struct,
)
from xxhash import xxh64_intdigest

from loadcast.execution import materialize
from loadcast.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from loadcast.llm.runtime import map_rows, ship_package
from loadcast.llm.text import to_keyed_rows, row_key, get_column_type, utf8_bytes

FINGERPRINT_BITS = 64
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text shorter than a shingle
    is treated as a single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def block_masks(max_distance: int, num_blocks: int) -> list[int]:
    """Return one bitmask per table, for each combination of all but ``max_distance`` blocks."""
    if not 0 <= max_distance < num_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            "There must be more blocks than differing bits, and at most 64."
        )
    bit_to_block = np.arange(FINGERPRINT_BITS) * num_blocks // FINGERPRINT_BITS
    return [
        int.from_bytes(
            np.packbits(np.isin(bit_to_block, key_blocks)).tobytes(), "big", signed=True
        )
        for key_blocks in combinations(range(num_blocks), num_blocks - max_distance)
    ]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, num_blocks: int = 8
) -> DataFrame:
    """Return edges connecting all ``fingerprint`` values within Hamming distance ``max_distance``.

    Each bucket emits a spanning forest of its matching pairs rather than every pair.
    """
    ship_package(fingerprints.sparkSession)
    fingerprint_col = col("fingerprint")
    bucket_keys = array(
        *(
            fingerprint_col.bitwiseAND(mask)
            for mask in block_masks(max_distance, num_blocks)
        )
    )
    buckets = (
        fingerprints.select(fingerprint_col)
        .distinct()
        .select(fingerprint_col, posexplode(bucket_keys).alias("table", "blocks"))
        .repartition("table", "blocks")
        .groupBy("table", "blocks")
        .agg(collect_list(fingerprint_col).alias("members"))
        .filter(size("members") > 1)
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_star_edges(*_find_close_pairs(batch["members"], max_distance))

    return buckets.select("members").mapInArrow(verify_candidates, EDGE_SCHEMA)


def _find_close_pairs(
    buckets: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the pairs within ``max_distance`` bits in each bucket, vectorized across buckets."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    indices, offset = np.arange(len(members)), 1
    left_matches = [members[:0]]
    right_matches = [members[:0]]
    while len(indices := indices[indices + offset < bucket_end[indices]]):
        left = members[indices]
        right = members[indices + offset]
        is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        left_matches.append(left[is_close])
        right_matches.append(right[is_close])
        offset += 1
    return np.concatenate(left_matches), np.concatenate(right_matches)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_blocks: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, hex ``fingerprint``, ``component_id`` and ``group_size`` for each input row.

    ``component_id`` is the smallest id reachable through fingerprints that differ in at most
    ``max_distance`` bits. Null, empty and blank texts have fingerprint zero and are matched like
    any other. Text is not truncated, and duplicate rows are preserved. Rows with null ids are
    matched too, but ``component_id`` is null only if no member has an id. Other columns are ignored.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, num_blocks, id_col, text_col
    )
    groups = members.groupBy("root").agg(
        F.min("id").alias("component_id"), count("*").alias("group_size")
    )
    return members.join(materialize(groups), "root").select(
        col("id").alias(id_col),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_blocks: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The smallest id is kept, with nulls ordered last. Rows with equal id and text are deduplicated.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, num_blocks, id_col, text_col
    )
    first_key = F.min(struct(col("id").isNull(), "id", "key"))["key"]
    canonical_keys = members.groupBy("root").agg(first_key.alias("key"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    rows = to_keyed_rows(docs, id_col, text_col).withColumn("copy_no", row_number)
    return (
        rows.filter(col("copy_no") == 1)
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    num_blocks: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's id, key and fingerprint, with its connected component's ``root`` fingerprint."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    texts = docs.select(id_col, row_key(id_col, text_col), utf8_bytes(text_col))
    fingerprints = materialize(
        map_rows(
            texts.toDF("id", "key", "text"),
            lambda rows: (
                (id_, key, fingerprint(text, shingle_words)) for id_, key, text in rows
            ),
            f"id {get_column_type(docs, id_col)}, key BINARY, fingerprint BIGINT",
        )
    )
    roots = connected_components(
        link_fingerprints(fingerprints, max_distance, num_blocks)
    )
    joined = fingerprints.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))
