"""Approximate nearest neighbour search using multi-index hashing (Norouzi et al., 2012).

Each vector is encoded as its sign bits after learned rotations (Gong and Lazebnik, 2011). Codes are
split into m 16-bit substrings, each with a hash table. Two codes within m (s + 1) - 1 bits differ
by at most s bits on some substring, so probing every table with up to s bit flips retrieves every
code in that Hamming radius. The candidates are reranked by exact inner product.

The radius is adaptive. It grows until it covers, with high probability, any vector at the same
angle as the query's current k-th best result, which maintains recall for any data size and
distribution. The trade-off is that a search scans most codes when neighbours are barely closer
than other rows.

Rows are hash-partitioned into shards of bounded size, and every query block searches every shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from loadcast.execution import materialize
from loadcast.llm.runtime import ship_package

SUBSTRING_BITS = 16
SAMPLE_ROWS = 4096
QUERY_BLOCK_ROWS = 1024
# Size limit for a shard's vectors. Within this limit, a shard has about one row per substring value.
SHARD_BYTES = 2**25

_TABLE_SIZE = 2**SUBSTRING_BITS
_FLIP_MASKS = [
    np.flatnonzero(np.bitwise_count(np.arange(_TABLE_SIZE)) == count)
    for count in range(SUBSTRING_BITS + 1)
]
# Sized so that a batch's probe mask for one table takes 1 MiB and stays in the CPU cache.
_PROBE_BATCH_SIZE = 2**20 // _TABLE_SIZE
# One bucket lookup costs as many random reads as checking this many rows against the probe mask.
_READS_PER_PROBE = 4
_ROTATION_STEPS = 15
_MIN_SLACK = 2.0
_CALIBRATION_QUANTILE = 0.97


@dataclass(frozen=True)
class Hasher:
    """Binary encoder with a learned ``rotation`` and a radius ``slack`` in standard deviations."""

    rotation: np.ndarray
    slack: float

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.rotation > 0, axis=1).view(np.uint64)

    def radius(self, cosine: float) -> int:
        """Return the Hamming radius covering nearly all vectors with at least this similarity."""
        mean, std = _hamming_moments(cosine, self.rotation.shape[1])
        return math.ceil(mean + self.slack * std)


@dataclass(frozen=True)
class Index:
    """All valid rows (``id``, ``vector`` and ``code``) and the hasher used to encode them."""

    rows: DataFrame
    row_count: int
    hasher: Hasher


def _hamming_moments(cosine, bits: int):
    flip_prob = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    return bits * flip_prob, np.sqrt(bits * flip_prob * (1 - flip_prob) + 1)


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, rescaling first to avoid overflow and underflow."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / scales
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / norms, (scales * norms).ravel()


def fit_hasher(sample: np.ndarray, bits: int, seed: int) -> Hasher:
    """Fit a hasher by iterative quantisation (ITQ), rotating the sample towards hypercube vertices.

    A rotation yields one bit per dimension, so longer codes use several, each randomly initialised.
    The slack is calibrated to cover nearly all nearest neighbours within the sample.
    """
    rng, (unit_vectors, _) = np.random.default_rng(seed), _normalize_vectors(sample)
    dimensions, rotations = sample.shape[1], []
    for start in range(0, bits, dimensions):
        target = initial = rng.standard_normal(
            (dimensions, min(dimensions, bits - start))
        )
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(target, full_matrices=False)
            # Regularise with the initial matrix to determine directions the sample does not span.
            target = unit_vectors.T @ np.sign(unit_vectors @ u @ vt) + 1e-6 * initial
        rotations.append(u @ vt)
    hasher = Hasher(np.hstack(rotations), _MIN_SLACK)
    if len(sample) < 2:
        return hasher
    codes = hasher.codes(unit_vectors)
    cosines = unit_vectors[:256] @ unit_vectors.T
    nearest = np.argsort(-cosines, axis=1)[:, 1:11]
    distances = np.bitwise_count(codes[:256, None] ^ codes[nearest]).sum(axis=2)
    mean, std = _hamming_moments(np.take_along_axis(cosines, nearest, 1), bits)
    required_slack = np.quantile((distances - mean) / std, _CALIBRATION_QUANTILE)
    return Hasher(hasher.rotation, max(_MIN_SLACK, float(required_slack)))


class SubstringTables:
    """One hash table per code substring, stored contiguously."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        slots = self._slots(codes)
        row_dtype = np.min_scalar_type(len(codes))
        self._rows = (np.argsort(slots.ravel()) // slots.shape[1]).astype(row_dtype)
        bucket_sizes = np.bincount(
            slots.ravel(), minlength=slots.shape[1] * _TABLE_SIZE
        )
        self._is_filled = bucket_sizes > 0
        self._starts = np.append(0, np.cumsum(bucket_sizes)).astype(np.int32)
        self._buckets_of_rows = np.ascontiguousarray(codes.view(np.uint16).T)

    @staticmethod
    def _slots(codes: np.ndarray) -> np.ndarray:
        substrings = codes.view(np.uint16)
        return (
            substrings + np.arange(substrings.shape[-1], dtype=np.int32) * _TABLE_SIZE
        )

    def probe(self, codes: np.ndarray) -> list[Iterator[np.ndarray]]:
        """Return an iterator per code that yields masks of matching rows for 0, 1, ... bit flips.

        When a step has many probes, codes often hit the same buckets. In that case, probed buckets
        are flagged and each table is scanned once for all codes, when the first reaches that step.
        """
        batch_hits = cache(
            lambda num_flips: self._hits_together(codes, _FLIP_MASKS[num_flips])
        )

        def iter_hits(i: int) -> Iterator[np.ndarray]:
            for num_flips, flip_masks in enumerate(_FLIP_MASKS):
                use_scan = len(codes) * len(flip_masks) * _READS_PER_PROBE > len(
                    self._codes
                )
                yield (
                    batch_hits(num_flips)[i]
                    if use_scan
                    else self._hits(codes[i], flip_masks)
                )

        return [iter_hits(i) for i in range(len(codes))]

    def widening(
        self, code: np.ndarray, hits: Iterator[np.ndarray] | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Probe with increasing bit flips. ``hits`` is the code's iterator from a batch ``probe``.

        Each step yields the radius searched exhaustively so far, the newly found rows, and their
        Hamming distances, which may exceed that radius.
        """
        is_unseen = np.ones(len(self._codes), bool)
        for num_flips, is_hit in enumerate(hits or self.probe(code[None])[0]):
            rows = np.flatnonzero(is_hit & is_unseen)
            is_unseen &= ~is_hit
            distances = np.zeros(len(rows), np.int32)
            for row_words, query_word in zip(self._codes.take(rows, axis=0).T, code):
                distances += np.bitwise_count(row_words ^ query_word)
            yield len(self._buckets_of_rows) * (num_flips + 1) - 1, rows, distances

    def _hits(self, code: np.ndarray, flip_masks: np.ndarray) -> np.ndarray:
        probes = (self._slots(code)[:, None] ^ flip_masks).ravel()
        probes = probes.compress(self._is_filled.take(probes))
        starts = self._starts.take(probes)
        ends = self._starts.take(probes + 1)
        offsets = np.repeat(ends - np.cumsum(ends - starts), ends - starts)
        is_hit = np.zeros(len(self._codes), bool)
        is_hit[self._rows.take(offsets + np.arange(len(offsets)))] = True
        return is_hit

    def _hits_together(self, codes: np.ndarray, flip_masks: np.ndarray) -> np.ndarray:
        is_hit = np.zeros((len(self._codes), len(codes)), bool)
        for buckets, substrings in zip(self._buckets_of_rows, codes.view(np.uint16).T):
            is_probed = np.zeros((_TABLE_SIZE, len(codes)), bool)
            for probe_mask, substring in zip(is_probed.T, substrings):
                probe_mask[substring ^ flip_masks] = True
            is_hit |= is_probed.take(buckets, axis=0)
        return np.ascontiguousarray(is_hit.T)


class _Shard:
    """In-memory search index for a single shard."""

    def __init__(self, rows: pa.Table, hasher: Hasher):
        self._hasher = hasher
        self._ids = rows["id"].to_numpy()
        self._vectors = _to_matrix(rows["vector"], len(hasher.rotation))
        norms = rows["length"].to_numpy()
        self._length_range = np.array([norms.min(), norms.max()])
        codes = rows["code"].combine_chunks().flatten().to_numpy()
        self._tables = SubstringTables(
            codes.view(np.uint64).reshape(len(self._ids), -1)
        )

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple]:
        """Yield each query id with the ids and scores of its nearest neighbours."""
        for start in range(0, len(queries), _PROBE_BATCH_SIZE):
            batch = slice(start, start + _PROBE_BATCH_SIZE)
            unit_vectors, norms = zip(
                *(_normalize_vectors(query[None]) for query in queries[batch])
            )
            codes = np.vstack([self._hasher.codes(vector) for vector in unit_vectors])
            searches = map(self._tables.widening, codes, self._tables.probe(codes))
            for query_args in zip(query_ids[batch], queries[batch], norms, searches):
                yield query_args[0], *self._rerank(*query_args, k)

    def _rerank(
        self,
        query_id: int,
        query: np.ndarray,
        norm: np.ndarray,
        steps: Iterator[tuple],
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ids[:0]
        scores = np.zeros(0)
        radius = math.inf
        kth_score = -math.inf
        pending = distances = np.zeros(0, np.int32)
        for searched_radius, rows, new_distances in steps:
            in_radius = np.flatnonzero(new_distances <= radius)
            pending = np.append(pending, rows.take(in_radius))
            distances = np.append(distances, new_distances.take(in_radius))
            is_ready = distances <= min(searched_radius, radius)
            if is_ready.any():
                candidates = pending[is_ready]
                pending = pending[~is_ready]
                distances = distances[~is_ready]
                new_scores = self._inner_products(candidates, query)
                # Rows below the current k-th score cannot enter the top k, so skip sorting them.
                is_eligible = ~(new_scores < kth_score) & (
                    self._ids.take(candidates) != query_id
                )
                candidates = candidates[is_eligible]
                new_scores = new_scores[is_eligible]
                ids, scores = _top_k(
                    np.append(ids, self._ids[candidates]),
                    np.append(scores, new_scores),
                    k,
                )
                if len(ids) == k:
                    kth_score = scores[-1]
                    cosine = np.nan_to_num(
                        kth_score / norm / self._length_range, nan=-1
                    ).min()
                    radius = self._hasher.radius(cosine)
            if radius <= searched_radius:
                break
        return ids, scores

    def _inner_products(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute inner products row-wise so identical vectors score the same at any position."""
        products = self._vectors.take(rows, axis=0)
        products *= query
        return products.sum(axis=1)


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top k distinct ids and their scores, breaking ties by smallest id."""
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert Arrow lists to a float64 matrix, zero-padded or truncated to ``dimensions``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(dimensions, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = rows.select(col(id_col).cast("long"), vector_col).toDF("id", "vector")
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    return rows.filter(col("id").isNotNull() & is_finite & is_nonzero).distinct()


def build_index(
    vectors: DataFrame,
    bits: int = 256,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 42,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Index:
    """Fit the rotations on a hash-based sample of up to ``sample_rows`` rows and encode all rows.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Rows are deduplicated, and shorter vectors are zero-padded.
    """
    if bits < 64 or bits % 64:
        raise ValueError("A code is a whole number of 64-bit words.")
    ship_package(vectors.sparkSession)
    valid_df = materialize(_filter_valid_vectors(vectors, id_col, vector_col))
    row_count, dimensions = valid_df.agg(F.count("*"), F.max(size("vector"))).first()
    dimensions = dimensions or 1
    sample = valid_df.orderBy(xxhash64("id", "vector")).limit(sample_rows).toArrow()
    hasher = fit_hasher(_to_matrix(sample["vector"], dimensions), bits, seed)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors, norms = _normalize_vectors(
                _to_matrix(batch["vector"], dimensions)
            )
            words = hasher.codes(unit_vectors).view(np.int64).ravel()
            codes = pa.ListArray.from_arrays(
                np.arange(0, len(words) + 1, bits // 64), words
            )
            yield batch.append_column("length", pa.array(norms)).append_column(
                "code", codes
            )

    schema = f"{valid_df.schema.toDDL()}, length DOUBLE, code ARRAY<BIGINT>"
    return Index(valid_df.mapInArrow(encode, schema), row_count, hasher)


def search(
    index: Index,
    queries: DataFrame,
    k: int = 20,
    shard_rows: int | None = None,
    block_rows: int = QUERY_BLOCK_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, id and ``score``.

    The score is the double-precision inner product, with ties broken by smallest id. A query never
    matches its own id, and returns all other rows if there are fewer than ``k``. Queries are
    filtered as in ``build_index``. Vectors with the same id are deduplicated, keeping the best
    score. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    hasher = index.hasher
    dimensions = len(index.hasher.rotation)
    queries = materialize(_filter_valid_vectors(queries, id_col, vector_col))
    query_count, max_query_dims = queries.agg(
        F.count("*"), F.max(size("vector"))
    ).first()
    if index.row_count and (max_query_dims or 0) > dimensions:
        raise ValueError(
            f"A query has {max_query_dims} dimensions, but the index has {dimensions}."
        )
    shard_rows = shard_rows or min(_TABLE_SIZE, max(1, SHARD_BYTES // (8 * dimensions)))
    partition_counts = {
        "shard": max(1, math.ceil(index.row_count / shard_rows)),
        "block": max(1, math.ceil(query_count / block_rows)),
    }

    def group_by_tile(rows: DataFrame, hash_col: str, replica_col: str):
        partition_id = pmod(
            xxhash64("vector", "id"), lit(partition_counts[hash_col])
        ).cast("int")
        replica_id = explode(sequence(lit(0), lit(partition_counts[replica_col] - 1)))
        return (
            rows.withColumn(hash_col, partition_id)
            .withColumn(replica_col, replica_id)
            .groupBy("shard", "block")
        )

    def search_tile(rows, query_block):
        query_ids = [np.zeros(0, np.int64)]
        ids = [np.zeros(0, np.int64)]
        scores = [np.zeros(0)]
        if rows.num_rows and query_block.num_rows:
            shard = _Shard(rows, hasher)
            vectors = _to_matrix(query_block["vector"], dimensions)
            for query_id, top_ids, top_scores in shard.nearest(
                query_block["id"].to_numpy(), vectors, k
            ):
                query_ids.append(np.full(len(top_ids), query_id))
                ids.append(top_ids)
                scores.append(top_scores)
        columns = {"query_id": query_ids, "id": ids, "score": scores}
        return pa.table(
            {name: np.concatenate(chunks) for name, chunks in columns.items()}
        )

    candidates_df = (
        group_by_tile(index.rows, "shard", "block")
        .cogroup(group_by_tile(queries, "block", "shard"))
        .applyInArrow(search_tile, "query_id BIGINT, id BIGINT, score DOUBLE")
        .repartition("query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    top_k_df = candidates_df.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k_df.select("query_id", "rank", col("id").alias(id_col), "score")
