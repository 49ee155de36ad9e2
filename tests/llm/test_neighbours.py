"""Test probing against brute-force Hamming distances and recall against exact search."""

import math
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pytest

from loadcast.llm import neighbours
from tests.llm.corpus import create_embeddings_df
from tests.support import assert_same_rows


def generate_points(kind, count=2400):
    rng = np.random.default_rng(8)
    if kind == "clustered":
        centres = rng.standard_normal((12, 48)) + 1
        return centres[rng.integers(12, size=count)] + 0.4 * rng.standard_normal(
            (count, 48)
        )
    points = rng.standard_normal((count, {"flat": 3, "wide": 300}.get(kind, 64)))
    if kind == "uneven lengths":
        points *= rng.lognormal(0, 0.7, (count, 1))
    if kind == "hot":
        points[::3] = points[0]
    return points


def search(spark, rows, **options):
    embeddings_df = create_embeddings_df(spark, rows)
    index = neighbours.build_index(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    return sorted(neighbours.search(index, queries_df, **options).collect())


def test_probing_finds_all_codes_within_radius():
    rng = np.random.default_rng(9)
    flips = rng.random((3000, 128)) < rng.random((3000, 1)) / 2
    centre = rng.integers(2**63, size=2, dtype=np.uint64)
    codes = np.packbits(flips, axis=1).view(np.uint64) ^ centre
    expected = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    actual = {}
    for radius, rows, distances in neighbours.SubstringTables(codes).widening(codes[0]):
        assert not actual.keys() & set(rows.tolist())
        actual.update(zip(rows.tolist(), distances.tolist()))
        assert actual.keys() >= set(np.flatnonzero(expected <= radius).tolist())
        assert radius > 7 or len(actual) < len(codes) / 2
    assert actual == dict(enumerate(expected.tolist()))


@pytest.mark.parametrize("row_count", [1, 256, 3000])
def test_batched_probe_matches_only_rows_in_each_querys_buckets(row_count):
    codes = np.random.default_rng(10).integers(
        2**64, size=(row_count + 4, 2), dtype=np.uint64
    )
    codes[::3] = codes[0]
    indexed, queries = codes[:row_count], codes[-5:]
    for code, steps in zip(
        queries, neighbours.SubstringTables(indexed).probe(queries), strict=True
    ):
        distances = np.bitwise_count((indexed ^ code).view(np.uint16))
        expected = [(distances == distance).any(axis=1) for distance in range(17)]
        assert np.array_equal(list(steps), expected)


def test_batched_queries_share_wide_probes_and_match_single_queries(monkeypatch):
    points, probe_sizes = generate_points("hot"), []
    ids = np.arange(len(points)) // 2
    hasher = neighbours.fit_hasher(points, 256, seed=1)
    rows = {
        "id": ids,
        "vector": list(points),
        "length": np.linalg.norm(points, axis=1),
        "code": list(hasher.codes(points).view(np.int64)),
    }
    shard = neighbours._Shard(pa.table(rows), hasher)
    original_hits_together = neighbours.SubstringTables._hits_together

    def spy_hits_together(tables, codes, flips):
        probe_sizes.append(len(flips))
        return original_hits_together(tables, codes, flips)

    def find_nearest(start, end):
        results = shard.nearest(ids[start:end], points[start:end], 20)
        return [[array.tolist() for array in result] for result in results]

    expected = [find_nearest(i, i + 1)[0] for i in range(35)]
    monkeypatch.setattr(neighbours.SubstringTables, "_hits_together", spy_hits_together)
    assert find_nearest(0, 35) == expected
    assert probe_sizes.count(math.comb(16, 5)) == 3


def test_learned_rotation_quantises_better_than_random_rotation():
    points = generate_points("clustered")
    learned_rotation = neighbours.fit_hasher(points, 64, seed=1).rotation[:, :48]
    random_rotation = np.linalg.qr(np.random.default_rng(1).standard_normal((48, 48)))[
        0
    ]
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(48))
    assert (
        np.abs(points @ learned_rotation).sum()
        > 1.1 * np.abs(points @ random_rotation).sum()
    )


@pytest.mark.parametrize(
    "kind", ["even", "clustered", "uneven lengths", "hot", "flat", "wide"]
)
def test_recall_is_at_least_90_percent_and_scores_are_exact(spark, kind):
    points = generate_points(kind).astype(np.float32)
    results = search(spark, list(enumerate(points)), shard_rows=1300, block_rows=70)

    points, recalls = points.astype(float), []
    for query_id, rows in groupby(results, attrgetter("query_id")):
        _, ranks, ids, scores = zip(*rows)
        inner_products = (points * points[query_id]).sum(axis=1)
        inner_products[query_id] = -math.inf
        expected_order = np.argsort(-inner_products, kind="stable").tolist()
        assert ranks == tuple(range(1, 21)) and scores == tuple(
            inner_products[list(ids)]
        )
        assert list(ids) == sorted(ids, key=expected_order.index)
        recalls.append(len(set(ids) & set(expected_order[:20])) / 20)
    assert len(recalls) == 120 and np.mean(recalls) >= 0.9


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, -math.inf],
    ]
    rows = [(0, [1, 2]), (0, [1, 2]), (3, [1, 1]), (2, [3]), (2, [1, 0])]
    rows += [(1, [-4, -4]), (None, [9, 9])]
    rows += [(20 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)]
    assert_same_rows(
        search(spark, rows), [(0, 1, 2, 3.0), (0, 2, 3, 3.0), (0, 3, 1, -12.0)]
    )


def test_batched_queries_handle_duplicates_shared_ids_and_nulls(spark):
    rows = [
        (0, [1, 0]),
        (0, [0, 2]),
        (20, [1, 1]),
        (20, [1, 1]),
        (40, None),
        (None, [5, 5]),
    ]
    assert_same_rows(
        search(spark, [*rows, (1, [1, 1])], k=1), [(0, 1, 1, 2.0), (20, 1, 0, 2.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows) == []
