"""Test SimHash fingerprints, edges and connected components against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from loadcast.llm import simhash
from loadcast.llm.components import connected_components
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df


def compute_reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = generate_text(0, 900).split(" ")
    revisions = []
    for i in range(60):
        words[rng.randrange(len(words))] = f"edit{i}"
        revisions.append(" ".join(words))
    duplicates = [generate_text(1, 50)] * 40 + [
        generate_text(1, 50).replace("a", "A").replace(" ", " \t")
    ]
    unrelated = [generate_text(seed, 60) for seed in range(2, 20)]
    return [
        *enumerate([*revisions, *duplicates, *unrelated]),
        *make_edge_case_rows(9000),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    groups = compute_reference_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 2)
    )
    assert max(map(len, groups.values())) > 3
    result = []
    for (doc_id, _), fp in zip(rows, fingerprints):
        members = [
            other_id
            for (other_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in groups[fp]
        ]
        min_id = min((member for member in members if member is not None), default=None)
        result.append((doc_id, f"{fp:016x}", min_id, len(members)))
    return result


def test_groups_match_all_pairs_comparison(spark, rows, expected):
    assert_same_rows(
        simhash.find_near_duplicate_groups(create_documents_df(spark, rows)).collect(),
        expected,
    )


def test_deduplication_keeps_one_complete_row_per_group(spark, rows, expected):
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_rows = {
        row for row, (doc_id, _, min_id, _) in zip(rows, expected) if doc_id == min_id
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected_rows)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    (spark_hash,) = spark.range(1).select(xxhash64(lit("ab É c"))).first()
    assert simhash.fingerprint("AB\nÉ  c".encode()) == spark_hash


@pytest.mark.parametrize(("distance", "blocks"), [(2, 8), (3, 5), (0, 1)])
def test_blocking_preserves_components_with_few_edges_in_dense_groups(
    spark, distance, blocks
):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, -1, rng.getrandbits(63), -rng.getrandbits(63)):
        for _ in range(250):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))
            )
            fingerprints.add((centre ^ flip_mask) % 2**64 - 2**63)
    fingerprints.update(range(2**40, 2**40 + 512))
    fingerprints_df = create_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint BIGINT"
    )

    edges = simhash.link_fingerprints(fingerprints_df, distance, blocks).collect()

    pairs = find_pairs_within_distance(fingerprints, distance)
    assert compute_reference_components(
        fingerprints, edges
    ) == compute_reference_components(fingerprints, pairs)
    assert len(edges) <= len(pairs) // 3


def test_chain_and_star_components_merge_across_tasks(spark):
    nodes = random.Random(2).sample(range(-60, 60), 120)
    edges = [
        *zip(nodes[:80], nodes[1:80]),
        *((nodes[80], leaf) for leaf in nodes[81:]),
        (99, 99),
    ]
    edges_df = create_df(spark, edges * 2, "one BIGINT, other BIGINT").repartition(6)

    actual = connected_components(edges_df, links_per_task=20).collect()

    groups = compute_reference_components(nodes, edges[:-1])
    assert_same_rows(
        actual,
        [(node, min(group)) for node, group in groups.items() if node != min(group)],
    )
    assert Counter(root for _, root in actual).most_common(1)[0][1] == 79


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(create_documents_df(spark, [])).collect()
        == []
    )
