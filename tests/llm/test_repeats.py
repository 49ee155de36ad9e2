"""Test suffix ranks against naive sorting and repeat removal against brute-force window counts."""

import random
import re
import subprocess
import sys
import tracemalloc
from collections import Counter
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from loadcast.execution import run_concurrently
from loadcast.llm import repeats
from loadcast.llm.integer_arrays import (
    pack,
    pack_slices,
    argsort_tuples,
    unpack,
    unpack_slices,
)
from loadcast.llm.ranking import Ranker
from loadcast.llm.runtime import ScratchStore
from loadcast.llm.suffix_array import repeated_prefixes, suffix_ranks
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, get_physical_plan

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
NUMBERS = st.integers(0, 3) | st.integers(0, 2**24) | st.integers(0, 2**62)


def compute_reference_removal(rows, length):
    """Yield each row's document ID, byte length, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removed[i : i + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.item)
            if is_removed
        ]
        remaining = np.frombuffer(text, np.uint8)[~removed].tobytes()
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], remaining


def assert_removal_matches_reference(docs_df, rows, length, block_size):
    results = repeats.remove_repeats(docs_df, length, block_size).collect()
    actual = [(*row[:2], list(map(tuple, row.spans)), row.kept) for row in results]
    assert_same_rows(actual, compute_reference_removal(rows, length))


@HYPOTHESIS_SETTINGS
@given(rows=st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS), max_size=30))
def test_columns_sort_lexicographically_after_pack_round_trip(rows):
    columns = list(np.array(rows, np.int64).reshape(-1, 3).T)
    order, is_group_start = argsort_tuples(unpack(pack(*columns)))
    assert [rows[i] for i in order] == sorted(rows)
    assert [rows[i] for i in order[is_group_start]] == sorted(set(rows))
    assert unpack(pack(columns[0][order]))[0].tolist() == sorted(columns[0])


@HYPOTHESIS_SETTINGS
@given(data=st.data(), values=st.lists(NUMBERS, min_size=1, max_size=3))
def test_sort_is_stable_with_multi_column_ties(data, values):
    rows = data.draw(st.lists(st.tuples(*[st.sampled_from(values)] * 4), max_size=40))
    order, is_group_start = argsort_tuples(
        list(np.array(rows, np.uint64).reshape(-1, 4).T)
    )
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)
    assert [rows[i] for i in order[is_group_start]] == sorted(set(rows))


def test_redundant_sort_columns_do_not_increase_peak_memory():
    def measure_peak_memory(columns):
        tracemalloc.start()
        try:
            argsort_tuples(columns)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    columns = list(
        np.random.default_rng(8).integers(2**24, size=(12, 50_000), dtype=np.uint32)
    )
    assert measure_peak_memory(columns) < 1.1 * measure_peak_memory(columns[:3])


@HYPOTHESIS_SETTINGS
@given(blocks=st.lists(st.lists(st.tuples(NUMBERS, NUMBERS), min_size=2), min_size=1))
def test_unpack_slices_concatenates_mixed_width_slices(blocks):
    slices = [
        item
        for rows in blocks
        for item in pack_slices(np.array(rows).T, [0, 1, 1, len(rows)])
    ]
    columns, lengths = unpack_slices(packed for _, packed in slices)
    assert [slice_id for slice_id, _ in slices] == [0, 2] * len(blocks)
    assert lengths == [length for rows in blocks for length in (1, len(rows) - 1)]
    assert list(zip(*(column.tolist() for column in columns))) == sum(blocks, [])


@HYPOTHESIS_SETTINGS
@given(text=st.text("ab", min_size=12, max_size=60), length=st.integers(1, 12))
def test_repeated_window_always_has_repeated_anchor(text, length):
    hashes, starts = repeats.find_anchors(text.encode(), length)
    windows = [text[i : i + length] for i in range(len(text) - length + 1)]
    window_anchors = hashes[np.searchsorted(starts, range(len(windows)), "right") - 1]
    assert all(
        (hashes == anchor).sum() > 1
        for window, anchor in zip(windows, window_anchors)
        if windows.count(window) > 1
    )


@pytest.mark.parametrize("length", [200, 2000])
def test_long_text_without_repeats_has_unique_anchors(length):
    hashes, _ = repeats.find_anchors(random.Random(3).randbytes(300_000), length)
    assert len(set(hashes.tolist())) == len(hashes)


@HYPOTHESIS_SETTINGS
@given(
    texts=st.lists(st.text("ab", min_size=12, max_size=40).map(str.encode), min_size=1),
    length=st.integers(1, 12),
)
def test_batched_anchors_match_per_text_anchors(texts, length):
    hashes, widths, counts = [], [], []
    for text in texts:
        text_hashes, starts = repeats.find_anchors(text, length)
        hashes += [*text_hashes.tolist(), 0]
        widths += [*np.diff(starts, append=len(text) - length + 1).tolist(), 0]
        counts.append(len(text_hashes) + 1)
    batched = repeats.find_anchors_batch(texts, length)
    assert [array.tolist() for array in batched] == [hashes, widths, counts]


def test_worker_setup_excludes_loaded_modules_from_gc():
    program = (
        "import gc; from loadcast.llm import runtime; runtime.settle_worker();"
        "runtime.pa.array([b'row']); print(len(gc.get_objects()))"
    )
    root = Path(__file__).parents[2]
    assert (
        int(subprocess.check_output([sys.executable, "-c", program], cwd=root)) < 1000
    )


def test_suffix_sort_does_not_materialise_single_use_ranks(spark):
    stored_columns = []

    class SpyScratchStore(ScratchStore):
        def store(self, df):
            stored_columns.append(df.columns)
            return super().store(df)

    symbols = pack(np.frombuffer(b"ab" * 101 + b"c", np.uint8))
    text_df = spark.createDataFrame(
        [(0, symbols)], "block BIGINT, symbols BINARY"
    ).coalesce(1)
    ((_, ties),) = repeated_prefixes(
        text_df, 200, Ranker(SpyScratchStore(spark), 256)
    ).collect()
    assert np.flatnonzero(unpack(ties)[0]).tolist() == [0, 2]
    # Expect two writes: the result, and the one reduced string that is both sampled and merged.
    assert stored_columns.count(["block", "values"]) == 2


def test_ranks_are_joined_to_blocks_without_shuffling_blocks(spark):
    ranker = Ranker(ScratchStore(spark), 256, buckets=5)
    schema = "block BIGINT, records BINARY"
    records = [[7, 0, 3], [], [0], [3, 3, 9], [7, 0, 3], [5]]
    rows = [
        (block_id, pack(np.array(values, np.uint8)))
        for block_id, values in enumerate(records)
    ]
    blocks = ranker.store_blocks(spark.createDataFrame(rows, schema).coalesce(2))
    ranked_df = ranker.rank(blocks, unpack).map_blocks(
        blocks, iter, f"{schema}, ranks BINARY"
    )

    (shuffle_input,) = re.findall(r"Exchange.*\n(.*)", get_physical_plan(ranked_df))
    assert "FileScan" in shuffle_input and "answers" in shuffle_input
    ranks = [unpack(row.ranks)[0].tolist() for row in sorted(ranked_df.collect())]
    assert ranks == [[3, 0, 1], [], [0], [1, 1, 4], [3, 0, 1], [2]]
    assert not spark.catalog.listTables("default", "scratch_*")


def test_suffix_ranks_match_sorted_prefixes(spark):
    rng = random.Random(5)
    base_text = bytes(rng.choices(b"ab", k=700))
    strings = [
        base_text[rng.randrange(200) : rng.randrange(400, 700)] for _ in range(8)
    ]
    strings += [
        b"a" * 400,
        b"abc" * 150,
        b"",
        b"b",
        bytes(rng.choices(range(1, 256), k=300)),
    ]
    blocks = [b"\0".join(strings[start::4]) for start in range(4)]
    text_df = spark.createDataFrame(
        [
            (block_id, pack(np.frombuffer(block, np.uint8)))
            for block_id, block in enumerate(blocks)
        ],
        "block BIGINT, symbols BINARY",
    ).coalesce(2)

    def check_ranks(depth):
        ranked = dict(
            suffix_ranks(text_df, depth, Ranker(ScratchStore(spark), 256)).collect()
        )
        prefixes = [
            [block[i : i + depth] for i in range(len(block))] for block in blocks
        ]
        valid_prefixes = {
            p for group in prefixes for p in group if len(p) == depth and 0 not in p
        }
        prefix_ranks = {
            prefix: rank for rank, prefix in enumerate(sorted(valid_prefixes), start=1)
        }
        for block_id, group in enumerate(prefixes):
            assert unpack(ranked[block_id])[0].tolist() == [
                prefix_ranks.get(p, 0) for p in group
            ]

    run_concurrently(spark, [partial(check_ranks, depth) for depth in (2, 7, 25, 200)])


def test_removal_matches_brute_force(spark):
    passage = generate_text("passage", 300).encode("ascii", "ignore").decode()
    rng = random.Random(6)

    def mutate_char(text):
        position = rng.randrange(len(text))
        return text[:position] + "ü" + text[position + 1 :]

    texts = [
        *(
            f"{n}{passage[300 * n :][:size]}{n}"
            for n, size in enumerate((199, 200, 201))
        ),
        *(f"<{passage[300 * n :][:size]}>" for n, size in enumerate((199, 200, 201))),
        *(
            "x" * 200,
            "y" * 201,
            "za" * 101,
            "aaab" * 3000,
            passage[1000:1100],
            passage[1100:1250],
        ),
        f"({passage[1000:1250]})",
        f"{generate_text('twice', 60)} in between {generate_text('twice', 60)}",
        *(mutate_char(mutate_char(generate_text("near", 200))) for _ in range(12)),
        *(
            f"{generate_text(n, 40)} {generate_text('common', 50)} {generate_text(n + 50, 40)}"
            for n in range(1, 40)
        ),
        generate_text("long", 12_000)[60_000:66_000],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(12_000)]
    assert_removal_matches_reference(
        create_documents_df(spark, rows), rows, 200, block_size=8192
    )


def test_removal_recovers_from_task_failures(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    rng = random.Random(7)
    rows = [(i, "".join(rng.choices("abc", k=i))) for i in range(80)]
    docs_df = create_documents_df(spark, rows)
    flaky_df = docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema)
    assert_removal_matches_reference(flaky_df, rows, 9, block_size=512)


def test_strip_repeats_preserves_columns_and_utf8_boundaries(spark):
    rows = [
        (1, "oneéshared bytes…end"),
        (2, "twoĩshared bytes‡fin"),
        (3, None),
        (None, "alone"),
    ]
    docs_df = create_documents_df(spark, rows)
    stripped_df = repeats.strip_repeats(docs_df, min_bytes=6)
    assert stripped_df.columns == docs_df.columns
    expected = [(1, "oneend"), (2, "twofin"), *rows[2:]]
    assert_same_rows(stripped_df.select("doc_id", "text").collect(), expected)


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 100)), (2, None)]])
def test_input_without_repeats_is_unchanged_and_leaves_one_scratch_table(spark, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(checkpoint_dir.glob("scratch-*/*"))
    assert_removal_matches_reference(
        create_documents_df(spark, rows), rows, 200, repeats.BLOCK_SIZE
    )
    assert len(set(checkpoint_dir.glob("scratch-*/*")) - existing_tables) == 1
