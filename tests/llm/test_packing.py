"""Test split points against a quadratic search and packing by reconstructing the documents."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise
from operator import attrgetter

import pytest
from tokenizers import Tokenizer

from loadcast.llm.packing import assemble_sequences, choose_split_points, pack_documents
from loadcast.llm.tokenization import ids_as_array, tokenizer_path
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

WINDOW = 256
UNPUNCTUATED_ROW = (
    -5,
    generate_text("run-on", 700).replace(".", "").replace("\n", " "),
)
PROSE_ROWS = [(i * 7, generate_text(i, 5 + i % 9 * 25)) for i in range(120)]
ROWS = [UNPUNCTUATED_ROW, *PROSE_ROWS, *make_edge_case_rows(5000)]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path("byte_bpe_50k.json")


def pack(spark, vocabulary, rows, partitions=3):
    docs_df = create_documents_df(spark, rows, partitions)
    return pack_documents(docs_df, vocabulary, WINDOW, shard_bytes=20_000)


def collect_unpacked_rows(df, column="ids"):
    return df.withColumn(column, ids_as_array(column)).collect()


@pytest.fixture(scope="module")
def pieces(spark, vocabulary):
    return sorted(
        collect_unpacked_rows(pack(spark, vocabulary, ROWS)),
        key=attrgetter("sequence_id", "offset"),
    )


@pytest.mark.parametrize("seed", range(20))
def test_split_cost_matches_quadratic_search(seed):
    rng, window = random.Random(seed), 20
    positions = list(
        accumulate((rng.randint(1, seed + 1) for _ in range(60)), initial=0)
    )
    penalties = {position: rng.choice([0, 3, 3, 25]) for position in positions}

    def cost(start, end):
        return window - (end - start) + penalties[end]

    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = min(
            min_cost[start] + cost(start, end)
            for start in min_cost
            if end - start <= window
        )
    windows = list(
        pairwise(choose_split_points(positions, list(penalties.values()), window))
    )
    assert (windows[0][0], windows[-1][1]) == (0, positions[-1])
    assert all(end - start <= window for start, end in windows)
    assert sum(cost(*bounds) for bounds in windows) == min_cost[positions[-1]]


def test_pieces_reconstruct_every_document_in_order(vocabulary, pieces):
    reconstructed = []
    for piece in pieces:
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        doc_id, doc_tokens, ids = reconstructed[-1]
        assert (piece.doc_id, piece.doc_tokens, piece.start) == (
            doc_id,
            doc_tokens,
            len(ids),
        )
        assert piece.length == len(piece.ids) > 0
        ids.extend(piece.ids)

    tokenizer = Tokenizer.from_file(vocabulary)
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 0]) for doc_id, text in ROWS
    ]
    assert_same_rows(
        reconstructed, [(doc_id, len(ids), ids) for doc_id, ids in expected]
    )
    doc_ids = [doc_id for doc_id, _, _ in reconstructed]
    assert doc_ids == sorted(doc_ids[:-2]) + [None, None]


def test_sequences_are_contiguous_and_nearly_full(pieces):
    lengths = []
    for _, sequence_pieces in groupby(pieces, attrgetter("sequence_id")):
        offsets, sizes = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert list(offsets) == list(accumulate(sizes[:-1], initial=0))
        lengths.append(sum(sizes))
    assert max(lengths) == WINDOW and sum(lengths) > 0.85 * WINDOW * len(lengths)
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 1


def test_sentence_that_fits_window_is_never_split(vocabulary, pieces):
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = dict(PROSE_ROWS)
    non_final_pieces = [
        p for p in pieces if p.doc_id in texts and p.start + p.length < p.doc_tokens
    ]
    assert {tokenizer.decode(piece.ids[-1:]) for piece in non_final_pieces} == {
        ".",
        "\n",
    }


def test_packing_is_independent_of_row_order_and_partitioning(
    spark, vocabulary, pieces
):
    assert_same_rows(
        collect_unpacked_rows(pack(spark, vocabulary, ROWS[::-1], partitions=7)), pieces
    )


@pytest.mark.parametrize("hot_id", [1000, None])
def test_hot_key_is_spread_across_shards(spark, vocabulary, hot_id):
    rows = [(i, generate_text(i, 50)) for i in range(2000)]
    rows += [(hot_id, generate_text("hot", 50))] * 1003
    packed = pack(spark, vocabulary, rows).orderBy("sequence_id", "offset").collect()
    first_pieces = [piece for piece in packed if piece.start == 0]

    expected_ids = sorted(
        (doc_id for doc_id, _ in rows), key=lambda id_: (id_ is None, id_)
    )
    assert [piece.doc_id for piece in first_pieces] == expected_ids
    assert sum(piece.length for piece in packed) == sum(
        piece.doc_tokens for piece in first_pieces
    )
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in first_pieces).values()) < 200
    )
    assert_same_rows(
        pack(spark, vocabulary, rows[::-1], partitions=7).collect(), packed
    )


@pytest.mark.parametrize(("text", "stored"), [("a b", WINDOW), ("a b c", 4)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, vocabulary, text, stored
):
    sequences_df = assemble_sequences(
        pack(spark, vocabulary, [(1, text)]), WINDOW, pad_id=7
    )
    (row,) = collect_unpacked_rows(sequences_df, "input_ids")
    assert row.input_ids[row.n_tokens - 1 :] == [0] + [7] * (stored - row.n_tokens)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_null_or_empty_text_packs_to_eos_token_only(spark, vocabulary, rows):
    packed = collect_unpacked_rows(
        pack(spark, vocabulary, rows).select("doc_id", "ids")
    )
    assert_same_rows(packed, [(doc_id, [0]) for doc_id, _ in rows])
