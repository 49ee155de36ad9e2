"""Test encoding, decoding and token counts against the reference tokenizer libraries."""

import json
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from loadcast.llm import bpe, tokenization
from loadcast.llm.token_counts import count_tokens
from loadcast.llm.tokenization import BulkEncoder, ids_as_array, tokenizer_path
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df

ROWS = [
    *make_edge_case_rows(),
    (1, "ab" * 30_000),
    (2, " " * 5000 + "x"),
    (3, " a" * 512),
    (4, " a" * 513),
]
_PIECES = st.sampled_from(
    [" ", " ", "\n", "\t", "\xa0", "\u2028", "'s", "the", "<|endoftext|>"]
)
TEXTS = st.lists(_PIECES | st.text(max_size=3), max_size=12).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def fragments(vocabulary):
    return bpe.FragmentEncoder(vocabulary)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_encoding_and_decoding_match_reference(spark, vocabulary, library):
    encoded_df = bpe.encode_texts(
        create_documents_df(spark, ROWS), vocabulary, with_decoded=True
    )
    expected = []
    for doc_id, text in ROWS:
        ids = encode_token_ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, pack_token_ids(ids), decoded, ids))
    assert_same_rows(encoded_df.select("*", ids_as_array("ids")).collect(), expected)
    assert_same_rows(
        bpe.decode_ids(encoded_df, vocabulary).collect(), [row[::2] for row in expected]
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, max_size=6))
def test_splitting_batching_and_cache_eviction_preserve_token_ids(
    library, fragments, texts
):
    encoder = BulkEncoder(fragments.encode, splittable=True, capacity=4)
    expected = [encode_token_ids(library, text) for text in texts]
    utf8_texts = list(map(str.encode, texts))
    assert encoder.encode(utf8_texts, batch_bytes=8).to_pylist() == expected
    assert encoder.count(utf8_texts).tolist() == list(map(len, expected))


def test_forced_boundaries_are_byte_pairs_absent_from_all_tokens(library, fragments):
    tokens = [
        token.removesuffix("</w>")
        for token in library.get_vocab(with_added_tokens=False)
    ]
    vocab_pairs = {token[i : i + 2] for token in tokens for i in range(len(token))}
    text = generate_text(1, 40) + "".join(map(chr, range(0, 0x3000, 7)))
    ((byte_chars, _),) = ByteLevel(
        add_prefix_space=False, use_regex=False
    ).pre_tokenize_str(text)
    is_boundary = fragments.table.forced_boundaries(
        np.frombuffer(text.encode(), np.uint8)
    ).tolist()
    assert is_boundary == [
        byte_chars[i : i + 2] not in vocab_pairs for i in range(len(byte_chars) - 1)
    ]
    assert set(is_boundary) == {True, False}


def test_unicode_splitting_and_merging_match_reference(library, fragments):
    code_points = [
        *range(0x500),
        *range(0x500, 0xD800, 37),
        *range(0xE000, 0x20000, 101),
    ]
    texts = [
        f"A{char}b {char}{char}1{char}'s.{char} \n{char}"
        for char in map(chr, code_points)
    ]
    assert fragments.encode(texts).to_pylist() == [
        encode_token_ids(library, text) for text in texts
    ]


def test_decoding_skips_unknown_ids_and_handles_truncated_utf8(
    spark, vocabulary, library
):
    truncated_ids = encode_token_ids(library, "a🎉語")[:-1]
    values = [None, b"", pack_token_ids([10**6, *truncated_ids])]
    encoded_df = create_df(spark, enumerate(values), "doc_id INT, ids BINARY")
    decoded = [row.decoded for row in bpe.decode_ids(encoded_df, vocabulary).collect()]
    assert decoded == ["", "", library.decode(truncated_ids)]


def test_token_counts_match_reference(spark, vocabulary, library):
    counts_df = count_tokens(
        create_documents_df(spark, ROWS), vocabulary, batch_bytes=4096
    )
    expected = [
        (n, len((text or "").encode()), len(encode_token_ids(library, text)))
        for n, text in ROWS
    ]
    assert_same_rows(counts_df.collect(), [(*row, row[-1] > 512) for row in expected])


def test_sentencepiece_token_counts_match_reference(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    counts_df = count_tokens(create_documents_df(spark, ROWS), path).select(
        "doc_id", "n_tokens"
    )
    encode = SentencePieceProcessor(model_file=path).encode
    assert_same_rows(
        counts_df.collect(), [(n, len(encode(text or ""))) for n, text in ROWS]
    )


def test_batches_are_balanced_with_skewed_text_lengths():
    texts = [generate_text(1, 20_000).encode(), b"", *[b"short one"] * 900]
    batches = list(tokenization.iter_balanced_batches(texts, 4000))
    sizes = [sum(len(chunk) + 1 for _, chunk in batch) for batch in batches]
    assert all(4000 <= size < 5100 for size in sizes[:-1])
    assert b"".join(chunk for batch in batches for _, chunk in batch) == b"".join(texts)


def test_prefix_space_tokenizer_does_not_split_or_truncate_input(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer.add_prefix_space = True
    expected = encode_token_ids(tokenizer, "one\ntwo\nthree")
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    encoder = tokenization.create_library_encoder(str(tmp_path / "prefixed.json"))
    assert encoder.encode([b"one\ntwo\nthree"]).to_pylist() == [expected]


def test_rejects_unsupported_options(tmp_path):
    config = {"model": {"type": "BPE", "dropout": 0.1}, "added_tokens": []}
    config |= dict.fromkeys(("normalizer", "pre_tokenizer", "decoder"))
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.read_config(tmp_path / "random.json")


def test_empty_input_returns_no_rows(spark, vocabulary):
    empty_df = create_documents_df(spark, [])
    assert (
        bpe.decode_ids(bpe.encode_texts(empty_df, vocabulary), vocabulary).collect()
        == []
    )
    assert count_tokens(empty_df, vocabulary).collect() == []
