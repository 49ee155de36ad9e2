"""Byte-pair encoding (BPE) and decoding, with words split at forced boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so there is always
a token boundary between them. The fragments between these boundaries are merged independently and
their ids concatenated, which gives exactly the same ids as encoding the whole word. Fragments are
independent, so merging is vectorized over thousands of them, and short, so it takes few iterations.

This module implements merging and decoding. Normalization and pre-tokenization depend on Unicode
tables, so they are delegated to ``tokenizers`` except for Latin text, where all versions agree.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from loadcast.llm.runtime import batch_by_size, map_rows
from loadcast.llm.text import get_column_type, utf8_bytes
from loadcast.llm.tokenization import (
    BATCH_BYTES,
    ID_DTYPE,
    BulkEncoder,
    load_tokenizer,
    pack_ids,
    get_preprocessing_steps,
    match_pre_tokenizer_rule,
)

_ABSENT = -1
_LATIN = "\t\n\r" + "".join(map(chr, [*range(0x20, 0x7F), *range(0xA1, 0x250)]))
_is_latin = re.compile(f"[{re.escape(_LATIN)}]*").fullmatch
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHAR = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted(set(range(0x100)) - set(_VISIBLE_BYTES)))
}


def read_config(path: str) -> dict:
    """Load a byte-level BPE tokenizer config. Raise ``ValueError`` for unsupported options."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    decoder = config["decoder"]
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    for token in config["added_tokens"]:
        unsupported += [name for name in _UNSUPPORTED_TOKEN_OPTIONS if token[name]]
    if model["type"] != "BPE":
        unsupported.append(f"model {model['type']}")
    if [step["type"] for step in get_preprocessing_steps(config)][-1:] != ["ByteLevel"]:
        unsupported.append("symbols other than bytes")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"decoder {decoder['type']}")
    if unsupported:
        raise ValueError(
            f"{path} uses what is not supported: {', '.join(unsupported)}."
        )
    return config


class MergeTable:
    """A vocabulary's BPE merge rules, applied to words in vectorized batches."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if any(
            token_ranks.get(part, -1) > rank
            for rank, pair in enumerate(merges)
            for part in pair
        ):
            raise ValueError("A merge uses a token that only a later merge makes.")
        chars = sorted(_BYTE_OF_CHAR, key=_BYTE_OF_CHAR.get)
        self._id_of_byte = np.array(
            [
                [vocab.get(char + suffix, _ABSENT) for char in chars]
                for suffix in ("", word_suffix)
            ],
            np.int32,
        )
        if (self._id_of_byte == _ABSENT).any():
            raise ValueError("The vocabulary lacks a token for some byte.")
        # Every adjacent byte pair in a token was the boundary of one of the merges that built it.
        self._is_forced = np.ones((256, 256), bool)
        for left, right in merges:
            self._is_forced[_BYTE_OF_CHAR[left[-1]], _BYTE_OF_CHAR[right[0]]] = False
        # Append a sentinel key larger than any real pair; its rank means "no merge".
        pair_keys = np.array(
            [*(vocab[left] << 31 | vocab[right] for left, right in merges), 2**62]
        )
        self._rank_of_pair = np.argsort(pair_keys).astype(np.int32)
        self._pairs = np.sort(pair_keys)
        self._no_merge = len(merges)
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    def forced_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that no token can span."""
        return self._is_forced[data[:-1], data[1:]]

    def encode(self, data: np.ndarray, is_word_end: np.ndarray) -> np.ndarray:
        """Return the id of the token starting at each byte, or ``_ABSENT`` if none starts there."""
        is_fragment_end = is_word_end.copy()
        is_fragment_end[:-1] |= self.forced_boundaries(data)
        return self._merge(
            self._id_of_byte[is_word_end.view(np.uint8), data], is_fragment_end
        )

    def _merge(self, symbols: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Repeatedly apply each fragment's lowest-rank merge, left to right, until none applies."""
        positions, is_stale = np.arange(len(symbols)), np.ones(len(symbols), bool)
        ranks = np.empty(len(symbols), np.int32)
        while len(positions):
            stale_idx = np.flatnonzero(is_stale & ~is_last)
            ranks[stale_idx] = self._ranks(
                symbols[positions[stale_idx]], symbols[positions[stale_idx + 1]]
            )
            last_idx = np.flatnonzero(is_last)
            ranks[last_idx], sizes = self._no_merge, np.diff(last_idx, prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, last_idx - sizes + 1), sizes
            )
            is_active = min_ranks != self._no_merge
            left_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run of identical symbols, so merge every other pair.
            run_starts = np.maximum.accumulate(
                left_idx * (np.diff(left_idx, prepend=-2) > 1)
            )
            left_idx = left_idx[(left_idx - run_starts) & 1 == 0]

            symbols[positions[left_idx]] = self._merged[ranks[left_idx]]
            symbols[positions[left_idx + 1]] = _ABSENT
            is_last[left_idx], is_active[left_idx + 1] = is_last[left_idx + 1], False
            is_stale = np.zeros(len(positions), bool)
            is_stale[left_idx] = is_stale[left_idx - 1] = True
            active_idx = np.flatnonzero(is_active)
            positions, ranks, is_last, is_stale = (
                a[active_idx] for a in (positions, ranks, is_last, is_stale)
            )
        return symbols

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 31 | right
        idx = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[idx] == pair_keys, self._rank_of_pair[idx], self._no_merge
        )


class FragmentEncoder:
    """Splits texts into special tokens and words, then applies BPE merges to each word fragment."""

    def __init__(self, path: str):
        config = read_config(path)
        self.table = MergeTable(config["model"])
        self.rule = match_pre_tokenizer_rule(config)
        self._path = path
        self._find_words = (
            self.rule and _compile_latin_pattern(self.rule.pattern).findall
        )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode(self, texts: list[str]) -> pa.ListArray:
        if not self._special.search("".join(texts)):
            return self._encode_ordinary(texts)
        split_texts = list(map(self._special.split, texts))
        ordinary_ids = self._encode_ordinary(
            [part for parts in split_texts for part in parts[::2]]
        )
        ordinary_iter = iter(ordinary_ids.to_pylist())
        encoded = []
        for parts in split_texts:
            encoded.append(next(ordinary_iter))
            for special_token in parts[1::2]:
                encoded[-1] += [self._specials[special_token], *next(ordinary_iter)]
        return pa.array(encoded, ordinary_ids.type)

    def _encode_ordinary(self, texts: list[str]) -> pa.ListArray:
        words_by_text = list(map(self._words, texts))
        words = list(chain.from_iterable(words_by_text))
        word_offsets = np.cumsum([0, *map(len, words)])
        is_word_end = np.zeros(word_offsets[-1], bool)
        is_word_end[word_offsets[1:] - 1] = True
        ids = self.table.encode(np.frombuffer(b"".join(words), np.uint8), is_word_end)
        token_starts = np.flatnonzero(ids != _ABSENT)
        text_offsets = word_offsets[np.cumsum([0, *map(len, words_by_text)])]
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, text_offsets), ids[token_starts]
        )

    def _words(self, text: str) -> list[bytes]:
        if self.rule and _is_latin(text):
            words = self._find_words(text.lower() if self.rule.lower_case else text)
            return list(map(str.encode, words))
        tokenizer = load_tokenizer(self._path)
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [
            _token_to_bytes(word)
            for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


class _Decoder:
    """Decodes token ids to text. Without a byte-level decoder, joins the raw tokens with spaces."""

    def __init__(self, path: str):
        config = read_config(path)
        tokens = {id_: token for token, id_ in config["model"]["vocab"].items()}
        tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
        to_bytes = _token_to_bytes if config["decoder"] else str.encode
        self._separator = b"" if config["decoder"] else b" "
        self._spellings = pa.array(
            [
                to_bytes(tokens[id_]) if id_ in tokens else None
                for id_ in range(max(tokens) + 1)
            ]
        )

    def decode(self, packed_ids: Sequence[bytes]) -> list[str]:
        ids = np.frombuffer(b"".join(packed_ids), ID_DTYPE)
        tokens = self._spellings.take(pa.array(ids, mask=ids >= len(self._spellings)))
        offsets = np.cumsum([0, *map(len, packed_ids)]) // ID_DTYPE.itemsize
        if tokens.null_count:
            valid_idx = np.flatnonzero(tokens.is_valid().to_numpy(zero_copy_only=False))
            tokens = tokens.take(valid_idx)
            offsets = np.searchsorted(valid_idx, offsets)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), self._separator
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def _compile_latin_pattern(pattern: str) -> re.Pattern:
    """Compile a word regex, expanding its Unicode letter and number classes for Latin text."""
    chars = sorted(set(_LATIN + _LATIN.lower()))
    for category in "LN":
        category_chars = (
            char for char in chars if unicodedata.category(char).startswith(category)
        )
        pattern = pattern.replace(rf"\p{{{category}}}", "".join(category_chars))
    return re.compile(pattern)


def _token_to_bytes(token: str) -> bytes:
    is_byte_level = all(char in _BYTE_OF_CHAR for char in token)
    return bytes(map(_BYTE_OF_CHAR.get, token)) if is_byte_level else token.encode()


@lru_cache(maxsize=2)
def worker_encoder(path: str) -> BulkEncoder:
    """Return the per-process encoder for a vocabulary. Its chunk cache persists across tasks."""
    encoder = FragmentEncoder(path)
    return BulkEncoder(encoder.encode, splittable=encoder.rule is not None)


@lru_cache(maxsize=2)
def _load_decoder(path: str) -> _Decoder:
    return _Decoder(path)


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and the packed token ``ids`` of its full text, without a shuffle.

    ``with_decoded`` adds the round-tripped text, which shows where a vocabulary is lossy. Special
    tokens are not added, but any that appear in a text are encoded to their ids. Null text is
    treated as empty and produces no tokens. Duplicate rows are preserved, the row id may be null,
    and other columns are ignored.
    """
    read_config(tokenizer_file)

    def encode_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batch_by_size(rows, lambda row: len(row[1]) + 1, BATCH_BYTES):
            doc_ids, texts = zip(*batch)
            token_ids = worker_encoder(tokenizer_file).encode(texts)
            packed_ids = pack_ids(
                token_ids.values.to_numpy(), token_ids.offsets.to_numpy()
            ).to_pylist()
            decoded = (
                [_load_decoder(tokenizer_file).decode(packed_ids)]
                if with_decoded
                else []
            )
            yield from zip(doc_ids, packed_ids, *decoded)

    texts_df = docs.select(id_col, utf8_bytes(text_col)).toDF("id", "text")
    schema = (
        f"id {get_column_type(docs, id_col)}, ids BINARY"
        + ", decoded STRING" * with_decoded
    )
    return map_rows(texts_df, encode_rows, schema).withColumnRenamed("id", id_col)


def decode_ids(
    encoded_df: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Return each row's id and the ``decoded`` text of its packed token ids.

    Special tokens are kept in the output. A null ``ids_col`` is treated as empty, unknown token ids
    are skipped, and invalid UTF-8 is replaced with U+FFFD. Other columns are ignored.
    """

    def decode_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batch_by_size(rows, lambda row: len(row[1]) + 1, BATCH_BYTES):
            doc_ids, packed_ids = zip(*batch)
            yield from zip(doc_ids, _load_decoder(tokenizer_file).decode(packed_ids))

    packed_df = encoded_df.select(id_col, coalesce(ids_col, lit(b""))).toDF("id", "ids")
    schema = f"id {get_column_type(encoded_df, id_col)}, decoded STRING"
    return map_rows(packed_df, decode_rows, schema).withColumnRenamed("id", id_col)
