"""Pack documents into training sequences using dynamic programming, preserving document order.

Consecutive documents are concatenated into one token stream, which is split into windows. Splitting
at a document boundary is free, splitting at a sentence boundary incurs a truncation penalty, and
each padding token costs one. The minimum-cost set of splits is found exactly, in linear time.

The sorted corpus is range-partitioned into shards of a few megabytes that are packed independently.
This wastes at most one window per packed batch, about 0.03%, and the boundaries do not depend on
how the input is stored.
"""

from __future__ import annotations

import re
from array import array
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    repeat,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from loadcast.execution import materialize
from loadcast.llm.bpe import read_config, worker_encoder
from loadcast.llm.runtime import batch_by_size, iter_rows, ship_package
from loadcast.llm.text import utf8_bytes
from loadcast.llm.tokenization import ID_DTYPE, load_tokenizer, pack_ids

SHARD_BYTES = 2**22
# Above this count the shard size grows instead, which bounds the list of shard boundaries.
MAX_SHARDS = 2**16
PIECE_SCHEMA = (
    "id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT,"
    " offset BIGINT, ids BINARY"
)

# Duplicate rows share the first two columns. Large groups of duplicates are split into parts.
_SORT_COLS = ["place", "digest", "part"]
_GROUP_COLS = _SORT_COLS[:2]
_SAMPLES_PER_SHARD = 16
_MAX_ID = 2**63 - 1
_SENTENCE_END = re.compile(r"[.!?…][\"'”’»)\]]*$")
_DEFINITE_SENTENCE_END = re.compile(r"(\n|[。！？]|[.!?…]</w>)$")


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting a document, measured in padding tokens.

    A split inside a sentence is considered only if the sentence is longer than a window.
    """

    between_sentences: int = 16
    inside_sentence: int = 128


def choose_split_points(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost subset of the ascending ``positions``, including both endpoints.

    Consecutive split points are at most ``window`` apart. A window from i to j costs
    ``window - (j - i) + penalty(j)``, so the best predecessor of j is the reachable i minimising
    ``cost(i) + i``, kept at the front of a monotonic queue. Ties go to the later split.
    """
    predecessors = array("q", [0])
    queue = deque([(0, positions[0], 0)])
    for index, (position, penalty) in enumerate(
        zip(positions[1:], penalties[1:]), start=1
    ):
        while position - queue[0][1] > window:
            queue.popleft()
        min_cost, _, predecessor = queue[0]
        predecessors.append(predecessor)
        cost = min_cost + window + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def find_candidate_splits(
    doc_offsets: np.ndarray,
    sentence_ends: np.ndarray,
    window: int,
    penalties: SplitPenalties,
) -> tuple[Sequence[int], Sequence[int]]:
    """Return the candidate split positions in a token stream and the penalty for each."""
    cost = np.full(doc_offsets[-1] + 1, -1, np.int32)
    cost[sentence_ends] = penalties.between_sentences
    cost[doc_offsets] = 0
    positions = np.flatnonzero(cost >= 0)
    for gap in np.flatnonzero(np.diff(positions) > window):
        cost[positions[gap] + 1 : positions[gap + 1]] = penalties.inside_sentence
    positions = np.flatnonzero(cost >= 0)
    return memoryview(positions), memoryview(cost[positions])


@lru_cache(maxsize=2)
def _load_token_boundary_flags(tokenizer_file: str) -> np.ndarray:
    """Return flags by token id: possible sentence end, definite sentence end, leading whitespace."""
    tokenizer = load_tokenizer(tokenizer_file)
    tokens = tokenizer.decode_batch(
        [[id_] for id_ in range(tokenizer.get_vocab_size())]
    )
    predicates = (
        _SENTENCE_END.search,
        _DEFINITE_SENTENCE_END.search,
        lambda token: token[:1].isspace(),
    )
    return np.array(
        [[bool(predicate(token)) for token in tokens] for predicate in predicates]
    )


def _pack_batch(
    texts: Sequence[bytes],
    tokenizer_file: str,
    window: int,
    end_id: int,
    penalties: SplitPenalties,
) -> dict:
    """Pack consecutive documents and return the pieces, with 0-based document and sequence ids."""
    encoded = worker_encoder(tokenizer_file).encode(texts)
    ids = encoded.values.to_numpy()
    text_offsets = encoded.offsets.to_numpy()
    is_possible_end, is_definite_end, has_leading_space = _load_token_boundary_flags(
        tokenizer_file
    )
    starts_sentence = np.zeros(len(ids), bool)
    starts_sentence[1:] = (
        is_definite_end[ids[:-1]]
        | is_possible_end[ids[:-1]] & has_leading_space[ids[1:]]
    )

    stream = np.insert(ids, text_offsets[1:], end_id)
    sentence_ends = np.flatnonzero(np.insert(starts_sentence, text_offsets[1:], False))
    doc_offsets = text_offsets + np.arange(len(text_offsets))
    positions, costs = find_candidate_splits(
        doc_offsets, sentence_ends, window, penalties
    )
    splits = np.array(choose_split_points(positions, costs, window))

    bounds = np.union1d(splits, doc_offsets)
    doc_idx, seq_idx = (
        np.searchsorted(offsets, bounds[:-1], "right") - 1
        for offsets in (doc_offsets, splits)
    )
    return {
        "id": doc_idx,
        "start": bounds[:-1] - doc_offsets[doc_idx],
        "length": np.diff(bounds),
        "doc_tokens": np.diff(doc_offsets)[doc_idx],
        "sequence_id": seq_idx,
        "offset": bounds[:-1] - splits[seq_idx],
        "ids": pack_ids(stream, bounds),
    }


def _partition_by_shard(texts_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Return ``shard``, ``id``, ``text`` and ``copies``, partitioned by shard and sorted in each."""
    texts_df = texts_df.withColumns(
        {"place": coalesce("id", lit(_MAX_ID)), "digest": xxhash64("text")}
    )
    size = F.sum(octet_length("text") + 1).alias("size")
    groups_df = materialize(
        texts_df.groupBy(_GROUP_COLS).agg(size, count("*").alias("copies"))
    )
    shard_bytes = max(
        shard_bytes, (groups_df.agg(F.sum("size")).first()[0] or 0) // MAX_SHARDS
    )
    groups_df = groups_df.withColumn(
        "parts", least("copies", ceil(col("size") / shard_bytes))
    )
    return (
        _split_oversized_groups(texts_df, groups_df)
        .withColumn("shard", _shard_number(groups_df, shard_bytes))
        .repartition("shard")
        .sortWithinPartitions("shard", *_SORT_COLS)
        .select("shard", "id", "text", "copies")
    )


def _explode_parts() -> Column:
    return explode(sequence(lit(0), col("parts") - 1))


def _split_oversized_groups(texts_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Replace duplicate groups larger than a shard with one row per ``part`` and its ``copies``.

    The broadcast is bounded because there are no more oversized groups than shards.
    """
    oversized_df = broadcast(
        groups_df.filter(col("parts") > 1).select(*_GROUP_COLS, "parts")
    )
    split_df = (
        texts_df.join(oversized_df, _GROUP_COLS)
        .groupBy(*texts_df.columns, "parts")
        .count()
        .withColumn("part", _explode_parts())
        .select(
            *texts_df.columns, "part", expr("(count + part) DIV parts").alias("copies")
        )
    )
    defaults = {"part": lit(0), "copies": lit(1)}
    return (
        texts_df.join(oversized_df, _GROUP_COLS, "left_anti")
        .withColumns(defaults)
        .unionByName(split_df)
    )


def _shard_number(groups_df: DataFrame, shard_bytes: int) -> Column:
    """Return a shard id column that range-partitions rows into shards of similar byte size.

    Documents are sampled by hash, weighted by size, and every sixteenth sample is a shard boundary.
    Each part of a duplicate group after the first also starts a new shard.
    """
    sample_interval = max(1, shard_bytes // _SAMPLES_PER_SHARD)
    sample_df = groups_df.filter(
        pmod(xxhash64(*_GROUP_COLS), lit(sample_interval)) < col("size")
    )
    keys = np.sort(
        _to_sort_keys(
            *sample_df.select(*_GROUP_COLS, _explode_parts()).toArrow().columns
        )
    )
    bounds = np.union1d(
        keys[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD], keys[keys["part"] > 0]
    )

    def assign_shard(sort_id: pa.Array, digest: pa.Array, part: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, _to_sort_keys(sort_id, digest, part), "right")
        )

    return arrow_udf(assign_shard, "long")(*_SORT_COLS)


def _to_sort_keys(*columns: pa.Array) -> np.ndarray:
    values = [column.to_numpy() for column in columns]
    return np.rec.fromarrays(values, dtype=[(name, np.int64) for name in _SORT_COLS])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 0,
    penalties: SplitPenalties = SplitPenalties(),
    shard_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents, ordered by integer id, into sequences of up to ``window`` tokens.

    Each document is encoded as byte-level BPE ids followed by ``end_id``. Returns one row per
    piece: the document id, the piece's ``start`` and ``length`` within ``doc_tokens``, the
    ``sequence_id``, the ``offset`` in that sequence, and the packed ``ids``. Sequence ids are
    increasing but not consecutive.

    A null or empty text yields only the end id, and a long text spans as many sequences as needed.
    Duplicate rows are all packed, with large groups spread across tasks. Rows with the same id are
    ordered by text hash, and null ids sort last. Other columns are ignored, and empty input
    produces no rows.
    """
    if window < 1 or min(penalties.between_sentences, penalties.inside_sentence) < 0:
        raise ValueError(
            "The window must hold a token, and no penalty may be negative."
        )
    read_config(tokenizer_file)
    ship_package(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expanded_rows = (
            row for *row, copies in iter_rows(batches) for _ in range(copies)
        )
        for shard, rows in groupby(expanded_rows, itemgetter(0)):
            next_sequence_id = shard << 32
            for doc_batch in batch_by_size(
                rows, lambda row: len(row[2]) + 1, 2 * shard_bytes
            ):
                _, doc_ids, texts = zip(*doc_batch)
                pieces = _pack_batch(texts, tokenizer_file, window, end_id, penalties)
                pieces["id"] = pa.array(doc_ids, pa.int64()).take(pieces["id"])
                pieces["sequence_id"] += next_sequence_id
                next_sequence_id = pieces["sequence_id"][-1] + 1
                yield pa.record_batch(pieces)

    texts_df = docs.select(col(id_col).cast("long"), utf8_bytes(text_col)).toDF(
        "id", "text"
    )
    pieces_df = _partition_by_shard(texts_df, shard_bytes).mapInArrow(
        pack_partition, PIECE_SCHEMA
    )
    return pieces_df.withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate ``pack_documents`` output to one row per sequence: id, ``n_tokens``, ``input_ids``.

    Sequences are padded to ``window``, except those whose length is a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        concatenated_ids.alias("ids"), F.sum("length").alias("n")
    )
    length = col("n").cast("int")
    pad_length = when(bit_count(length) == 1, 0).otherwise(window - length)
    pad_hex = lit(np.array(pad_id, ID_DTYPE).tobytes().hex())
    padded = concat("ids", unhex(repeat(pad_hex, pad_length)))
    return sequences_df.select(
        "sequence_id", length.alias("n_tokens"), padded.alias("input_ids")
    )
