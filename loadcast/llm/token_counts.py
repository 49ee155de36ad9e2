"""Exact token counts for budgeting a corpus and finding documents that exceed a context window."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadcast.llm.runtime import batch_by_size, map_rows
from loadcast.llm.text import get_column_type, utf8_bytes
from loadcast.llm.tokenization import BATCH_BYTES, create_library_encoder


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int = 512,
    batch_bytes: int = BATCH_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each input row.

    Counts come from the tokenizer's own library, without added special tokens, truncation or
    padding. Texts are encoded in an Arrow UDF in batches of about ``batch_bytes``, and only the
    lengths are returned to Spark. No shuffle is required. Long texts are split at safe boundaries,
    or encoded whole if the tokenizer has no known safe boundaries.

    Null text is treated as empty and has no tokens. Duplicate rows are preserved, and ids may be
    null. ``over_limit`` is true only for counts strictly above ``limit``. Other columns are ignored.
    """

    def count_partition_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = create_library_encoder(tokenizer_file)
        for batch in batch_by_size(rows, lambda row: len(row[1]) + 1, batch_bytes):
            ids, texts = zip(*batch)
            yield from zip(
                ids, map(len, texts), encoder.count(texts, batch_bytes).tolist()
            )

    token_counts = map_rows(
        docs.select(id_col, utf8_bytes(text_col)).toDF("id", "text"),
        count_partition_tokens,
        f"id {get_column_type(docs, id_col)}, n_bytes BIGINT, n_tokens BIGINT",
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return token_counts.select(
        col("id").alias(id_col), "n_bytes", "n_tokens", over_limit
    )
