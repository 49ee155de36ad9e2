"""Build training sequences from raw documents: filter, deduplicate in two stages, and pack.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``,
whatever their names. Texts are never truncated, any column may contain nulls, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loadcast.execution import new_unique_path
from loadcast.llm import quality, queries, repeats, simhash


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per group of near duplicates, including exact duplicates.

    The row with the smallest id is kept, with nulls last. Null and empty texts form one group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and update ``n_chars``.

    No rows are dropped. Duplicate rows count as repeated occurrences, and null text stays null.
    """
    stripped_df = repeats.strip_repeats(docs, min_bytes=200)
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 1,024-token sequences, returning one row per document piece.

    All rows are packed in id order. A null or empty text produces only the end token.
    """
    return queries.build_packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("sequence_packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage writes Parquet to a new directory under ``output_dir`` (default: the shared
    directory), and the next stage reads it from there.
    """
    run_dir = new_unique_path(spark, "corpus", output_dir)
    docs = spark.read.parquet(queries.DOCUMENTS.path(sf_dir))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
