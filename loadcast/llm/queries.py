"""Jobs with a ``(spark, data_dir)`` signature that run each corpus operator on a full table.

The jobs use production parameters and report digests of large outputs, which makes two runs easy
to compare. Call the operators directly to get the full texts, ids and archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    octet_length,
    sha2,
    size,
)

from loadcast.execution import new_unique_path
from loadcast.llm import (
    bpe,
    html_extraction,
    licenses,
    neighbours,
    packing,
    quality,
    repeats,
    simhash,
    token_counts,
    warc,
)
from loadcast.llm.tokenization import ID_DTYPE, tokenizer_path
from loadcast.sources.tables import Table

DOCUMENTS = Table("documents", "doc_id BIGINT, text STRING", holds_text=True)
PAGES = Table("pages", "page_id BIGINT, url STRING, html STRING", holds_text=True)

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
QUERY_SAMPLE_INTERVAL = 20


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of 2."""
    docs = DOCUMENTS.read(spark, data_dir)
    return simhash.find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with voting rules whose accuracies are estimated from the corpus."""
    return quality.score_quality(DOCUMENTS.read(spark, data_dir)).drop("votes")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = DOCUMENTS.read(spark, data_dir)
    return bpe.encode_texts(
        docs, tokenizer_path(WORD_VOCABULARY), with_decoded=True
    ).select(
        "doc_id",
        expr(f"octet_length(ids) DIV {ID_DTYPE.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    licenses_df = licenses.scan_licenses(DOCUMENTS.read(spark, data_dir))
    return licenses_df.withColumn("licenses", array_join("licenses", ", "))


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, and flag documents with more than 512."""
    docs = DOCUMENTS.read(spark, data_dir)
    return token_counts.count_tokens(docs, tokenizer_path(BYTE_VOCABULARY), limit=512)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to a new directory, read them back and return record metadata."""
    archive_dir = new_unique_path(spark, "archives", output)
    warc.write_warc(PAGES.scan(spark, data_dir), archive_dir, min_revisit_bytes=0)
    records = warc.index_records(warc.read_warc(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the extractor on a sample of markup-labelled pages and extract each page's article."""
    model = html_extraction.train_extractor(
        html_extraction.label_by_markup(PAGES.scan(spark, data_dir))
    )
    extracted_df = html_extraction.extract_main_text(PAGES.read(spark, data_dir), model)
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring, and return removal statistics per document."""
    return repeats.remove_repeats(
        DOCUMENTS.scan(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, k=20)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, in order, into sequences of 1,024 tokens, and list the pieces."""
    return build_packed_pieces(DOCUMENTS.scan(spark, data_dir)).drop("ids")


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences and return pieces with token ids and a checksum."""
    pieces = packing.pack_documents(
        docs, tokenizer_path(BYTE_VOCABULARY), window=1024, end_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


JOBS = (
    simhash_near_dedup,
    quality_rules,
    bpe_round_trip,
    license_scan,
    token_count_report,
    warc_round_trip,
    html_main_text,
    suffix_array_dedup,
    nearest_neighbours,
    sequence_packing,
)
