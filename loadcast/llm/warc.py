"""Read and write web pages as dictionary-compressed WARC archives.

Identical payloads are deduplicated: one page gets the response record and the others get revisit
records. Deduplication runs on digests, so payloads are never shuffled by content and even a page
that makes up a third of the crawl does not cause a skewed task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
)

from loadcast.execution import run_concurrently, materialize, with_measured_join_hint
from loadcast.llm import warc_format
from loadcast.llm.runtime import batch_by_size, map_rows
from loadcast.llm.text import utf8_bytes
from loadcast.sources.files import Files

ARCHIVE_BYTES = 2**25
SUFFIX = ".warc.zst"
RECORD_SCHEMA = (
    "archive STRING, offset BIGINT, length BIGINT, record_id STRING, record_type STRING,"
    " page_id BIGINT, url STRING, date STRING, refers_to_record STRING, payload_digest STRING,"
    " payload BINARY"
)

_PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_ARCHIVE_INFO = b"software: loadcast\r\nformat: WARC File Format 1.1\r\n"
# Archives use Spark's text writer to get its commit protocol on any file system. The writer appends
# a line feed to each archive; this header wraps it in a skippable frame so that readers ignore it.
_LINE_FEED_FRAME = warc_format.skippable_frame(warc_format.EXTENSION_MAGIC, b"\n")[:-1]


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 3,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one WARC record per row to archives under ``folder``, which must not exist yet.

    Archives roll over after about ``archive_bytes`` of records; larger pages are never split.
    Among identical payloads of at least ``min_revisit_bytes``, the highest ID becomes the response
    and the rest become revisits. Null HTML is written as empty, a null URL becomes ``about:blank``,
    and a null ID sorts lowest. Exact duplicate rows produce duplicate records. Other columns are
    ignored, and empty input produces a folder with no archives.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = coalesce(nullif(url_col, lit("")), lit(_PLACEHOLDER_URL))
    captures = (
        pages.select(col(id_col).cast("long"), url, utf8_bytes(html_col))
        .toDF("id", "url", "payload")
        .select(struct("id", "url", sha2("payload", 256).alias("digest")), "payload")
        .toDF("capture", "payload")
    )
    dedup_candidates = captures.filter(octet_length("payload") >= min_revisit_bytes)
    revisits = with_measured_join_hint(
        _find_revisits(dedup_candidates.select("capture"))
    )

    def build_archives(rows: Iterator[tuple]) -> Iterator[tuple]:
        for records in batch_by_size(
            (_build_capture_record(*row, date) for row in rows), len, archive_bytes
        ):
            records.insert(0, _build_warcinfo_record(records[0], date))
            yield (warc_format.compress_archive(records, level) + _LINE_FEED_FRAME,)

    archives = map_rows(
        captures.join(revisits, "capture", "left"), build_archives, "archive BINARY"
    )
    writer = archives.select(col("archive").cast("string")).write
    writer.options(maxRecordsPerFile=1, compression="none", lineSep="\n").text(folder)
    _rename_archives(pages.sparkSession, folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from the archives in ``folder`` as ``RECORD_SCHEMA``.

    ``offset`` and ``length`` locate a record's frame in its ``archive``. Revisits have no payload.
    A corrupt archive or a payload digest mismatch fails the job.
    """

    def parse_archives(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, archive in rows:
            for offset, length, record in warc_format.decompress_archive(archive):
                fields, block = warc_format.parse_record(record)
                if fields["warc-type"] in ("response", "revisit"):
                    yield path, offset, length, *_record_to_row(fields, block)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return map_rows(archives.select("path", "content"), parse_archives, RECORD_SCHEMA)


def index_records(records: DataFrame) -> DataFrame:
    """Index ``read_warc`` output, dropping payloads and resolving each revisit to its response.

    Adds ``payload_bytes``, the full payload size, and ``refers_to``, the response's page ID.
    Both are null for a revisit whose response is not in ``records``.
    """
    size = octet_length("payload").cast("long")
    index = materialize(records.withColumn("payload_bytes", size).drop("payload"))
    is_response = col("record_type") == "response"
    responses = index.filter(is_response)
    revisits = index.filter(~is_response).drop("payload_bytes")
    targets = responses.select("record_id", "page_id", "payload_bytes").distinct()
    targets = materialize(
        targets.toDF("refers_to_record", "refers_to", "payload_bytes")
    )
    resolved = revisits.join(targets, "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Pair each duplicate ``capture`` with the ``original`` capture that stores its payload."""
    captures = materialize(captures.withColumn("digest", col("capture.digest")))
    originals = (
        captures.groupBy("digest")
        .agg(F.max("capture").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined = captures.join(materialize(originals), "digest").select(
        "capture", "original"
    )
    return joined.filter(col("capture") != col("original")).distinct()


def _record_id(name: str) -> str:
    """Derive a deterministic ID from record content, so a retried task writes the same bytes."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _capture_id(capture: dict) -> str:
    return _record_id("{id} {url} {digest}".format_map(capture))


def _build_capture_record(
    capture: dict, payload: bytes, original: dict | None, date: str
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _capture_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.header_uri(capture["url"]),
        "WARC-Page-ID": capture["id"],
        "WARC-Payload-Digest": f"sha1:{warc_format.sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER.format(len(payload)).encode()
    if not original:
        return warc_format.build_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _capture_id(original),
        "WARC-Refers-To-Target-URI": warc_format.header_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.build_record(fields, http_header)


def _build_warcinfo_record(first_record: bytes, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(warc_format.sha1_base32(first_record)),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.build_record(fields, _ARCHIVE_INFO)


def _record_to_row(fields: dict[str, str], block: bytes) -> tuple:
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    digest = digest if algorithm == "sha1" else None
    payload = None
    if fields["warc-type"] == "response":
        payload = warc_format.http_payload(block)
        expected_digest = digest
        digest = warc_format.sha1_base32(payload)
        if expected_digest not in (None, digest):
            raise ValueError(
                f"Record {fields['warc-record-id']} does not match its digest."
            )
    return (
        fields["warc-record-id"],
        fields["warc-type"],
        int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-refers-to"),
        digest,
        payload,
    )


def _rename_archives(spark: SparkSession, folder: str) -> None:
    """Rename part files to end in ``SUFFIX``, and delete the empty file written for empty input."""
    files = Files(spark, folder)

    def finalize_file(path: str) -> None:
        if files.size(path):
            files.move(path, path.removesuffix(".txt") + SUFFIX)
        else:
            files.remove(path)

    run_concurrently(
        spark,
        (partial(finalize_file, f"{folder}/{name}") for name in files.names(folder)),
    )
