"""Test exact WARC round trips and verify the byte layout using only the Zstandard library."""

import base64
import hashlib
import random
import struct
from datetime import datetime, timezone
from pathlib import Path

import pytest
import zstandard

from loadcast.llm import warc, warc_format
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, create_df

SCHEMA = "page_id BIGINT, url STRING, html STRING"
# Synthetic pages, some containing WARC syntax to test header and record injection.
TEMPLATE = "<html><nav>" + generate_text("menu", 80) + "</nav><p>{}</p></html>"
PAGES = [
    *(
        (n, f"https://example.org/{n}", TEMPLATE.format(generate_text(n, 20)))
        for n in range(300)
    ),
    *(
        (n, f"https://example.org/copy/{n}", "<p>the same ünïcode</p>")
        for n in range(300, 450)
    ),
    (500, None, None),
    (501, "", ""),
    (
        502,
        "https://example.org/a b\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\n\r\n\x00",
    ),
    (503, "https://example.org/long", generate_text("long", 60_000)),
    *[(504, "https://example.org/twice", "twice")] * 2,
    (None, "https://example.org/nameless", "twice"),
]


def create_pages_df(spark, rows):
    return (
        create_df(spark, rows, SCHEMA)
        .repartition(2)
        .selectExpr("*", "1 AS payload", "2 AS capture")
    )


def read_index_summary(spark, archive_dir):
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return (
        warc.index_records(warc.read_warc(spark, str(archive_dir)))
        .select(*columns)
        .collect()
    )


def compute_expected_summary(rows, min_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        max_id = max(
            n for n, _, other in rows if (other or "") == (html or "") and n is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = page_id != max_id and len(payload) >= min_bytes
        type_and_reference = ("revisit", max_id) if is_revisit else ("response", None)
        yield page_id, len(payload), digest, *type_and_reference


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    warc.write_warc(
        create_pages_df(spark, PAGES),
        str(archive_dir),
        captured_at=captured_at,
        archive_bytes=150_000,
    )
    return archive_dir


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, folder):
    assert_same_rows(read_index_summary(spark, folder), compute_expected_summary(PAGES))


def test_payloads_and_headers_round_trip(spark, folder):
    records = warc.read_warc(spark, str(folder)).collect()
    payloads = {
        record.payload for record in records if record.record_type == "response"
    }
    assert payloads == {(html or "").encode() for _, _, html in PAGES}
    urls = {record.page_id: record.url for record in records}
    assert urls[500] == urls[501] == "about:blank"
    assert urls[502] == "https://example.org/a%20b%0D%0AWARC-Type:%20forged"
    assert {record.date for record in records} == {"2024-05-06T07:08:09Z"}


def test_records_decompress_independently_with_embedded_dictionary(spark, folder):
    records = warc.read_warc(spark, str(folder)).filter("page_id < 300").collect()
    sizes_without_dictionary = []
    for record in records:
        archive = Path(record.archive.removeprefix("file:")).read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        frame = archive[record.offset : record.offset + record.length]
        text = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert magic == 0x184D2A5D
        assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() > 0
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(
            record.payload + b"\r\n\r\n"
        )
        sizes_without_dictionary.append(len(zstandard.compress(text)))
    assert sum(record.length for record in records) < 0.6 * sum(
        sizes_without_dictionary
    )
    assert len(list(folder.glob("*.warc.zst"))) > 2 and not list(folder.glob("*.txt"))


def test_dictionary_is_trained_on_all_records_without_truncation(monkeypatch):
    # Records of random bytes whose only shared content is a footer far from the start.
    rng = random.Random(6)
    footer = generate_text("footer", 300).encode()
    records = [rng.randbytes(40_000) + footer for _ in range(80)]
    training_samples = []
    original_train = zstandard.train_dictionary

    def spy_train(size, samples, **options):
        training_samples.extend(samples)
        return original_train(size, samples, **options)

    monkeypatch.setattr(zstandard, "train_dictionary", spy_train)
    compressor = zstandard.ZstdCompressor(3, warc_format.train_dictionary(records, 3))
    assert len(compressor.compress(footer)) < 0.5 * len(zstandard.compress(footer))
    assert sum(map(len, training_samples)) == sum(map(len, records))


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "four"), (2, "b", "four"), (3, "c", "five!"), (4, "d", "five!")]
    warc.write_warc(
        create_pages_df(spark, rows), str(tmp_path / "out"), min_revisit_bytes=5
    )
    assert_same_rows(
        read_index_summary(spark, tmp_path / "out"), compute_expected_summary(rows, 5)
    )


def test_rejects_corrupt_archive():
    record = warc_format.build_record({"WARC-Type": "resource"}, b"content")
    archive = warc_format.compress_archive([record], 3)
    assert [content for _, _, content in warc_format.decompress_archive(archive)] == [
        record
    ]
    for corrupted in (
        archive[:-3],
        archive[:20],
        archive[:-1] + bytes([archive[-1] ^ 1]),
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(warc_format.decompress_archive(corrupted))


def test_empty_input_writes_no_archive(spark, tmp_path):
    warc.write_warc(create_pages_df(spark, []), str(tmp_path / "out"))
    assert (
        read_index_summary(spark, tmp_path / "out")
        == list((tmp_path / "out").glob("part*"))
        == []
    )
