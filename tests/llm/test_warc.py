"""Tests for seekable WARC archives."""

import base64
import hashlib
import io
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from taxonloom.llm.seekable import SeekableReader
from taxonloom.llm.warc import Archive
from tests.comparing import collect_by_key

CAPTURED_AT = datetime(2024, 5, 1, tzinfo=UTC)


@pytest.fixture
def archived(spark, cluttered, tmp_path):
    def write_archive(rows, **options):
        archive = Archive(spark, str(tmp_path / "an archive"))
        pages_df = cluttered("page_id long, url string, html string", rows).coalesce(1)
        archive.write(pages_df, CAPTURED_AT, **options)
        return archive

    return write_archive


def test_pages_round_trip_and_payloads_are_deduplicated(archived):
    htmls = [
        "<p>é😀</p>",
        None,
        "",
        "<p>é😀</p>",
        "a\r\n\r\nWARC/1.1\r\n\0",
        "long " * 600_000,
    ]
    urls = [
        "http://a.example/1",
        None,
        "",
        "http://b.example/é",
        "http://c\r\nWARC-Type: x",
        "u",
    ]
    records = collect_by_key(
        archived(list(zip(range(6), urls, htmls))).read(), "page_id"
    )
    assert [records[i].refers_to for i in range(6)] == [None, None, 1, 0, None, None]
    assert records[3].refers_to_record == records[0].record_id
    assert (records[1].url, records[3].url) == (
        "about:blank",
        "http://b.example/%C3%A9",
    )
    for page_id, html in enumerate(htmls):
        record = records[page_id]
        payload = (html or "").encode()
        is_revisit = record.refers_to is not None
        assert record.record_type == ("revisit" if is_revisit else "response")
        assert record.payload == (None if is_revisit else payload)
        assert record.payload_bytes == len(payload)
        assert base64.b32decode(record.payload_digest) == hashlib.sha1(payload).digest()


def test_revisits_with_small_payloads_duplicate_rows_and_null_ids(archived):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (None, "u", "abc"),
    ]
    records = archived(rows, min_revisit_bytes=3).read().sort("page_id").collect()
    assert [record.refers_to for record in records] == [3, None, None, None, None]


def test_record_ids_are_unique_and_revisits_reference_one_response(
    spark, frame, tmp_path
):
    rows = (
        [(1, "u", "ab")] * 40
        + [(2, None, "ab"), (None, None, None)] * 3
        + [(3, "v", "ab")]
    )
    archive = Archive(spark, str(tmp_path))
    archive.write(
        frame("page_id long, url string, html string", rows).repartition(4), CAPTURED_AT
    )
    records = collect_by_key(archive.read(), "record_id")
    assert Counter(record.page_id for record in records.values()) == Counter(
        r[0] for r in rows
    )

    referenced_ids_df = (
        archive.read().selectExpr("refers_to_record AS record_id").dropna()
    )
    (original,) = archive.read(referenced_ids_df).collect()
    assert (referenced_ids_df.count(), original.page_id, original.payload) == (
        4,
        1,
        b"ab",
    )


def test_bundles_roll_over_and_decode_with_standard_zstd(archived, prose, tmp_path):
    rows = [(i, f"http://a.example/{i}", prose(100)) for i in range(120)]
    archive = archived(rows, frame_bytes=4000, bundle_bytes=10_000)
    bundles = list(tmp_path.glob("*/bundles/*.warc.zst"))
    assert (
        1
        < len(bundles)
        < archive.index().select("bundle", "frame").distinct().count()
        < 120
    )
    content = b"".join(
        zstandard.open(io.BytesIO(path.read_bytes())).read() for path in bundles
    )
    assert content.count(b"WARC/1.1\r\n") == 120
    assert all(html.encode() in content for *_, html in rows)

    bundles[0].with_name("left-by-a-lost-task.warc.zst").write_bytes(
        bundles[0].read_bytes()
    )
    assert archive.read().count() == 120


def test_lookup_reads_only_frame_containing_record(archived, frame, prose, tmp_path):
    rows = [(i, None, prose(100)) for i in range(30)]
    archive = archived(rows, frame_bytes=4000)
    (bundle,) = tmp_path.glob("*/bundles/*.warc.zst")
    # Deliberately corrupt the first frame.
    bundle.write_bytes(bundle.read_bytes()[:40] + b"damage" + bundle.read_bytes()[46:])

    ids_df = archive.index().filter("page_id = 29").select("record_id")
    (record,) = archive.read(
        ids_df.union(frame("record_id string", [("unknown",)]))
    ).collect()
    assert record.payload.decode() == rows[29][2]
    with pytest.raises(PythonException, match="Zstd"):
        archive.read().count()


def test_archive_can_be_empty_and_cannot_be_overwritten(archived):
    assert archived([]).read().count() == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        archived([(1, "u", "x")])


def test_rejects_file_without_seek_table():
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(zstandard.compress(b"an ordinary frame")))
