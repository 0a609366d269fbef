"""WARC 1.1 archives as seekable Zstandard bundles, with an index from record ids to offsets."""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taxonloom.execution import join_group_aggregates, register_pickle_by_value
from taxonloom.files import to_qualified_uri, get_task_file_system
from taxonloom.llm.batches import SLICE_BYTES, iter_text_slices
from taxonloom.llm.seekable import SeekableReader, SeekableWriter
from taxonloom.llm.tables import broadcast_if_small
from taxonloom.workspace import materialize, materialize_with_metric

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, refers_to long, "
    "refers_to_record string, payload_bytes long, payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_ROW_BYTES = 256
_CAPTURE_KEYS = ["sha1", "page"]
# Assign adjacent frames to the same task, so it opens their bundle and seek table only once.
_FRAMES_PER_READ = 16


@dataclass(frozen=True)
class Archive:
    """A folder of ``bundles`` and their Parquet ``index``, written and read by the executors.

    Each task attempt writes bundles under unique names, and Spark commits the index last. Orphaned
    bundles from failed attempts aren't in the index, so they are never read.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 0,
        frame_bytes: int = 2**18,
        bundle_bytes: int = 2**30,
        level: int = 3,
    ) -> None:
        """Create the archive, with one record for each row of ``page_id``, ``url`` and ``html``.

        The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at
        least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response
        record and the others get revisit records. Duplicate rows produce records that differ only
        in their record ids, null page ids sort last, and a missing URL defaults to about:blank.
        Extra columns are ignored, and empty input produces an empty archive. Records are never
        split, so a very large record produces a large frame. An existing archive is never
        overwritten.
        """
        payload = F.coalesce("html", F.lit("")).cast("binary")
        page = F.struct(
            F.col("page_id").cast("long"), F.make_valid_utf8("url").alias("url")
        )
        hashed = pages.select(
            page.cast("struct<page_id: long, url: string>").alias("page"),
            payload.alias("payload"),
            F.unhex(F.sha1(payload)).alias("sha1"),
        )
        captures, n_duplicate_keys = materialize_with_metric(
            hashed.groupBy(
                *_CAPTURE_KEYS, F.length("payload").alias("n_bytes")
            ).count(),
            F.count_if(F.col("count") > 1),
        )
        numbered = hashed.withColumn("repeat", F.lit(0))
        if n_duplicate_keys:
            numbered = _number_duplicates(
                hashed, captures.where("count > 1").select(_CAPTURE_KEYS)
            )
        originals = (
            captures.where(F.col("n_bytes") >= min_revisit_bytes)
            .groupBy("sha1")
            .agg(
                F.min(F.when(F.isnotnull("page.page_id"), F.col("page"))).alias(
                    "original"
                ),
                F.count("*").alias("n_pages"),
            )
            .where(F.col("n_pages") > 1)
            .drop("n_pages")
        )
        uri = self._bundles_uri()
        schema = _arrow_schema(INDEX_SCHEMA)
        captured_at_utc = (
            captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
        )
        date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parts = (
                batch[part]
                for batch in batches
                for part in iter_text_slices(batch["payload"])
            )
            records = (
                _format_record(date, **row)
                for part in parts
                for row in part.to_pylist()
            )
            return _to_record_batches(
                _write_bundles(records, uri, frame_bytes, bundle_bytes, level), schema
            )

        register_pickle_by_value()
        with_originals = numbered.join(broadcast_if_small(originals), "sha1", "left")
        with_originals.mapInArrow(write_bundles, INDEX_SCHEMA).write.parquet(
            f"{self.folder}/index"
        )

    def index(self) -> DataFrame:
        """Return each record's bundle, frame, and offset and length in the decompressed frame."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Read all records, or only those listed in a ``record_id`` column, ignoring unknown ids.

        Only frames containing requested records are read, and all values are parsed from the
        bundles. A revisit record has the size and digest of the full payload, but a null
        ``payload``. Characters not allowed in a URI are returned percent-encoded. The job fails if
        a payload doesn't match its digest.
        """
        index_df = self.index()
        if record_ids is not None:
            index_df = index_df.join(
                record_ids.select("record_id"), "record_id", "semi"
            )
        uri = self._bundles_uri()
        schema = _arrow_schema(RECORD_SCHEMA)

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = chain.from_iterable(batch.to_pylist() for batch in batches)
            return _to_record_batches(
                map(_parse_record, _read_records(entries, uri)), schema
            )

        register_pickle_by_value()
        # Set the partition count explicitly: index rows are much smaller than their records, so
        # Spark must not coalesce partitions based on their size.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            index_df.select("bundle", "frame", "offset", "length")
            .repartition(
                n_partitions, "bundle", F.floor(F.col("frame") / _FRAMES_PER_READ)
            )
            .sortWithinPartitions("bundle", "frame")
            .mapInArrow(read_frames, RECORD_SCHEMA)
        )

    def _bundles_uri(self) -> str:
        return to_qualified_uri(self.spark, f"{self.folder}/bundles")


def _number_duplicates(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add a ``repeat`` column that is unique within each capture key and 0 for one row per key.

    Only rows matching ``duplicate_keys`` are numbered, in the tasks that read them. The numbered
    rows are materialized because recomputing them could assign different numbers.
    """
    duplicate_keys = broadcast_if_small(duplicate_keys)
    unique, duplicates = (
        df.join(duplicate_keys, _CAPTURE_KEYS, how) for how in ("anti", "semi")
    )
    duplicates = materialize(
        duplicates.withColumn("serial", F.monotonically_increasing_id())
    )
    min_serials = duplicates.groupBy(_CAPTURE_KEYS).agg(
        F.min("serial").alias("first_serial")
    )
    repeat = (F.col("serial") - F.col("first_serial")).alias("repeat")
    numbered = join_group_aggregates(duplicates, min_serials, _CAPTURE_KEYS).select(
        *df.columns, repeat
    )
    return unique.withColumn("repeat", F.lit(0)).unionByName(numbered)


def _write_bundles(
    records: Iterator[tuple[dict, bytes]],
    uri: str,
    frame_bytes: int,
    max_bytes: int,
    level: int,
) -> Iterator[dict]:
    """Stream records into bundles, rolling over at ``max_bytes``, and yield their index entries."""
    file_system, root = get_task_file_system(uri)
    for first in records:
        name = f"{uuid.uuid4().hex}.warc.zst"
        file_system.create_dir(root)
        with file_system.open_output_stream(
            f"{root}/{name}", compression=None
        ) as stream:
            writer = SeekableWriter(stream, frame_bytes, level)
            for ids, record in chain([first], records):
                frame, offset = writer.add(record)
                yield dict(
                    ids, bundle=name, frame=frame, offset=offset, length=len(record)
                )
                if stream.tell() >= max_bytes:
                    break
            writer.finish()


def _read_records(entries: Iterable[dict], uri: str) -> Iterator[bytes]:
    file_system, root = get_task_file_system(uri)
    for name, bundle_entries in groupby(entries, itemgetter("bundle")):
        with file_system.open_input_file(f"{root}/{name}") as file:
            reader = SeekableReader(file)
            for frame_idx, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                content = reader.frame(frame_idx)
                for entry in frame_entries:
                    yield content[entry["offset"] : entry["offset"] + entry["length"]]


def _format_record(
    date: str,
    sha1: bytes,
    page: dict,
    payload: bytes,
    repeat: int,
    original: dict | None,
) -> tuple[dict, bytes]:
    """Return the ids for a page's index entry and its serialized WARC record."""
    digest = base64.b32encode(sha1).decode()
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    record_id = _record_id(page, digest, repeat)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_record_id(original, digest)}>",
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    record = _format_headers("WARC/1.1", fields) + block + _BLANK_LINE
    return {"record_id": record_id, "page_id": page["page_id"]}, record


def _parse_record(record: bytes) -> dict:
    fields, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != base64.b32decode(digest):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": (
            None if is_response else fields["WARC-Refers-To"].strip("<>")
        ),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=punctuation)


def _record_id(page: dict, digest: str, repeat: int = 0) -> str:
    """Derive a deterministic id, so a revisit can reference its original without a lookup."""
    base_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page['page_id']} {digest} {page['url']}"
    )
    return (uuid.uuid5(base_id, str(repeat)) if repeat else base_id).urn


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += _ROW_BYTES + len(row.get("payload") or b"")
        if n_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
