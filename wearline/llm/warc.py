"""Read and write web archives in the Zstandard WARC format (`.warc.zst`).

All I/O goes through Spark's text source and sink, so archives of any size can be stored on any file system
Spark supports, and each task holds only a few records in memory at a time.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wearline.llm import warc_format
from wearline.llm.dataflow import (
    SLICE_BYTES,
    ddl_to_arrow_schema,
    limit_arrow_batch_size,
)
from wearline.llm.warc_format import (
    EMPTY_FRAME,
    FRAME_START,
    CorruptRecordError,
    Record,
)
from wearline.operators.groups import join_groups
from wearline.session import create_small_df
from wearline.sources.files import Folder

SUFFIX = ".warc.zst"
# Extension headers that link a record, and the record it revisits, to rows of the page table.
PAGE_HEADER = "Page-ID"
REVISITED_PAGE_HEADER = "Refers-To-Page-ID"
UNKNOWN_URI = "about:blank"
RECORD_SCHEMA = (
    "archive string, offset long, error string, record_type string, record_id string, target_uri string, "
    "headers map<string, string>, http_headers map<string, string>, payload binary, payload_digest string"
)

# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 64 << 10
_SAMPLE_BYTES = 16 << 10
_ROW_OVERHEAD_BYTES = 1024
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
# Make the text source read each file as raw bytes in a single split, using the frame magic number as the delimiter.
_RAW_READ_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".zst",
    # The same setting, under the key used by Spark's shaded Hadoop client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".zst",
    "lineSep": FRAME_START.decode("latin-1"),
    "encoding": "ISO-8859-1",
}
_PART_FILE = re.compile(r"part-(?P<task>\d+)-.*c(?P<number>\d+)\.txt")
_GLOB_CHARACTER = re.compile(r"[*?{}\[\]\\]")


def read_archives(
    spark: SparkSession,
    path: str | Sequence[str],
    strict: bool = False,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the archives at or under `path`, or a list of archives, into one RECORD_SCHEMA row per record.

    Header names are lowercased. A corrupt frame or record produces a row with `error` set, or fails the job
    if `strict` is true. Empty files and directories produce no rows. Each file is streamed by a single task.
    """
    arrow_schema = ddl_to_arrow_schema(RECORD_SCHEMA)

    def parse_archive(
        archive: str, size: int, pieces: Iterable[dict]
    ) -> Iterator[dict]:
        for record in warc_format.read_records(
            _ReassembledStream(map(itemgetter("piece"), pieces), size), max_record_bytes
        ):
            if strict and record.error:
                raise CorruptRecordError(
                    f"{archive} at byte {record.offset}: {record.error}"
                )
            yield _record_to_row(archive, record)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for file_info, pieces in groupby(
            _iter_rows(batches), itemgetter("file_path", "file_size")
        ):
            for row in parse_archive(*file_info, pieces):
                rows.append(row)
                size += _ROW_OVERHEAD_BYTES + len(row.get("payload") or b"")
                if size >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    limit_arrow_batch_size(spark)
    paths = (
        path
        if isinstance(path, str)
        else [_GLOB_CHARACTER.sub(r"\\\g<0>", archive) for archive in path]
    )
    raw_df = spark.read.options(**_RAW_READ_OPTIONS).text(
        paths, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    pieces_df = raw_df.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "binary(value) AS piece"
    )
    return pieces_df.mapInArrow(read_partition, RECORD_SCHEMA)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 << 20,
    dictionary_pages: int = 500,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per `page_id, url, html` row to new archives in a shared `output_dir`, and return a manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: pages with the lowest ID become response records
    and the rest become revisit records, with null IDs ranked last. Null HTML is written as empty and a null URL as
    `about:blank`. The compression dictionary is trained on at most `dictionary_pages` pages, or omitted if there are
    too few. Archives are moved to their final names only after all are complete. Empty input produces no archives.
    """
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id", "url", "coalesce(binary(html), X'') AS payload"
    )
    payloads_df = payloads_df.withColumn(
        "identity", F.expr("unhex(sha2(payload, 256))")
    )
    dictionary = _train_dictionary(payloads_df.limit(dictionary_pages), timestamp)
    originals_df = (
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("identity")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    spark = pages_df.sparkSession
    run_id = uuid.uuid4().hex[:12]
    chunks_per_archive = math.ceil(archive_bytes / SLICE_BYTES)
    schema = (
        "chunk binary, number int, n_records long, n_bytes long, ends_archive boolean"
    )
    arrow_schema = ddl_to_arrow_schema(schema)

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (_build_page_record(page, timestamp) for page in _iter_rows(batches))
        chunks = _iter_archive_chunks(
            records, dictionary, archive_bytes // chunks_per_archive, chunks_per_archive
        )
        return (pa.RecordBatch.from_pylist([chunk], arrow_schema) for chunk in chunks)

    limit_arrow_batch_size(spark)
    joined_df = join_groups(payloads_df, originals_df.drop("n"), ["identity"], "left")
    chunks_df = joined_df.sortWithinPartitions("page_id", "url", "identity").mapInArrow(
        compress_partition, schema
    )
    observation = Observation()
    folder = Folder(spark, output_dir)
    staging_dir = f"_draft-{run_id}"
    totals = F.expr(
        "collect_list(if(ends_archive, struct(task, number, n_records, n_bytes), NULL)) AS ends"
    )
    lines_df = (
        chunks_df.withColumn("task", F.spark_partition_id())
        .observe(observation, totals)
        .selectExpr("string(chunk)")
    )
    # The text sink appends a separator to every line, so use an empty skippable frame, which all readers ignore.
    writer = lines_df.write.option("maxRecordsPerFile", chunks_per_archive)
    writer.text(
        f"{output_dir}/{staging_dir}", compression="none", lineSep=EMPTY_FRAME.decode()
    )

    archive_stats = {tuple(row[:2]): row[2:] for row in observation.get.get("ends", [])}
    manifest = []
    for part in filter(None, map(_PART_FILE.fullmatch, folder.children(staging_dir))):
        if (key := (int(part["task"]), int(part["number"]))) in archive_stats:
            name = f"{run_id}-{key[0]:06d}-{key[1]:04d}{SUFFIX}"
            folder.publish(f"{staging_dir}/{part[0]}", name)
            manifest.append((f"{output_dir}/{name}", *archive_stats[key]))
    folder.remove(staging_dir)
    return create_small_df(
        spark, manifest, "archive string, n_records long, n_bytes long"
    )


class _ReassembledStream:
    """Streams a file of `size` bytes, reassembled from pieces that were split on the frame magic number."""

    def __init__(self, pieces: Iterator[bytes], size: int):
        self._parts = filter(
            None, chain([next(pieces)], (FRAME_START + piece for piece in pieces))
        )
        self._n_unread = size

    def read(self, _: int) -> bytes:
        # A delimiter at the very end of the file has no piece after it, so restore it here.
        part = next(self._parts, FRAME_START * (self._n_unread == len(FRAME_START)))
        self._n_unread -= len(part)
        return part


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _record_to_row(archive: str, record: Record) -> dict:
    row = {"archive": archive, "offset": record.offset, "error": record.error}
    if record.error:
        return row
    headers = record.headers
    http_headers = None
    payload = record.block
    if headers.get("content-type", "").startswith("application/http") and payload:
        try:
            _, http_headers, payload = warc_format.split_message(payload)
        except CorruptRecordError as error:
            row["error"] = f"malformed HTTP message: {error}"
    is_revisit = headers["warc-type"] == "revisit"
    return row | {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": None if is_revisit else payload,
        "payload_digest": (
            headers.get("warc-payload-digest")
            if is_revisit
            else warc_format.digest(payload)
        ),
    }


def _make_record_id(page_id: int | None, payload_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}.{payload_hash.hex()}').urn}>"


def _build_page_record(page: dict, timestamp: str) -> bytes:
    """Serialize a page as a response record, or a duplicate as a revisit record with HTTP headers but no payload."""
    page_id = page["page_id"]
    original_id = page.get("original_id")
    payload = page["payload"]
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, page["identity"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or UNKNOWN_URI
        ),
        "WARC-Payload-Digest": warc_format.digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[PAGE_HEADER] = page_id
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(original_id, page["identity"])
        headers[REVISITED_PAGE_HEADER] = original_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.serialize_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload
    )
    return warc_format.serialize_record(headers, block)


def _train_dictionary(sample: DataFrame, timestamp: str) -> bytes | None:
    """Train a compression dictionary on page prefixes, which suffice because it mainly helps at the start of a frame."""
    pages = sample.withColumn(
        "payload", F.substring("payload", 1, _SAMPLE_BYTES)
    ).collect()
    records = [_build_page_record(page.asDict(), timestamp) for page in pages]
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return None


def _iter_archive_chunks(
    records: Iterator[bytes],
    dictionary: bytes | None,
    size: int,
    chunks_per_archive: int,
) -> Iterator[dict]:
    """Compress a task's records into chunks of whole frames, each with its archive's `number` and running totals."""
    zstd_dict = dictionary and zstandard.ZstdCompressionDict(dictionary)
    frames = map(
        zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True).compress,
        records,
    )
    dictionary_frame = (
        warc_format.build_dictionary_frame(dictionary) if dictionary else b""
    )
    n_chunks, frame = 0, next(frames, None)
    while frame:
        archive_index, chunk_index = divmod(n_chunks, chunks_per_archive)
        if chunk_index == 0:
            n_records = n_bytes = 0
        chunk = bytearray()
        while frame and len(chunk) < size:
            chunk += frame
            n_records = n_records + 1
            frame = next(frames, None)
        chunk = dictionary_frame * (chunk_index == 0) + chunk
        n_chunks = n_chunks + 1
        n_bytes = n_bytes + len(chunk) + len(EMPTY_FRAME)
        is_last = frame is None or chunk_index == chunks_per_archive - 1
        yield {
            "chunk": chunk,
            "number": archive_index,
            "n_records": n_records,
            "n_bytes": n_bytes,
            "ends_archive": is_last,
        }
