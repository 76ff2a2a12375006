from __future__ import annotations

import base64
import hashlib
import io
import random
import struct
from pathlib import Path

import pytest
import zstandard

from tests.llm.corpora import generate_text, with_conflicting_columns
from wearline.llm import jobs, warc, warc_format
from wearline.llm.tables import SCHEMAS
from wearline.session import create_small_df
from wearline.sources.tables import table_path

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    b"X-Note: folded\r\n  line\r\nWARC-Block-Digest: md5:5d41402abc4b2a76b9719d911017c592\r\n"
    b"content-length: 5\r\n\r\nhello\r\n\r\n"
)
ZSTD_FRAME = zstandard.compress(RECORD)


def parse_records(archive: bytes) -> list[warc_format.Record]:
    return list(warc_format.read_records(io.BytesIO(archive), max_record_bytes=10_000))


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_dictionary_from_leading_frame(pack):
    frame = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(RECORD)
    ).compress(RECORD)
    dictionary_frame = struct.pack("<II", 0x184D2A5D, len(pack(RECORD))) + pack(RECORD)
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    first, second = parse_records(dictionary_frame + frame + extension_frame + frame)
    assert (first.block, second.block, first.headers["x-note"]) == (
        b"hello",
        b"hello",
        "folded line",
    )
    assert (first.offset, second.offset) == (
        len(dictionary_frame),
        len(dictionary_frame + frame + extension_frame),
    )
    assert parse_records(frame)[0].error


# These records and frames are deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (zstandard.compress(RECORD.replace(b"WARC/1.0", b"WARC/9.9")), "version"),
        (
            zstandard.compress(RECORD.replace(b"WARC-Type", b"Kind")),
            "missing header: warc-type",
        ),
        (zstandard.compress(RECORD.replace(b"2020-01", b"January")), "not a date"),
        (
            zstandard.compress(RECORD.replace(b"length: 5", b"length: 4")),
            "does not end there",
        ),
        (
            zstandard.compress(RECORD.replace(b"length: 5", b"length: -5")),
            "not a number",
        ),
        (zstandard.compress(RECORD.replace(b"hello", b"jello")), "Block-Digest"),
        (zstandard.compress(RECORD * 2), "does not end there"),
        (zstandard.compress(bytes(20_000)), "more than 10000 bytes"),
        (b"garbage", "frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, complaint):
    before, corrupt, after = parse_records(ZSTD_FRAME + damaged + ZSTD_FRAME)
    assert complaint in corrupt.error and corrupt.offset == len(ZSTD_FRAME)
    assert before.block == after.block == b"hello"


def test_handles_truncated_and_empty_archives():
    assert [record.error for record in parse_records(ZSTD_FRAME + ZSTD_FRAME[:-3])] == [
        None,
        "the archive ends inside a frame",
    ]
    assert (
        "dictionary"
        in parse_records(warc_format.build_dictionary_frame(RECORD)[:-1])[0].error
    )
    assert parse_records(b"") == []


def test_pages_round_trip_through_multiple_archives(spark, tmp_path):
    htmls = [
        *(f"<p>{generate_text(n, 200, 'cc')}</p>" for n in range(300)),
        "a\r\n\r\nWARC/1.1\r\n\r\n",
    ]
    htmls.append(random.Random(0).randbytes(2_000_000).hex())
    pages_df = create_small_df(
        spark,
        [(n, f"http://example.com/{n}", h) for n, h in enumerate(htmls)],
        SCHEMAS["pages"],
    )
    output_dir = tmp_path / "with space"
    manifest = warc.write_archives(
        with_conflicting_columns(pages_df), str(output_dir), archive_bytes=100_000
    ).collect()
    assert len(manifest) > 1 and sum(row.n_records for row in manifest) == len(htmls)
    assert {file.read_bytes()[:4] for file in output_dir.glob("[!.]*")} == {
        struct.pack("<I", 0x184D2A5D)
    }
    assert all(Path(row.archive).stat().st_size == row.n_bytes for row in manifest)
    records = warc.read_archives(spark, str(output_dir), strict=True).collect()
    assert {row.target_uri: row.payload.decode() for row in records} == {
        row.url: row.html for row in pages_df.collect()
    }


def test_large_archive_round_trips_on_hadoop_only_filesystem(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./store", tmp_path.as_uri()
    )
    noise_expr = "array_join(transform(sequence(1, 1000), n -> base64(unhex(sha2(concat(id, ':', n), 512)))), '')"
    pages_df = spark.range(0, 1100, numPartitions=1).selectExpr(
        "id AS page_id", "'u' AS url", f"{noise_expr} AS html"
    )
    (archive,) = warc.write_archives(
        pages_df.checkpoint(), "viewfs://far/store/crawl", archive_bytes=1 << 30
    ).collect()
    records_df = warc.read_archives(spark, "viewfs://far/store/crawl", strict=True)
    assert (
        archive.n_bytes > 64 << 20
        and records_df.select("payload_digest").distinct().count() == 1100
    )


def test_handles_frame_magic_bytes_in_payload_and_at_end_of_file(spark, tmp_path):
    payload = warc_format.FRAME_START.join(
        random.Random(n).randbytes(3000) for n in range(40)
    )
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2020",
    }
    frame = zstandard.compress(warc_format.serialize_record(headers, payload))
    (tmp_path / "nested.warc.zst").write_bytes(
        frame + ZSTD_FRAME + warc_format.FRAME_START
    )
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert frame.count(warc_format.FRAME_START) > 1 and [
        row.payload for row in rows
    ] == [payload, b"hello", None]
    assert [row.offset for row in rows] == [0, len(frame), len(frame + ZSTD_FRAME)]


def test_archive_job_reports_each_page_once_and_is_idempotent(spark, tmp_path):
    def sha1_base32(text: str) -> str:
        return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()

    pages = [(5, "u", "é"), (2, "u", "é"), (3, None, None), (4, "u", "")]
    create_small_df(spark, pages, SCHEMAS["pages"]).write.parquet(
        table_path(tmp_path, "pages")
    )
    for _ in range(2):
        assert sorted(
            map(
                tuple,
                jobs.archived_pages(
                    spark, str(tmp_path), str(tmp_path / "run[1]")
                ).collect(),
            )
        ) == [
            (2, 2, sha1_base32("é"), "response", None),
            (3, 0, sha1_base32(""), "response", None),
            (4, 0, sha1_base32(""), "revisit", 3),
            (5, 2, sha1_base32("é"), "revisit", 2),
        ]


def test_duplicate_payloads_become_revisits_of_lowest_page_id(session, tmp_path):
    rows = [
        (3, "u", "same"),
        (1, None, "same"),
        (None, "a b\r\nX: y", "same"),
        (1, None, "same"),
    ]
    rows += [(4, "u", None), (5, "u", "")]
    warc.write_archives(
        create_small_df(session, rows, SCHEMAS["pages"]),
        str(tmp_path),
        min_revisit_bytes=1,
    )
    records = warc.read_archives(session, str(tmp_path)).collect()
    assert sorted(
        (str(row.headers.get("page-id")), row.record_type, row.target_uri)
        for row in records
    ) == [
        ("1", "response", "about:blank"),
        ("1", "response", "about:blank"),
        ("3", "revisit", "u"),
        ("4", "response", "u"),
        ("5", "response", "u"),
        ("None", "revisit", "a%20b%0D%0AX:%20y"),
    ]
    originals = {
        (row.record_id, row.payload_digest) for row in records if row.payload == b"same"
    }
    assert {
        (row.headers["warc-refers-to"], row.payload_digest)
        for row in records
        if row.payload is None
    } == originals


def test_strict_mode_raises_on_corrupt_archive(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(ZSTD_FRAME + ZSTD_FRAME[:-3])
    assert [
        row.payload for row in warc.read_archives(spark, str(tmp_path)).collect()
    ] == [b"hello", None]
    with pytest.raises(Exception, match=f"at byte {len(ZSTD_FRAME)}"):
        warc.read_archives(spark, str(tmp_path), strict=True).collect()


def test_empty_table_writes_no_archives(spark, tmp_path):
    assert (
        warc.write_archives(
            create_small_df(spark, [], SCHEMAS["pages"]), str(tmp_path / "new")
        ).collect()
        == []
    )
    assert (
        warc.read_archives(spark, str(tmp_path / "new")).collect()
        == warc.read_archives(spark, []).collect()
        == []
    )
