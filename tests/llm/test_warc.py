"""Tests for WARC reading and writing, using synthetic pages and corrupt archives."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from musterkit.llm import warc
from musterkit.llm.files import create_file
from tests.helpers import assert_rows, collect_column, make_df

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_type, block):
    header = f"WARC/1.0\r\nwarc-type:\r\n {record_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def round_trip(spark, pages_df, base_dir, **options):
    archives_df = warc.write_archives(pages_df, f"{base_dir}/a b", **options)
    warc.normalise_archives(archives_df, f"{base_dir}/indexed")
    return warc.read_archives(
        warc.read_index(spark, f"{base_dir}/indexed"), f"{base_dir}/indexed"
    )


def test_round_trip_stores_duplicate_payloads_as_revisit_records(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n\0"
    large_html = "<p>x</p>" * 500_000
    rows = [
        (9, "http://a/\r\nX: y", warc_like_html, "revisit", "3"),
        (3, "http://b/é", warc_like_html, "response", None),
        (None, None, warc_like_html, "revisit", "3"),
        (4, "", None, "response", None),
        (5, "u", "", "revisit", "4"),
        *[(6, "u", large_html, "response", None)] * 2,
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, [row[:3] for row in rows]).withColumn(
        "original", lit(0)
    )
    expected = []
    for page_id, _, html, record_type, refers_to in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored_payload = payload if record_type == "response" else b""
        expected.append(
            (
                record_type,
                page_id and str(page_id),
                refers_to,
                stored_payload,
                len(payload),
                digest,
            )
        )
    actual_df = round_trip(spark, pages_df, tmp_path, archive_bytes=700)
    assert_rows(actual_df.drop("archive", "offset", "url"), expected)
    assert {"http://a/%0D%0AX:%20y", "http://b/é", "about:blank"} < set(
        collect_column(actual_df, "url")
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(0, "u", "a"), (1, "u", "a"), (2, "u", "bb"), (3, "u", "bb")],
    )
    actual_df = round_trip(spark, pages_df, tmp_path, min_revisit_bytes=2)
    assert_rows(
        actual_df.filter("record_type = 'revisit'").select("page_id", "refers_to"),
        [("3", "2")],
    )


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = [
        make_warc_record("warcinfo", b""),
        make_warc_record("resource", bytes(range(256)) * 10_000),
    ] * 2
    raw_warc = b"".join(records)
    sources = {
        "one stream.warc.gz": (gzip.compress(raw_warc), 4, False),
        "sub/one stream.warc.gz": (
            gzip.compress(raw_warc[:99]) + gzip.compress(raw_warc[99:]),
            4,
            False,
        ),
        "plain.warc": (raw_warc, 4, False),
        "empty.warc.gz": (gzip.compress(b""), 0, False),
        "cut.warc.gz": (gzip.compress(raw_warc)[:-2_000], 3, True),
        "junk.warc": (records[0] + b"junk", 1, True),
    }
    (tmp_path / "in" / "sub").mkdir(parents=True)
    for name, (content, *_) in sources.items():
        (tmp_path / "in" / name).write_bytes(content)

    paths_df = warc.list_archives(spark, f"{tmp_path}/in")
    output_dir = f"{tmp_path}/out"
    paths_df = paths_df.union(paths_df).union(make_df(spark, "path string", [None]))
    reports = warc.normalise_archives(paths_df, output_dir).collect()
    index = warc.read_index(spark, output_dir).sort("offset").collect()
    assert len(reports) == len(sources)
    for report in reports:
        _, n_records, is_corrupt = sources[report.source.partition("/in/")[2]]
        assert (report.n_records, bool(report.error)) == (n_records, is_corrupt)
        content = Path(report.path.removeprefix("file:")).read_bytes()
        entries = [entry for entry in index if entry.archive == Path(report.path).name]
        members = [
            gzip.decompress(content[e.offset : e.offset + e.length]) for e in entries
        ]
        assert members == records[:n_records]
    resource_index_df = warc.read_index(spark, output_dir).filter(
        "record_type = 'resource'"
    )
    assert (
        collect_column(
            warc.read_archives(resource_index_df, output_dir), "payload_bytes"
        )
        == [2_560_000] * 7
    )


def test_empty_input_yields_no_records(spark, tmp_path):
    assert round_trip(spark, make_df(spark, PAGES_SCHEMA, []), tmp_path).collect() == []


def test_write_archives_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "kept").write_text("kept")
    with pytest.raises(FileExistsError):
        warc.write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))


def test_failed_write_leaves_no_visible_file(tmp_path):
    with pytest.raises(InterruptedError), create_file(
        f"file:{tmp_path}/a.warc"
    ) as file:
        file.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("[!_]*"))
