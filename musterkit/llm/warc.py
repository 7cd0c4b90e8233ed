"""Write WARC archives, index them for random access, and read them in parallel.

An archive gzipped as a single stream is not splittable, so one task must read it sequentially.
`normalise_archives` does that once, rewriting each record as a separate gzip member and writing a
sidecar index. `read_archives` can then split one archive across many tasks.

Tasks stream the files through PyArrow, so directories must be on a shared mount, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from musterkit.functions.columns import to_column
from musterkit.llm import warc_records as records
from musterkit.llm.files import BUFFER_BYTES, create_file, open_file
from musterkit.llm.texts import SLICE_BYTES, slice_batches, sanitize_text
from musterkit.operators.joins import lookup_join
from musterkit.storage import Scratch, glob_paths, materialize, qualify_path

ARCHIVE_BYTES = 2**30
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, url string"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS

REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per row to single-stream gzip archives and return each archive's ``path``.

    ``output_dir`` must be new or empty. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a response, and its duplicates as
    revisits that refer to it. Archives roll over after ``archive_bytes`` of uncompressed data; a
    page is always one record, regardless of size.

    Null HTML becomes an empty payload, and a missing URL becomes ``about:blank``. A page without an
    id is never the target of a revisit. Duplicate rows are all written. Other columns are ignored,
    and an empty table writes nothing.
    """
    output_dir = _create_output_folder(pages.sparkSession, output_dir)
    hashed_pages = pages.select(
        to_column(id_col).alias("page_id"),
        sanitize_text(url_col).alias("url"),
        sanitize_text(html_col).alias("text"),
    ).withColumn("content", unhex(sha2("text", 256)))
    originals = (
        hashed_pages.where(octet_length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    captured_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_pages = (
            page for batch in slice_batches(batches) for page in batch.to_pylist()
        )
        pending_records = (_build_record(page, captured_at) for page in partition_pages)
        for file_number, first_record in enumerate(pending_records):
            path = f"{output_dir}/pages-{TaskContext.get().partitionId():06d}-{file_number:04d}.warc.gz"
            with create_file(path) as file:
                compressor, n_bytes = (
                    zlib.compressobj(compression_level, wbits=GZIP_WINDOW),
                    0,
                )
                for record in chain([first_record], pending_records):
                    file.write(compressor.compress(record))
                    if (n_bytes := n_bytes + len(record)) >= archive_bytes:
                        break
                file.write(compressor.flush())
            yield pa.record_batch({"path": [path]})

    with Scratch(pages.sparkSession):
        with_originals = lookup_join(
            hashed_pages, originals.drop("n_pages"), ["content"], "page_id"
        )
        # Sort deterministically so that a retried task writes the same files.
        sorted_pages = with_originals.sortWithinPartitions("page_id", "content", "url")
        return materialize(sorted_pages.mapInArrow(write_partition, "path string"))


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in a directory."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    return spark.read.load(input_dir, "binaryFile", **options).select("path")


def normalise_archives(
    archives: DataFrame, output_dir: str, compression_level: int = 3
) -> DataFrame:
    """Rewrite each archive in ``path`` to a new directory, with one gzip member per record.

    Archives are decompressed in one streaming pass, so no archive or record has to fit in memory.
    Input may be single-stream gzip, multi-member gzip or uncompressed. Headers and blocks are
    preserved byte for byte. Each output archive gets a sidecar JSON Lines index with the offset and
    length of every record.

    Returns ``(source, path, n_records, error)`` per archive. For a corrupt archive, the records
    before the corruption are indexed and ``error`` describes the failure. Null paths are ignored,
    duplicate paths are processed once, and an empty archive produces an empty output archive.
    """
    output_dir = _create_output_folder(archives.sparkSession, output_dir)
    sources = archives.select("path").dropna().distinct()

    def normalise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(source, output_dir, compression_level)
                for source in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, REPORT_SCHEMA)

    partitioned_sources = sources.repartitionByRange(max(1, sources.count()), "path")
    return materialize(
        partitioned_sources.mapInArrow(
            normalise_partition, from_arrow_schema(REPORT_SCHEMA)
        )
    )


def read_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``(archive, offset, length, record_type, url)`` index of a normalised directory."""
    paths = [input_dir] if glob_paths(spark, input_dir) else []
    return spark.read.json(
        paths, INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_archives(index: DataFrame, input_dir: str) -> DataFrame:
    """Read the records for the given `read_index` entries, fetching only their byte ranges.

    The payload of an HTTP record is the body after its HTTP header, and its size and digest are
    recomputed. A revisit has an empty payload but reports the size and digest of the original.
    ``page_id`` and ``refers_to`` are the ids recorded by `write_archives`, as strings.
    """
    input_dir = qualify_path(index.sparkSession, input_dir)

    def read_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        rows, n_bytes = [], 0
        for archive, archive_entries in groupby(entries, itemgetter("archive")):
            with open_file(f"{input_dir}/{archive}") as file:
                for entry in archive_entries:
                    member = file.read_at(entry["length"], entry["offset"])
                    record = zlib.decompress(member, GZIP_WINDOW)
                    rows.append(entry | _parse_record(record))
                    if (n_bytes := n_bytes + len(record)) >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    sorted_index = index.select("archive", "offset", "length").sortWithinPartitions(
        "archive", "offset"
    )
    return sorted_index.mapInArrow(read_members, from_arrow_schema(RECORD_SCHEMA))


def _create_output_folder(spark: SparkSession, output_dir: str) -> str:
    if glob_paths(spark, f"{output_dir}/*"):
        raise FileExistsError(f"{output_dir} is not empty")
    return qualify_path(spark, output_dir)


def _build_record(page: dict, captured_at: str) -> bytes:
    def make_record_id(page_id: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{page["content"].hex()}').urn}>"

    def escape_header_value(value: object) -> str | None:
        if value is None:
            return None
        return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), str(value))

    payload = page["text"].encode()
    original_id = page["original"]
    is_revisit = original_id not in (None, page["page_id"])
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = records.format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": escape_header_value(page["url"]) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{records.payload_digest(payload)}",
        "Page-ID": escape_header_value(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(original_id)
        fields["Refers-To-Page-ID"] = escape_header_value(original_id)
    return (
        records.format_header(records.VERSION_LINE, fields) + block + records.RECORD_END
    )


def _normalise_archive(source: str, output_dir: str, compression_level: int) -> dict:
    # The hash prefix avoids collisions between same-named archives from different directories.
    stem = re.sub(r"\.warc(\.gz)?$", "", source.rpartition("/")[2])
    name = f"{hashlib.sha1(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    report = {
        "source": source,
        "path": f"{output_dir}/{name}",
        "n_records": 0,
        "error": None,
    }
    # The index is closed after the archive, so its presence marks the archive as complete.
    with (
        io.BufferedReader(open_file(source), BUFFER_BYTES) as raw,
        create_file(report["path"] + INDEX_SUFFIX) as index,
        create_file(report["path"]) as archive,
    ):
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(GZIP_MAGIC) else raw
        )
        try:
            for entry in _copy_as_gzip_members(stream, archive, compression_level):
                index.write(json.dumps({"archive": name} | entry).encode() + b"\n")
                report["n_records"] += 1
        except (
            records.CorruptArchiveError,
            EOFError,
            gzip.BadGzipFile,
            zlib.error,
        ) as exc:
            report["error"] = str(exc)
    return report


def _copy_as_gzip_members(
    stream: BinaryIO, archive: BinaryIO, compression_level: int
) -> Iterator[dict]:
    while header := records.read_header(stream):
        fields = records.parse_fields(header)
        offset = archive.tell()
        compressor = zlib.compressobj(compression_level, wbits=GZIP_WINDOW)
        try:
            for chunk in chain(
                [header], records.read_block(stream, fields), [records.RECORD_END]
            ):
                archive.write(compressor.compress(chunk))
        finally:
            archive.write(compressor.flush())
        yield {
            "offset": offset,
            "length": archive.tell() - offset,
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
        }


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    fields = records.parse_fields(records.read_header(stream))
    payload = b"".join(records.read_block(stream, fields))
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    if fields.get("warc-type") == "revisit":
        content_length = records.parse_fields(http_header).get("content-length", "")
        n_bytes = (
            int(content_length) if re.fullmatch("[0-9]{1,18}", content_length) else None
        )
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        n_bytes = len(payload)
        digest = records.payload_digest(payload)
    return {
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": fields.get("page-id"),
        "refers_to": fields.get("refers-to-page-id"),
        "payload": payload,
        "payload_bytes": n_bytes,
        "payload_digest": digest,
    }
