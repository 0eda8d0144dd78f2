"""Write web pages to `.warc.gz` files, and read `.warc.gz` and `.warc` files record by record.

Each compressed record is a separate gzip member. Tasks stream whole files through Arrow file
systems, so memory usage is independent of file size and, when reading, of record size.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import re
import zlib
from base64 import b16encode, b32encode, b64encode
from collections.abc import Iterator, Mapping
from itertools import chain, islice
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelhouse.llm.texts import to_utf8_bytes
from reelhouse.operators.batches import register_module_by_value
from reelhouse.operators.joins import repartition_for_compute
from reelhouse.operators.unions import empty_dataframe, safe_union_by_name
from reelhouse.scratch import materialize
from reelhouse.sources.files import FileSystem

register_module_by_value(__name__)

FILE_BYTES = 1 << 30

_FILE_SUFFIX = ".warc.gz"
_FILE_GLOB = "*.{warc,warc.gz}"
_RECORD_START = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
# Hash algorithms and encodings that crawlers use for a record's block digest.
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_DIGEST_ENCODINGS = (b16encode, b32encode, b64encode)
_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 13
_BUFFER_BYTES = 4 << 20
_HEADER_BYTES = 1 << 16
_ROWS_PER_BATCH = 1024
_URL_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_RECORD_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "hash": pa.binary(),
        "is_sound": pa.bool_(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)


def write_warc(
    pages: DataFrame, folder: str, fetched_at: dt.datetime, file_bytes: int = FILE_BYTES
) -> None:
    """Write one resource record per (page_id, url, html) row to a new folder.

    Null html becomes an empty page and a null url becomes `about:blank`; duplicate rows are kept.
    Each partition writes hidden temp files of about `file_bytes`. A retried task may receive its
    rows in a different order, so only the successful attempt's files are committed. The folder is
    marked complete last.
    """
    filesystem = FileSystem(pages.sparkSession, folder)
    if filesystem.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    output_dir = filesystem.absolute(folder)
    date = fetched_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _record(**page, date=date)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        for file_index, first in enumerate(records):
            name = (
                f"{TaskContext.get().partitionId():05d}-{file_index:05d}{_FILE_SUFFIX}"
            )
            temp_path = _write_temp_file(
                output_dir, _take_until_size(file_bytes, chain([first], records))
            )
            yield pa.record_batch(
                {"draft": [temp_path], "path": [f"{output_dir}/{name}"]}
            )

    columns = [
        F.col("page_id").cast("string"),
        *[to_utf8_bytes(c).alias(c) for c in ("url", "html")],
    ]
    temp_files = pages.select(*columns).mapInArrow(
        write_partition, "draft string, path string"
    )
    committed = materialize(temp_files, "warc-drafts").mapInArrow(
        _commit_temp_files, "path string"
    )
    committed.write.save(format="noop", mode="append")
    filesystem.mark_complete(folder)


def list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """List non-empty WARC files as (file, path): the path relative to `folder` and the full one."""
    options = {"pathGlobFilter": _FILE_GLOB, "recursiveFileLookup": "true"}
    listing = spark.read.format("binaryFile").options(**options).load(folder)
    prefix_length = len(FileSystem(spark, folder).absolute(folder).rstrip("/")) + 1
    return listing.select(
        F.substr("path", F.lit(prefix_length + 1)).alias("file"), "path"
    )


def scan_records(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Scan replica folders into (replica, file, offset, length, hash, is_sound, record_id, url).

    Every stored byte belongs to exactly one row, and `hash` is the SHA-256 of a row's stored bytes.
    `is_sound` marks a valid record: a compressed one that decompresses and matches its checksum, or
    an uncompressed one that matches its declared length and block digest, if any. Each byte range
    between valid records becomes a single invalid row. A missing folder produces no rows.
    """
    listings = [
        list_warc_files(spark, folder).withColumn("replica", F.lit(replica))
        for replica, folder in replicas.items()
        if FileSystem(spark, folder).exists(folder)
    ]
    schema = from_arrow_schema(_RECORD_SCHEMA)
    if not listings:
        return empty_dataframe(spark, schema)
    return repartition_for_compute(safe_union_by_name(*listings), "path").mapInArrow(
        _scan_files, schema
    )


def open_file(path: str) -> io.BufferedReader:
    """Open a Spark-style path for reading inside a task."""
    filesystem, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), _BUFFER_BYTES)


def write_file(path: str, chunks: Iterator[bytes]) -> None:
    """Write a hidden temp file inside a task, then rename it to `path` once it is complete."""
    filesystem, fs_path = _resolve_filesystem(path)
    temp_path = _write_temp_file(path.rpartition("/")[0], chunks)
    filesystem.move(_resolve_filesystem(temp_path)[1], fs_path)


def _write_temp_file(folder: str, chunks: Iterator[bytes]) -> str:
    """Write a hidden temp file that is unique to this task attempt, and return its path."""
    temp_path = f"{folder}/.{uuid4().hex}"
    filesystem, fs_path = _resolve_filesystem(temp_path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    with filesystem.open_output_stream(fs_path, None, _BUFFER_BYTES) as stream:
        for chunk in chunks:
            stream.write(chunk)
    return temp_path


def _commit_temp_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move each temp file to its final path, unless an earlier attempt already did."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, fs_path = _resolve_filesystem(row["path"])
        if not filesystem.get_file_info(fs_path).is_file:
            filesystem.move(_resolve_filesystem(row["draft"])[1], fs_path)
    return iter(())


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def _record(page_id: str | None, url: bytes, html: bytes, date: str) -> bytes:
    target = quote(url, _URL_SAFE_CHARACTERS)
    digest = hashlib.sha256(html).hexdigest()
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <{uuid5(NAMESPACE_URL, f'{page_id} {target} {date} {digest}').urn}>\r\n"
        f"WARC-Date: {date}\r\n"
        f"WARC-Target-URI: {target or 'about:blank'}\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(html)}\r\n\r\n"
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(header.encode() + html + b"\r\n\r\n") + compressor.flush()
    )


def _take_until_size(n_bytes: int, records: Iterator[bytes]) -> Iterator[bytes]:
    for record in records:
        yield record
        if (n_bytes := n_bytes - len(record)) <= 0:
            return


def _scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(file_info["path"]) as stream:
            spans = _iter_spans(
                stream, is_compressed=file_info["file"].endswith(_FILE_SUFFIX)
            )
            rows = ({**file_info, **span} for span in spans)
            while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch_rows, _RECORD_SCHEMA)


def _iter_spans(stream: io.BufferedReader, is_compressed: bool) -> Iterator[dict]:
    read_header = _read_compressed_header if is_compressed else _read_plain_header
    marker = _GZIP_MAGIC if is_compressed else _RECORD_START
    size = stream.seek(0, io.SEEK_END)
    prev_end = 0
    offset = 0
    while offset < size:
        stream.seek(offset)
        if (header := read_header(stream, size)) is None:
            offset = _find_next_marker(stream, marker, offset + 1, size)
            continue
        end = stream.tell()
        if prev_end < offset:
            yield _build_span_row(stream, prev_end, offset)
        yield _build_span_row(stream, offset, end, header)
        prev_end = offset = end
    if prev_end < size:
        yield _build_span_row(stream, prev_end, size)


def _read_compressed_header(stream: io.BufferedReader, size: int) -> bytes | None:
    """Consume the next gzip member and return its WARC header, or None if it is invalid."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    head = b""
    try:
        for _ in range(stream.tell(), size, _READ_BYTES):
            head += decompressor.decompress(stream.read(_READ_BYTES))[
                : _HEADER_BYTES - len(head)
            ]
            if decompressor.eof:
                stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
                return (
                    head.partition(_BLANK_LINE)[0]
                    if head.startswith(_RECORD_START)
                    else None
                )
    except zlib.error:
        pass
    return None


def _read_plain_header(stream: io.BufferedReader, size: int) -> bytes | None:
    """Consume the next uncompressed record and return its header, or None if it is invalid."""
    if (header := stream.read(len(_RECORD_START))) != _RECORD_START:
        return None
    while not header.endswith(_BLANK_LINE):
        if not (line := stream.readline(_HEADER_BYTES - len(header))):
            return None
        header += line
    start = stream.tell()
    length = _get_header_field(header, b"Content-Length") or ""
    if not re.fullmatch(r"[0-9]{1,19}", length) or (end := start + int(length)) > size:
        return None
    algorithm, _, expected = (
        (_get_header_field(header, b"WARC-Block-Digest") or "").lower().partition(":")
    )
    if (algorithm := algorithm.replace("-", "")) in _DIGEST_ALGORITHMS:
        digest = _compute_digest(stream, start, end, algorithm)
        encodings = [
            encode(digest).decode().lower().rstrip("=") for encode in _DIGEST_ENCODINGS
        ]
        if expected.rstrip("=") not in encodings:
            return None
    stream.seek(end)
    return header if stream.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def _find_next_marker(
    stream: io.BufferedReader, marker: bytes, offset: int, size: int
) -> int:
    for start in range(offset, size, _READ_BYTES):
        stream.seek(start)
        if (position := stream.read(_READ_BYTES + len(marker) - 1).find(marker)) >= 0:
            return start + position
    return size


def _build_span_row(
    stream: io.BufferedReader, start: int, end: int, header: bytes = b""
) -> dict:
    return {
        "offset": start,
        "length": end - start,
        "hash": _compute_digest(stream, start, end, "sha256"),
        "is_sound": bool(header),
        "record_id": _get_header_field(header, b"WARC-Record-ID"),
        "url": _get_header_field(header, b"WARC-Target-URI"),
    }


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"(?im)^" + name + rb":([^\r\n]*)", header)
    return match and match[1].strip().decode(errors="replace")


def _compute_digest(
    stream: io.BufferedReader, start: int, end: int, algorithm: str
) -> bytes:
    digest = hashlib.new(algorithm)
    stream.seek(start)
    for offset in range(start, end, _BUFFER_BYTES):
        digest.update(stream.read(min(end - offset, _BUFFER_BYTES)))
    return digest.digest()
