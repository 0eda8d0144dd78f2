"""Tests for WARC writing and fixity audits. All corruption is injected by the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import shutil
from base64 import b32encode
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from reelhouse.llm import warc
from reelhouse.llm.fixity import audit_replicas, build_trees, iter_nodes_to_compare
from reelhouse.llm.warc import scan_records, write_warc
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id long, url string, html string, file string"
FETCHED_AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
EDGE_CASE_PAGES = [
    (None, None, None),
    (200, "https://example.org/é \r\nWARC-Type: forged", ""),
    (201, "https://example.org/long", generate_text(1, 60_000)),
    *[(202, "https://example.org/twice", "\r\n\r\nWARC/1.1\r\n")] * 2,
]
ALL_PAGES = [
    (n, f"https://example.org/{n}", generate_text(n, 80)) for n in range(150)
] + EDGE_CASE_PAGES


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archive") / "first copy"
    pages_df = spark.createDataFrame(
        [(*page, "x") for page in ALL_PAGES], PAGES_SCHEMA
    ).coalesce(1)
    write_warc(pages_df, str(archive_dir), FETCHED_AT, file_bytes=10_000)
    return archive_dir


@pytest.fixture(scope="module")
def records(spark, archive) -> dict[str, list[tuple[int, int]]]:
    ranges_by_file = {}
    records_df = scan_records(spark, {"a": str(archive)})
    for file, *byte_range in collect_sorted_rows(
        records_df, "file", "offset", "length"
    ):
        ranges_by_file.setdefault(file, []).append(tuple(byte_range))
    return ranges_by_file


def create_mirrors(archive: Path, base_dir: Path, names: str) -> dict[str, str]:
    return {name: str(shutil.copytree(archive, base_dir / name)) for name in names}


def splice(
    replica_dir: str, file: str, start: int, end: int | None, replacement: bytes
) -> None:
    content = bytearray(Path(replica_dir, file).read_bytes())
    content[start:end] = replacement
    Path(replica_dir, file).write_bytes(content)


def test_each_page_is_one_gzip_member_at_its_offset(spark, archive, records):
    bodies = []
    for file, byte_ranges in records.items():
        content = (archive / file).read_bytes()
        assert sum(length for _, length in byte_ranges) == len(content)
        for offset, length in byte_ranges:
            header, _, body = gzip.decompress(content[offset:][:length]).partition(
                b"\r\n\r\n"
            )
            assert header.endswith(b"Content-Length: %d" % (len(body) - 4))
            assert header.count(b"\r\nWARC-Type") == 1
            bodies.append(body[:-4].decode())
    assert bodies == [html or "" for _, _, html in ALL_PAGES]
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(archive), FETCHED_AT)


def test_identical_replicas_compare_only_root_hashes(spark, archive, records, tmp_path):
    trees = build_trees(spark, create_mirrors(archive, tmp_path, "ab"))
    assert [nodes.count() for nodes in iter_nodes_to_compare(trees)] == [2]
    assert collect_sorted_rows(audit_replicas(trees), "status") == [
        ("intact",)
    ] * 2 * len(records)


def test_tree_traversal_follows_only_the_mismatched_branch(
    spark, archive, records, tmp_path
):
    replicas = create_mirrors(archive, tmp_path, "ab")
    file = min(records)
    offset, length = records[file][5]
    splice(replicas["a"], file, offset + 100, offset + 104, b"oops")
    trees = build_trees(spark, replicas, range_bytes=1024)
    assert 2 <= list(iter_nodes_to_compare(trees))[-1].count() <= 6
    failures_df = audit_replicas(trees).filter("status != 'intact'").drop("record_id")
    assert collect_sorted_rows(failures_df) == [
        ("a", file, "corrupt", offset, length, "https://example.org/5", "b")
    ]


def test_audit_classifies_failures_and_finds_bad_replica_by_majority(
    spark, archive, records, tmp_path
):
    replicas = create_mirrors(archive, tmp_path, "abc")
    files = sorted(records)
    offsets = [[offset for offset, _ in records[file]] for file in files]
    splice(replicas["a"], files[0], offsets[0][2] + 4, offsets[0][2] + 8, b"time")
    splice(replicas["b"], files[1], offsets[1][-2] + 9, None, b"")
    splice(
        replicas["c"],
        files[2],
        offsets[2][-2],
        offsets[2][-2],
        b"\x1f\x8b\x08 wedged in",
    )
    Path(replicas["b"], files[3]).write_bytes(b"")
    Path(replicas["c"], "stray.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\n\r\n\r\n\r\n")
    )
    failures_df = audit_replicas(build_trees(spark, replicas)).filter(
        "status != 'intact'"
    )
    assert collect_sorted_rows(
        failures_df, "file", "offset", "replica", "status", "repair_from"
    ) == [
        (files[0], offsets[0][2], "a", "altered", "b"),
        (files[1], offsets[1][-2], "b", "corrupt", "a"),
        (files[1], offsets[1][-1], "b", "missing", "a"),
        (files[2], offsets[2][-2], "c", "corrupt", "a"),
        (files[2], offsets[2][-1], "c", "moved", "a"),
        *[(files[3], offset, "b", "missing", "a") for offset in offsets[3]],
        ("stray.warc.gz", 0, "c", "unexpected", None),
    ]


@pytest.mark.parametrize("names", ["a", "ab"])
def test_corruption_in_all_replicas_is_reported_without_repair_source(
    spark, archive, records, tmp_path, names
):
    replicas = create_mirrors(archive, tmp_path, names)
    file = min(records)
    offset, length = records[file][5]
    for replica_dir in replicas.values():
        splice(replica_dir, file, offset + 100, offset + 104, b"oops")
    report = audit_replicas(build_trees(spark, replicas))
    report = report.filter((report.file == file) | (report.status != "intact"))
    assert collect_sorted_rows(
        report, "replica", "status", "offset", "length", "repair_from"
    ) == [(name, "corrupt", offset, length, None) for name in names]


def test_uncompressed_records_are_validated_by_length_and_digest(
    spark, archive, records, tmp_path
):
    def make_record(block: bytes, fields: bytes = b"") -> bytes:
        header = b"WARC/1.0\r\n%bcontent-length: %d\r\n\r\n" % (fields, len(block))
        return header + block + b"\r\n\r\n"

    digest = b"WARC-Block-Digest: sha1:%b\r\n" % b32encode(
        hashlib.sha1(b"page").digest()
    )
    cases = [
        (make_record(b"page", digest), True),
        (make_record(b"rage", digest), False),
        (make_record(b""), True),
        (make_record(b"page").replace(b": 4", b": 3"), False),
        (make_record(make_record(b"nested")), True),
        (make_record(b"page").replace(b": 4", b": " + b"9" * 19), False),
        (make_record(b"page", b"WARC-Block-Digest: unheard-of:1\r\n"), True),
        (make_record(b"page")[:20], False),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(record for record, _ in cases))
    (tmp_path / "b.warc").write_bytes(
        gzip.decompress((archive / min(records)).read_bytes())
    )
    records_df = scan_records(spark, {"a": str(tmp_path)})
    actual = [
        row[2:]
        for row in collect_sorted_rows(
            records_df, "file", "offset", "length", "is_sound"
        )
    ]
    assert actual[: len(cases)] == [
        (len(record), is_valid) for record, is_valid in cases
    ]
    assert [is_valid for _, is_valid in actual[len(cases) :]] == [True] * len(
        records[min(records)]
    )


def test_nonexistent_replica_reports_all_records_missing(spark, archive, tmp_path):
    empty_dir = str(tmp_path / "empty")
    missing_dir = str(tmp_path / "absent")
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), empty_dir, FETCHED_AT)
    assert (
        audit_replicas(build_trees(spark, {"a": empty_dir, "b": missing_dir})).count()
        == 0
    )
    failures_df = audit_replicas(
        build_trees(spark, {"a": missing_dir, "b": str(archive)})
    ).filter("replica = 'a'")
    assert collect_sorted_rows(failures_df, "status", "repair_from") == [
        ("missing", "b")
    ] * len(ALL_PAGES)


def test_failed_task_attempt_leaves_no_records_in_archive(spark, tmp_path, monkeypatch):
    pages = [
        {
            "page_id": n,
            "url": f"page-{n:02}",
            "html": generate_text(n, 2000 if n % 5 == 4 else 1),
        }
        for n in range(25)
    ]
    # Put short pages first so the attempt that fails on the last page writes more files than the retry.
    pages_by_attempt = [sorted(pages, key=lambda page: page["page_id"] % 5), pages]
    original_record = warc._record

    def generate_batches(_):
        yield pa.RecordBatch.from_pylist(
            pages_by_attempt[TaskContext.get().attemptNumber()]
        )

    def fail_first_attempt(page_id, **page):
        if page_id == "24" and not TaskContext.get().attemptNumber():
            raise OSError("the executor is gone")
        return original_record(page_id, **page)

    monkeypatch.setattr(warc, "_record", fail_first_attempt)
    single_partition_df = spark.range(1, numPartitions=1)
    pages_df = single_partition_df.mapInArrow(
        generate_batches, "page_id long, url string, html string"
    )
    write_warc(pages_df, str(tmp_path), FETCHED_AT, file_bytes=2000)
    records_df = scan_records(spark, {"only": str(tmp_path)})
    assert collect_sorted_rows(records_df, "url") == [(page["url"],) for page in pages]
