"""Raw zone data loss tests: unusual files and paths, failures, reruns, new fields and pruning."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from reelhouse.plans.etl import evolve
from reelhouse.plans.etl.landing import land_responses
from reelhouse.plans.etl.retention import prune_archive
from reelhouse.plans.etl.transform import UNREADABLE_TEXT, TransformReport, transform
from reelhouse.schemas import MOVIES
from reelhouse.sources.files import FileSystem
from reelhouse.sources.lake import quarantine_folder, raw_folder
from reelhouse.sources.members import cast_column_or_null
from reelhouse.sources.snapshots import (
    read_field_maps,
    read_snapshots,
    restore_snapshots,
)
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    WEEK_1,
    WEEK_2,
    WEEK_3,
    put_raw_file,
    record,
    make_movie_records,
    make_response,
    responses,
)

GOOD = {"runtime": 90, "origin": ["FR"]}
MISTYPED = {"runtime": "n/a", "origin": "US"}


def inject_move_failure(monkeypatch: pytest.MonkeyPatch, fail_after: int) -> None:
    original_move = FileSystem.move
    call_counter = iter(range(1000))

    def move_or_fail(files: FileSystem, source: str, target: str) -> None:
        if next(call_counter) >= fail_after:
            raise OSError("made-up stop")
        original_move(files, source, target)

    monkeypatch.setattr(FileSystem, "move", move_or_fail)


def test_transform_reads_multiline_arrays_and_quarantines_malformed_json(spark, lake):
    files = {
        "20240101": json.dumps(
            [{"id": 1, "genre_ids": [1, 2]}, {"id": 2}, {}], indent=2
        )
        + "\n",
        "20240108": '[{"id": 3, "cut off\n[{"id": 4}]\n{"id": 5}\n[{"id": 6}]',
    }
    for suffix, content in files.items():
        put_raw_file(lake, f"trending_movies_{suffix}.json", [])
        Path(lake.path(f"raw/trending_movies_{suffix}.json")).write_text(content)
    for all_fields in (False, True):
        report = transform(
            spark, root=lake.root, run_date=WEEK_3, all_members=all_fields
        )
        assert report == TransformReport(
            5, 0, n_records_without_id=1, n_unreadable_texts=1
        )
        quarantined_df = lake.read(quarantine_folder(UNREADABLE_TEXT, WEEK_3))
        expected = [("raw/trending_movies_20240108.json", '[{"id": 3, "cut off')]
        assert collect_sorted_rows(quarantined_df, "source_file", "text") == expected


def test_date_in_parent_directory_overrides_file_name_date(spark, lake):
    path = "old_20230102.json/raw/trending_movies_20240108.json"
    date = dt.date(2023, 1, 2)
    archive_df = make_movie_records(
        spark, record(WEEK_2, 1, id=1), record(WEEK_2, 1, id=2, source_file=path)
    )
    restore_snapshots(lake, MOVIES, archive_df)
    assert collect_sorted_rows(read_snapshots(lake, MOVIES), "id", "extract_date") == [
        (1, WEEK_2),
        (2, date),
    ]
    assert collect_sorted_rows(
        read_snapshots(lake, MOVIES, dates=[date]), "source_file"
    ) == [(path,)]


@pytest.mark.parametrize("n_moves, seen", [(0, 1), (1, 1), (2, 2)])
def test_interrupted_landing_rerun_does_not_lose_snapshot(
    spark, lake, monkeypatch, n_moves, seen
):
    def land_movie(movie_id: int) -> None:
        land_responses(
            responses(spark, make_response(movie_id, [{"id": movie_id}])),
            lake.root,
            MOVIES,
        )

    land_movie(1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        inject_move_failure(patch, n_moves)
        land_movie(2)
    assert collect_sorted_rows(read_snapshots(lake, MOVIES), "extract_date", "id") == [
        (WEEK_1, seen)
    ]
    land_movie(3)
    assert collect_sorted_rows(read_snapshots(lake, MOVIES), "id") == [(3,)]
    assert lake.files.names_in(lake.path("raw")) == ["trending_movies_20240101.json"]


def test_incomplete_snapshot_is_rejected(spark, lake):
    restore_snapshots(lake, MOVIES, make_movie_records(spark, record(WEEK_1, 1, id=1)))
    Path(lake.path(raw_folder(MOVIES, WEEK_1)), "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="incomplete"):
        read_snapshots(lake, MOVIES)


def test_empty_rerun_removes_landed_snapshot_but_keeps_archived_snapshot(spark, lake):
    restore_snapshots(lake, MOVIES, make_movie_records(spark, record(WEEK_2, 1, id=2)))
    initial_response = make_response(1, [{"id": 1}])
    land_responses(responses(spark, initial_response), lake.root, MOVIES)
    empty_responses = [make_response(2, [], minute=5), make_response(3, [], WEEK_2)]
    land_responses(
        responses(spark, initial_response, *empty_responses), lake.root, MOVIES
    )
    assert collect_sorted_rows(read_snapshots(lake, MOVIES), "id") == [(2,)]


@pytest.mark.parametrize(
    "runs",
    [[[MISTYPED], [GOOD]], [[GOOD], [MISTYPED]], [[MISTYPED, MISTYPED, GOOD]]],
    ids=["first run mistyped", "later run mistyped", "most records mistyped"],
)
def test_type_mismatches_do_not_corrupt_valid_values(spark, lake, warehouse, runs):
    expected = []
    for date, batch in zip((WEEK_1, WEEK_2), runs):
        movies = [{"id": 10 * date.day + n, **fields} for n, fields in enumerate(batch)]
        put_raw_file(lake, f"trending_movies_{date:%Y%m%d}.json", movies)
        evolve.merge_snapshot(
            spark, root=lake.root, namespace=warehouse.namespace, run_date=date
        )
        expected += [
            (90, ["FR"], None) if fields is GOOD else (None, None, "n/a")
            for fields in batch
        ]
    table_df = warehouse.read(evolve.EVOLVING_TABLE)
    target_schema = StructType.fromDDL(
        "id long, runtime long, origin array<string>, runtime string"
    )
    typed_df = table_df.select(
        *[
            cast_column_or_null(table_df, field.name, field.dataType)
            for field in target_schema
        ]
    )
    assert [row[1:] for row in collect_sorted_rows(typed_df)] == expected


def test_pruning_keeps_best_records_intact_after_interruption(spark, lake, monkeypatch):
    best_record = {
        "id": 2,
        "popularity": float("inf"),
        'New "member"': {"a": [None, 1.5]},
        "no": None,
    }
    files = {
        "20240101": [{"id": 1}, best_record, {"id": 2}, {"title": "nameless"}],
        "20240108": [{"id": 1}],
        "20240601": [{"id": 1}, {"id": 1}, {}],
        "latest": [{"id": 1}],
    }
    for suffix, content in files.items():
        put_raw_file(lake, f"trending_movies_{suffix}.json", content)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        inject_move_failure(patch, 1)
        prune_archive(spark, root=lake.root)
    report = collect_sorted_rows(prune_archive(spark, root=lake.root))
    assert [row[1:] for row in report] == [(1, 3), (0, 1), (3, 0), (1, 0)]

    retained_df = read_snapshots(lake, MOVIES, dates=[WEEK_1, WEEK_2])
    expected = [("raw/trending_movies_20240101.json", 1, float("inf"))]
    assert (
        collect_sorted_rows(retained_df, "source_file", "entry_no", "popularity")
        == expected
    )
    stored_fields = read_field_maps(lake, MOVIES, [WEEK_1]).first().members
    assert {name: stored_fields[name].toPython() for name in best_record} == best_record
    assert (
        collect_sorted_rows(prune_archive(spark, root=lake.root), "n_removed")
        == [(0,)] * 3
    )
