"""Tests for ETL job output, quarantine handling and idempotent reruns."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import LongType

from reelhouse.plans.etl import evolve
from reelhouse.plans.etl.backfill import backfill
from reelhouse.plans.etl.landing import (
    LandingReport,
    land_responses,
    read_quarantined_responses,
)
from reelhouse.plans.etl.load import load
from reelhouse.plans.etl.transform import (
    TransformReport,
    UnresolvedGenresError,
    transform,
)
from reelhouse.plans.etl.weekly import run_weekly
from reelhouse.plans.history.history_table import (
    HISTORY_FOLDER,
    add_to_history,
    read_history,
)
from reelhouse.plans.history.sketches import MovieSketches
from reelhouse.schemas import GENRES, MOVIES, schema
from reelhouse.sources.lake import Lake, transformed_folder
from reelhouse.sources.snapshots import read_snapshots
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    UNUSABLE_BODIES,
    WEEK_1,
    WEEK_2,
    WEEK_3,
    catalog,
    put_raw_file,
    record,
    make_movie_records,
    make_response,
    responses,
)


@pytest.fixture
def archive(lake) -> Lake:
    week_1_movies = [
        {"id": 1, "title": "Old", "genre_ids": [2, 1]},
        {"id": 2, "title": "Gone"},
    ]
    week_2_movies = [
        {"id": 1, "title": "Less popular", "popularity": 1.5},
        {"id": 1, "title": "New", "popularity": 2, "genre_ids": [2, 1], "runtime": 90},
        {"id": 1, "title": "Later in the file", "popularity": 2},
        {"id": 3, "title": "Odd", "genre_ids": [9, 1], "release_date": "2024-01-05"},
        {"title": "No id"},
    ]
    put_raw_file(lake, "trending_movies_20240101.json", week_1_movies)
    put_raw_file(lake, "trending_movies_20240108.json", week_2_movies)
    genres = [{"id": 1, "name": "Rouge"}, {"id": 2, "name": "Blue Sky"}]
    put_raw_file(lake, "movie_genres_20240101.json", genres)
    put_raw_file(lake, "movie_genres_20240108.json", [{"id": 1, "name": "Red"}])
    return lake


def list_parquet_files(lake: Lake, folder: str) -> set[Path]:
    return set(Path(lake.path(folder)).rglob("*.parquet"))


def test_landing_uses_latest_valid_response_and_preserves_undeclared_fields(
    spark, lake
):
    responses_df = responses(
        spark,
        make_response(1, [{"id": 7, "runtime": 90}, "no object", {"id": 7}], page=2),
        make_response(2, [{"id": 5}, {"id": 6}], minute=1),
        make_response(3, [{"id": 4}], minute=1),
        make_response(4, [{"id": 3}], minute=0),
        make_response(5, "oops", minute=2),
    )
    assert land_responses(responses_df, lake.root, MOVIES) == LandingReport(4, 1)
    landed_df = read_snapshots(lake, MOVIES, schema(runtime=LongType()))
    expected = [(1, 4, None), (2, 7, 90), (3, None, None), (4, 7, None)]
    assert collect_sorted_rows(landed_df, "entry_no", "id", "runtime") == expected


def test_landing_rerun_overwrites_only_its_date_and_deduplicates_quarantine(
    spark, lake
):
    invalid = [
        make_response(10 + n, body, WEEK_2, page=2)
        for n, body in enumerate(UNUSABLE_BODIES)
    ]
    valid = [
        make_response(1, [{"id": 1}]),
        make_response(2, [{"id": 2}, {"id": 3}], WEEK_2),
    ]
    land_responses(responses(spark, *valid, *invalid), lake.root, MOVIES)
    land_responses(
        responses(spark, make_response(3, [{"id": 4}], WEEK_2), *invalid, *invalid),
        lake.root,
        MOVIES,
    )
    assert collect_sorted_rows(read_snapshots(lake, MOVIES), "extract_date", "id") == [
        (WEEK_1, 1),
        (WEEK_2, 4),
    ]
    reasons = 2 * ["empty"] + 3 * ["malformed"] + 3 * ["no_array"]
    quarantined = collect_sorted_rows(
        read_quarantined_responses(lake, MOVIES), "response_id", "body", "reason"
    )
    assert [row[1:] for row in quarantined] == list(zip(UNUSABLE_BODIES, reasons))


def test_transform_reads_json_arrays_and_keeps_one_intact_record_per_movie(
    spark, archive
):
    report = transform(
        spark, root=archive.root, run_date=WEEK_3, extra=schema(runtime=LongType())
    )
    assert report == TransformReport(n_movies=3, n_genres=2, n_records_without_id=1)
    movies_df = archive.read(transformed_folder(MOVIES, WEEK_3))
    assert collect_sorted_rows(
        movies_df, "title", "genre_names", "release_date", "extract_date", "runtime"
    ) == [
        ("Gone", "", None, WEEK_1, None),
        ("New", "Blue Sky, Red", None, WEEK_2, 90),
        ("Odd", "Red", dt.date(2024, 1, 5), WEEK_2, None),
    ]
    assert not {"adult", "poster_path", "genre_ids"} & set(movies_df.columns)


def test_snapshot_names_are_not_treated_as_globs(lake):
    for movie_id, suffix in enumerate(["*", "[copy]", "20240101"]):
        put_raw_file(lake, f"trending_movies_{suffix}.json", [{"id": movie_id}])
    actual = collect_sorted_rows(read_snapshots(lake, MOVIES), "id", "extract_date")
    assert actual == [(0, None), (1, None), (2, WEEK_1)]


def test_transform_newest_first_sorts_by_extract_date_descending(spark, archive):
    assert (
        transform(spark, root=archive.root, run_date=WEEK_3, newest_first=True).n_movies
        == 3
    )
    files = sorted(list_parquet_files(archive, transformed_folder(MOVIES, WEEK_3)))
    assert pq.read_table(files)["extract_date"].to_pylist() == [WEEK_2, WEEK_2, WEEK_1]


def test_strict_transform_fails_before_writing(spark, archive):
    with pytest.raises(UnresolvedGenresError):
        transform(spark, root=archive.root, run_date=WEEK_3, strict=True)
    assert archive.files.names_in(archive.root) == ["raw"]


@pytest.mark.parametrize("missing", ["root", "namespace", "run_date"])
def test_run_weekly_rejects_missing_arguments(spark, lake, warehouse, missing):
    run_kwargs = {
        "root": lake.root,
        "namespace": warehouse.namespace,
        "run_date": WEEK_1,
        missing: None,
    }
    with pytest.raises(ValueError, match="required"):
        run_weekly(responses(spark), responses(spark), **run_kwargs)


def test_partial_output_is_not_loaded_and_is_overwritten_on_retry(
    spark, archive, warehouse
):
    run_kwargs = {
        "root": archive.root,
        "namespace": warehouse.namespace,
        "run_date": WEEK_3,
    }
    warehouse.replace(MOVIES.table, catalog(spark, {"id": 50, "title": "Published"}))
    archive.write(transformed_folder(MOVIES, WEEK_3), catalog(spark, {"id": 60}))
    with pytest.raises(FileNotFoundError):
        load(spark, **run_kwargs)
    assert collect_sorted_rows(warehouse.read(MOVIES.table), "id") == [(50,)]

    movie_responses_df = responses(
        spark, make_response(1, [{"id": 4, "genre_ids": [9]}], WEEK_3)
    )
    run_weekly(
        movie_responses_df,
        responses(spark, make_response(1, [{"id": 9, "name": "Nine"}], WEEK_3)),
        **run_kwargs,
    )
    expected = [(1, "Blue Sky, Red"), (2, ""), (3, "Nine, Red"), (4, "Nine")]
    assert (
        collect_sorted_rows(warehouse.read(MOVIES.table), "id", "genre_names")
        == expected
    )
    assert warehouse.read(GENRES.table).count() == 3


def test_backfill_resumes_and_reprocesses_selected_dates(spark, archive):
    week_1_folder, week_2_folder = (
        transformed_folder(MOVIES, date) for date in (WEEK_1, WEEK_2)
    )
    assert backfill(spark, root=archive.root) == [WEEK_1, WEEK_2]
    assert collect_sorted_rows(archive.read(week_1_folder), "genre_names") == [
        ("",),
        ("Blue Sky, Rouge",),
    ]
    files_before = list_parquet_files(archive, week_1_folder)
    Path(archive.path(f"{week_2_folder}/_SUCCESS")).unlink()
    assert backfill(spark, root=archive.root) == [WEEK_2]
    assert backfill(spark, root=archive.root, redo=[WEEK_2]) == [WEEK_2]
    assert (
        list_parquet_files(archive, week_1_folder) == files_before
        and archive.read(week_2_folder).count() == 3
    )


def test_schema_evolves_to_include_undeclared_fields(spark, lake, warehouse):
    run_kwargs = {"root": lake.root, "namespace": warehouse.namespace}
    put_raw_file(
        lake, "trending_movies_20240101.json", [{"id": 1, "budget": 5, "adult": True}]
    )
    week_2_movies = [{"id": 2, "budget": 0.5, "tags": ["a"]}, {"id": 3, "tags": []}]
    put_raw_file(lake, "trending_movies_20240108.json", week_2_movies)
    assert "adult" not in evolve.merge_snapshot(spark, run_date=WEEK_1, **run_kwargs)
    assert evolve.merge_snapshot(spark, run_date=WEEK_2, **run_kwargs) == ["tags"]
    rows = collect_sorted_rows(
        warehouse.read(evolve.EVOLVING_TABLE), "id", "budget", "tags"
    )
    assert rows == [(1, 5.0, None), (2, 0.5, ["a"]), (3, None, [])]

    # Runs without new columns must not rewrite files, and older snapshots must not overwrite rows.
    files_before = set(warehouse.read(evolve.EVOLVING_TABLE).inputFiles())
    put_raw_file(lake, "trending_movies_20240115.json", [{"id": 1, "tags": ["b"]}])
    for date in (WEEK_3, WEEK_1):
        assert evolve.merge_snapshot(spark, run_date=date, **run_kwargs) == []
    merged_df = warehouse.read(evolve.EVOLVING_TABLE)
    assert collect_sorted_rows(merged_df, "id", "budget", "tags") == [
        (1, None, ["b"]),
        *rows[1:],
    ]
    assert files_before < set(merged_df.inputFiles())


def test_late_arriving_file_rewrites_only_its_history_partition(spark, lake):
    on_time_records = [
        record(WEEK_1, 1, id=1),
        record(WEEK_1, 2, id=2),
        record(WEEK_2, 1, id=1),
    ]
    report = add_to_history(
        make_movie_records(spark, *on_time_records, record(None, 1, id=9)), lake.root
    )
    assert report.n_records_set_aside == 1
    files_before = list_parquet_files(lake, f"{HISTORY_FOLDER}/extract_date={WEEK_2}")
    add_to_history(
        make_movie_records(spark, record(WEEK_1, 3, id=1, popularity=3.0)), lake.root
    )
    expected = [(WEEK_1, 1, 3.0), (WEEK_1, 2, None), (WEEK_2, 1, None)]
    assert (
        collect_sorted_rows(read_history(lake), "extract_date", "id", "popularity")
        == expected
    )
    assert (
        list_parquet_files(lake, f"{HISTORY_FOLDER}/extract_date={WEEK_2}")
        == files_before
        != set()
    )


def test_sketches_handle_late_and_duplicate_records(spark, lake):
    sketches = MovieSketches(lake)
    sketches.add(
        make_movie_records(
            spark, record(WEEK_1, 1, id=1, genre_ids=[7]), record(WEEK_1, 2, id=2)
        )
    )
    sketches.add(
        make_movie_records(
            spark, record(WEEK_1, 3, id=3), record(WEEK_2, 1, id=1, genre_ids=[7])
        )
    )
    counts_df = sketches.distinct_movies().filter("month = '2024-01'")
    assert collect_sorted_rows(counts_df, "genre", "n_movies") == [("7", 1), ("all", 3)]
