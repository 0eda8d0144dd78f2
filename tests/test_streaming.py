"""Tests for streaming jobs that fail mid-batch and restart from their checkpoint."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from reelhouse.schemas import MOVIES
from reelhouse.streaming.activity import GenreCounts, MovieActivity
from reelhouse.streaming.catalog import UpsertCatalog
from reelhouse.streaming.job import StreamJob
from reelhouse.streaming.responses import FetchHealth, LandResponses
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    WEEK_1,
    WEEK_2,
    catalog,
    documents,
    make_df,
    record,
    make_movie_records,
    make_response,
    responses,
)


@pytest.fixture
def genres(spark) -> DataFrame:
    return make_df(spark, "id long, name string", [(1, "Noir")])


def run_with_restart(
    job: StreamJob, first_batch: DataFrame, second_batch: DataFrame
) -> DataFrame:
    """Run two batches, failing the second after its merge so that it is replayed on restart."""
    input_path = job.lake.path("inbox")
    original_apply = job.apply

    def process_available() -> None:
        job.start(
            job.lake.spark.readStream.schema(first_batch.schema).parquet(input_path)
        ).awaitTermination()

    def apply_and_fail(batch: DataFrame) -> None:
        original_apply(batch)
        raise RuntimeError("made-up stop")

    first_batch.write.parquet(input_path)
    process_available()
    second_batch.write.mode("append").parquet(input_path)
    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        process_available()
    job.apply = original_apply
    process_available()
    return job.read()


def test_newer_shorter_page_replaces_stored_page(spark, lake):
    two_movies = [{"id": 1}, {"id": 2}]
    malformed_response = make_response(9, "oops", minute=50)
    first_batch = responses(
        spark,
        make_response(1, two_movies),
        make_response(2, two_movies, page=2, minute=5),
        malformed_response,
    )
    second_batch = responses(
        spark,
        make_response(3, [{"id": 3}], minute=1),
        make_response(4, [], page=2),
        malformed_response,
    )
    job = LandResponses(lake)
    landed_df = run_with_restart(job, first_batch, second_batch)
    assert collect_sorted_rows(landed_df, "page", "slot", "id") == [
        (1, 1, 3),
        (2, 1, 1),
        (2, 2, 2),
    ]
    assert collect_sorted_rows(job.rejects.read(), "response_id", "body") == [
        (9, "oops")
    ]


def test_fetch_health_counts_each_response_once(spark, lake):
    first_batch = responses(
        spark, make_response(1, [{}, {}]), make_response(2, None, minute=10, status=429)
    )
    second_batch = responses(
        spark, make_response(1, [{}, {}]), make_response(3, [{}], minute=9)
    )
    counts_df = run_with_restart(FetchHealth(lake), first_batch, second_batch).drop(
        "window_start"
    )
    assert collect_sorted_rows(counts_df) == [(1, 1, 1, 0), (2, 0, 0, 3)]


def test_activity_counts_late_records_and_ignores_redeliveries(spark, lake):
    on_time_record = record(WEEK_2, 1, id=1, popularity=2.0)
    late_record = record(WEEK_1, 1, id=1, popularity=2.0)
    activity_df = run_with_restart(
        MovieActivity(lake),
        make_movie_records(spark, on_time_record),
        make_movie_records(spark, on_time_record, late_record),
    )
    assert collect_sorted_rows(activity_df) == [(1, WEEK_1, WEEK_2, 2, 2, 2.0, WEEK_1)]


def test_each_genre_mention_is_counted_in_four_sliding_windows(spark, lake, genres):
    first_batch = make_movie_records(
        spark, record(WEEK_2, 1, id=1, genre_ids=[1, 1, None])
    )
    second_batch_records = [
        record(date, 2, id=1, genre_ids=[1]) for date in (WEEK_1, WEEK_2)
    ]
    counts_df = run_with_restart(
        GenreCounts(lake, genres),
        first_batch,
        make_movie_records(spark, *second_batch_records),
    )
    assert [
        n for _, n in collect_sorted_rows(counts_df, "window_start", "n_mentions")
    ] == [1, 2, 2, 2, 1]


def test_late_record_does_not_overwrite_newer_catalog_row(
    spark, lake, warehouse, genres
):
    first_batch = make_movie_records(
        spark, record(WEEK_2, 1, id=1, genre_ids=[1]), record(WEEK_2, 2)
    )
    second_batch = make_movie_records(
        spark, record(WEEK_1, 1, id=1), record(WEEK_1, 2, id=2)
    )
    movies_df = run_with_restart(
        UpsertCatalog(lake, warehouse, genres), first_batch, second_batch
    )
    assert collect_sorted_rows(movies_df, "id", "genre_names") == [(1, "Noir"), (2, "")]


def test_running_stream_publishes_each_batch_without_rewriting_base_files(
    spark, lake, warehouse, genres
):
    job = UpsertCatalog(lake, warehouse, genres)
    input_path = lake.path("inbox")
    job.catalog.start_from(
        catalog(spark, *[{"id": n, "title": "old"} for n in range(1, 4)])
    )
    base_files = set(job.read().inputFiles())
    make_movie_records(spark).write.parquet(input_path)
    stream_df = spark.readStream.schema(make_movie_records(spark).schema).parquet(
        input_path
    )
    query = job.start(stream_df, every="100 milliseconds")
    titles_per_batch = []
    try:
        for movie_id in (2, 4):
            batch = make_movie_records(
                spark, record(WEEK_1, movie_id, id=movie_id, title="new")
            )
            batch.write.mode("append").parquet(input_path)
            query.processAllAvailable()
            published_df = spark.table(f"{warehouse.namespace}.{MOVIES.table}")
            titles_per_batch.append(
                [title for _, title in collect_sorted_rows(published_df, "id", "title")]
            )
    finally:
        query.stop()
    assert titles_per_batch == [["old", "new", "old"], ["old", "new", "old", "new"]]
    assert base_files < set(published_df.inputFiles())
