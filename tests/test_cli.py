"""End-to-end CLI tests on synthetic movies, from raw responses to published recommendations."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from reelhouse.cli import main
from reelhouse.plans.history.history_table import read_history
from reelhouse.schemas import MOVIES, RECOMMENDATIONS_TABLE
from reelhouse.sources.lake import transformed_folder
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    WEEK_1,
    WEEK_2,
    catalog,
    put_raw_file,
    make_response,
    responses,
)


def test_recommend_builds_movie_table_if_missing(spark, lake, warehouse, tmp_path):
    movies = [{"id": n, "title": f"Part {n}", "genre_ids": [n // 3]} for n in (1, 2, 3)]
    records_by_feed = {"movie": movies, "genre": [{"id": 0, "name": "Noir"}]}
    command = ["recommend", "--root", lake.root, "--namespace", warehouse.namespace]
    command += ["--run-date", "2024-01-01", "--method", "whole_catalog"]
    for feed, records in records_by_feed.items():
        responses(spark, make_response(1, records)).write.parquet(str(tmp_path / feed))
        command += [f"--{feed}-responses", str(tmp_path / feed)]
    main(command)
    published_df = warehouse.read(RECOMMENDATIONS_TABLE)
    assert collect_sorted_rows(published_df, "id", "recommended_movie_id") == [
        (1, 2),
        (2, 1),
    ]


def test_recommend_reads_movies_through_a_connector(spark, lake, warehouse, tmp_path):
    titles = ["storm", "storm", "desert"]
    movies_df = catalog(
        spark, *[{"id": n, "title": title} for n, title in enumerate(titles)]
    )
    movies_df.write.orc(str(tmp_path / "movies"))
    run_args = [
        "--root",
        lake.root,
        "--namespace",
        warehouse.namespace,
        "--run-date",
        "2024-01-01",
    ]
    main(
        ["recommend", *run_args, "--connector", "format=orc", f"path={tmp_path}/movies"]
    )
    assert collect_sorted_rows(warehouse.read(RECOMMENDATIONS_TABLE)) == [(0, 1, 1.0)]


@pytest.mark.parametrize("members", [["--all-members"], ["--extra", "runtime bigint"]])
def test_weekly_run_propagates_new_fields_to_external_warehouse(
    spark, lake, tmp_path, members
):
    put_raw_file(lake, "trending_movies_20240101.json", [{"id": 1}, {"id": 3}])
    command = [
        "weekly",
        "--root",
        lake.root,
        "--namespace",
        "films",
        "--run-date",
        "2024-01-08",
    ]
    command += ["--outside", "format=orc", f"path={tmp_path}/{{namespace}}/{{table}}"]
    for feed, records in {
        "movie": [{"id": 2, "runtime": 90}],
        "genre": [{"id": 1}],
    }.items():
        responses(spark, make_response(1, records, WEEK_2)).write.parquet(
            str(tmp_path / feed)
        )
        command += [f"--{feed}-responses", str(tmp_path / feed)]
    main([*command, "--newest-first", *members])
    published_df = spark.read.orc(f"{tmp_path}/films/{MOVIES.table}")
    assert collect_sorted_rows(published_df, "id", "runtime") == [
        (1, None),
        (2, 90),
        (3, None),
    ]
    assert not spark.catalog.databaseExists("films")
    transformed_table = pq.read_table(lake.path(transformed_folder(MOVIES, WEEK_2)))
    assert transformed_table["extract_date"].to_pylist() == [WEEK_2, WEEK_1, WEEK_1]


def test_upsert_and_history_read_only_the_given_dates(spark, lake, warehouse):
    put_raw_file(lake, "trending_movies_20240101.json", [{"id": 1}])
    put_raw_file(lake, "trending_movies_20240108.json", [{"id": 2}])
    warehouse.replace(MOVIES.table, catalog(spark, {"id": 9}))
    common_args = ["--root", lake.root, "--dates", "2024-01-08", "2024-01-15"]
    main(["upsert", "--namespace", warehouse.namespace, *common_args])
    main(["history", *common_args])
    assert collect_sorted_rows(warehouse.read(MOVIES.table), "id") == [(2,), (9,)]
    assert collect_sorted_rows(read_history(lake), "extract_date", "id") == [
        (WEEK_2, 2)
    ]


def test_query_command_writes_parquet_output(spark, odd_tables, tmp_path):
    output = str(tmp_path / "tokens")
    main(["query", "movie_tokens", "--tables", odd_tables, "--output", output])
    assert spark.read.parquet(output).columns == ["id", "content", "n_tokens", "terms"]


def test_rejects_missing_required_argument():
    with pytest.raises(SystemExit):
        main(["transform", "--root", "somewhere"])
