"""Test data builders. All text and malformed values are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelhouse import schemas
from reelhouse.sources.lake import Lake
from reelhouse.sources.snapshots import add_extract_date

NAN = float("nan")
WEEK_1, WEEK_2, WEEK_3 = (dt.date(2024, 1, day) for day in (1, 8, 15))
START = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
UNUSABLE_BODIES = [
    None,
    " \r\n",
    "<html>busy</html>",
    '{"results": [{"id": 1',
    '{"results": [], "genres": []} trailing',
    '{"Results": [], "Genres": []}',
    '{"results": {"id": 1}, "genres": null}',
    "[]",
]


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def make_response(
    response_id: int, body: object, run_date=WEEK_1, page=1, minute=0, status=200
) -> dict:
    """Build an API response row, wrapping a list of records in a JSON body valid for either feed."""
    if isinstance(body, list):
        body = json.dumps(
            {"results": body, "genres": body}, indent=response_id % 2 or None
        )
    return {
        "response_id": response_id,
        "run_date": run_date,
        "page": page,
        "fetched_at": START + dt.timedelta(minutes=minute),
        "http_status": status,
        "body": body,
    }


def responses(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.MOVIE_RESPONSE_SCHEMA, list(rows))


def record(date: dt.date | None, entry_no: int, **fields: object) -> dict:
    date_suffix = f"{date:%Y%m%d}" if date else "latest"
    source_file = f"lake7/raw/trending_movies_{date_suffix}.json"
    return {
        "source_file": source_file,
        "entry_no": entry_no,
        "landed_at": START,
        **fields,
    }


def make_movie_records(spark: SparkSession, *rows: dict) -> DataFrame:
    return add_extract_date(make_df(spark, schemas.MOVIE_ARCHIVE_SCHEMA, list(rows)))


def catalog(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.MOVIE_CATALOG_SCHEMA, list(rows))


def documents(spark: SparkSession, texts: dict[int, str]) -> DataFrame:
    rows = [(doc_id, text.split()) for doc_id, text in texts.items()]
    return make_df(spark, "id long, terms array<string>", rows)


def put_raw_file(lake: Lake, filename: str, records: list[dict]) -> None:
    """Write a raw snapshot as an external producer would: one file containing a JSON array."""
    path = Path(lake.path(f"raw/{filename}"))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(records))


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    table_schemas = {
        "movie_catalog": schemas.MOVIE_CATALOG_SCHEMA,
        "movie_snapshots": schemas.MOVIE_ARCHIVE_SCHEMA,
        "genre_snapshots": schemas.GENRE_ARCHIVE_SCHEMA,
        "movie_pages": schemas.MOVIE_RESPONSE_SCHEMA,
        "genre_pages": schemas.GENRE_RESPONSE_SCHEMA,
        "stop_words": schemas.STOP_WORD_SCHEMA,
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(table_schemas[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    """Write small input tables with nulls, ties and duplicates; a third of movies have identical text."""
    dice = random.Random(7)
    stop_words = [
        ("en", "the"),
        ("en", "don't"),
        ("en", "w3"),
        ("fr", "été"),
        ("fr", "w1"),
    ]
    write_tables(
        output_dir,
        movie_catalog=_generate_catalog(dice),
        movie_snapshots=_generate_archive(dice, schemas.MOVIES, 400),
        genre_snapshots=_generate_archive(dice, schemas.GENRES, 25),
        movie_pages=_generate_responses(dice, schemas.MOVIES, 60),
        genre_pages=_generate_responses(dice, schemas.GENRES, 6),
        stop_words=[{"lang": lang, "word": word} for lang, word in stop_words],
    )
    pq.write_table(_generate_embeddings(dice), output_dir / "embeddings.parquet")
    return str(output_dir)


def _generate_text(dice: random.Random, max_words: int) -> str | None:
    if dice.random() < 0.2:
        return dice.choice(
            [None, "", " \t", "?!", "千と 千尋", "THE", 'a "b" \\  c\x0bd 🎬']
        )
    edge_case_words = ["The", "don't", "Été", "W1", "x-y", "", "\n"]
    words = [
        f"w{int(60 * dice.random() ** 2)}" for _ in range(dice.randint(1, max_words))
    ]
    return " ".join(
        dice.choice(edge_case_words) if dice.random() < 0.2 else word for word in words
    )


def _generate_movie(dice: random.Random) -> dict:
    movie_id = dice.choice(
        [5, dice.choice([None, *range(-2, 25)]), dice.randrange(100, 140)]
    )
    movie_rng = random.Random(f"{movie_id} {dice.random() < 0.8}")
    return {
        "id": movie_id,
        "title": _generate_text(movie_rng, 3),
        "overview": _generate_text(movie_rng, 30),
        "original_language": movie_rng.choice(["en", "en", "EN", "fr", "", None]),
        "popularity": dice.choice(
            [None, NAN, 0.0, 0.6, 0.6, -1.0, round(99 * dice.random(), 3)]
        ),
        "vote_count": dice.choice([None, 0, 12]),
        "genre_ids": movie_rng.choice(
            [None, [], [None], [1], [2, 1], [3, 3, None, 99], [4, 2]]
        ),
        "release_date": movie_rng.choice(
            [None, "", "2020-02-29", "2021-02-29", "2020-1-5", " 2020"]
        ),
        "video": dice.choice([None, True, False]),
    }


def _generate_genre(dice: random.Random) -> dict:
    names = [None, "", "Noir", "noir ", "Épopée", "Rock & Roll", "Sci-Fi"]
    return {"id": dice.choice([None, 1, 2, 3, 4]), "name": dice.choice(names)}


def _generate_catalog(dice: random.Random) -> list[dict]:
    overview = " ".join(f"w{i}" for i in range(12))
    duplicate_fields = {"title": "Twin", "overview": overview, "genre_names": "Noir"}
    genres = [None, "", "Noir", "Noir, Noir", "Épopée, Noir", "Sci-Fi, , noir"]
    return [
        {
            **_generate_movie(dice),
            "id": movie_id,
            "overview": _generate_text(dice, 30),
            "genre_names": dice.choice(genres),
            "release_date": dice.choice([None, WEEK_1, dt.date(1999, 12, 31)]),
            "extract_date": dice.choice([None, WEEK_1, WEEK_3, dt.date(2025, 1, 1)]),
            **(duplicate_fields if movie_id % 3 == 0 else {}),
        }
        for movie_id in range(-1, 120)
    ]


def _generate_archive(
    dice: random.Random, feed: schemas.Feed, n_rows: int
) -> list[dict]:
    suffixes = [
        "20240101.json",
        "20240108.json",
        "20240111.json",
        "20240230.json",
        "latest.json",
    ]
    suffixes += [
        "20240115.json",
        "20240115.json/chunk-00000.json",
        "20240115.json/chunk-00001.json",
    ]
    rows = [
        {
            **(_generate_movie if feed.paged else _generate_genre)(dice),
            "source_file": f"lake7/raw/{feed.file_stem}_{dice.choice(suffixes)}",
            "entry_no": entry_no,
        }
        for entry_no in range(n_rows)
    ]
    rows_with_duplicates = rows + dice.choices(rows, k=n_rows // 4)
    return [
        {**row, "landed_at": START + dt.timedelta(dice.randrange(90))}
        for row in rows_with_duplicates
    ]


def _generate_responses(
    dice: random.Random, feed: schemas.Feed, n_rows: int
) -> list[dict]:
    def generate_record() -> dict:
        if not feed.paged:
            return _generate_genre(dice)
        type_mismatches = [
            {},
            {},
            {},
            {"title": 7},
            {"id": "9"},
            {"genre_ids": "1"},
            {"runtime": "long"},
        ]
        return {
            **_generate_movie(dice),
            "popularity": dice.choice([None, "n/a", 3, 0.6, 41.25]),
            **dice.choice(
                [{}, {"runtime": 90}, {"runtime": 75, "origin_country": ["XA"]}]
            ),
            **dice.choice(type_mismatches),
        }

    rows = [
        make_response(
            response_id,
            (
                [generate_record() for _ in range(response_id % 5)]
                if response_id % 4
                else dice.choice(UNUSABLE_BODIES)
            ),
            run_date=dice.choice([WEEK_3, dt.date(2024, 2, 5), dt.date(2024, 2, 12)]),
            page=dice.choice([3, dice.randrange(-1, 12), dice.randrange(12)]),
            minute=dice.choice([0, 0, 10, 29, 30]),
            status=dice.choice([200, 429, None]),
        )
        for response_id in range(n_rows)
    ]
    return rows + dice.choices(rows, k=n_rows // 4)


def _generate_embeddings(dice: random.Random) -> pa.Table:
    valid = [[dice.gauss(0, 1) for _ in range(64)] for _ in range(40)]
    invalid = [
        None,
        [],
        [0.0] * 64,
        valid[1][1:],
        [None, *valid[1][1:]],
        [NAN, *valid[1][1:]],
    ]
    vectors = valid + [valid[0]] * 20 + [[2 * x for x in valid[1]]] + invalid
    embedding = pa.array(vectors, pa.list_(pa.float32()))
    return pa.table({"vec_id": range(len(vectors)), "embedding": embedding})
