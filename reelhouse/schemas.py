"""Input schemas and definitions of the two movie API feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the nullable `columns`."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


_MOVIE_BASE_SCHEMA = schema(
    id=LongType(),
    title=StringType(),
    original_title=StringType(),
    original_language=StringType(),
    overview=StringType(),
    popularity=DoubleType(),
    vote_average=DoubleType(),
    vote_count=LongType(),
)
MOVIE_RECORD_SCHEMA = schema(
    _MOVIE_BASE_SCHEMA,
    genre_ids=ArrayType(LongType()),
    release_date=StringType(),
    video=BooleanType(),
    adult=BooleanType(),
    media_type=StringType(),
    poster_path=StringType(),
    backdrop_path=StringType(),
)
GENRE_RECORD_SCHEMA = schema(id=LongType(), name=StringType())
MOVIE_CATALOG_SCHEMA = schema(
    _MOVIE_BASE_SCHEMA,
    release_date=DateType(),
    video=BooleanType(),
    genre_names=StringType(),
    extract_date=DateType(),
)
# Movie record fields that are excluded from the warehouse.
UNPUBLISHED_FIELDS = ("poster_path", "media_type", "adult", "backdrop_path")

_PROVENANCE_SCHEMA = schema(
    source_file=StringType(), entry_no=LongType(), landed_at=TimestampType()
)
MOVIE_ARCHIVE_SCHEMA = schema(_PROVENANCE_SCHEMA, MOVIE_RECORD_SCHEMA)
GENRE_ARCHIVE_SCHEMA = schema(_PROVENANCE_SCHEMA, GENRE_RECORD_SCHEMA)

GENRE_RESPONSE_SCHEMA = schema(
    response_id=LongType(),
    run_date=DateType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)
MOVIE_RESPONSE_SCHEMA = schema(GENRE_RESPONSE_SCHEMA, page=LongType())

STOP_WORD_SCHEMA = schema(lang=StringType(), word=StringType())

RECOMMENDATIONS_TABLE = "fct_top_3_recommended_movies"


@dataclass(frozen=True)
class Feed:
    """An API feed and the names it uses in responses, storage and the warehouse."""

    name: str
    array_member: str
    file_stem: str
    table: str
    record: StructType
    paged: bool


MOVIES = Feed(
    "movies",
    "results",
    "trending_movies",
    "fct_trending_movies",
    MOVIE_RECORD_SCHEMA,
    True,
)
GENRES = Feed(
    "genres", "genres", "movie_genres", "dict_movie_genres", GENRE_RECORD_SCHEMA, False
)
