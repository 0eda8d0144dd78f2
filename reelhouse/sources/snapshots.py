"""Read and write raw JSON snapshots.

A snapshot is a file or directory named `<feed>_yyyyMMdd.json`. Each file contains either a single
array of records (optionally pretty-printed) or one record or array per line. This module writes
directories so that tasks can write in parallel, and stores each record's position in `_entry_no`.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Collection, Iterable, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from reelhouse.functions.dates import extract_snapshot_date
from reelhouse.functions.json_values import (
    WRAPPED_VALUE_KEY,
    members,
    cast_variant,
    add_numeric_field,
)
from reelhouse.operators.joins import repartition_if_small
from reelhouse.operators.unions import empty_dataframe, safe_union_by_name
from reelhouse.schemas import Feed, schema
from reelhouse.sources.lake import STAGING_SUFFIX, RAW_ZONE, Lake, raw_folder
from reelhouse.sources.raw_files import (
    CORRUPT_RECORD_COLUMN,
    open_snapshots,
    position_in_file,
    list_snapshot_names,
)

ENTRY_NO = "_entry_no"
SOURCE_FILE = "_source_file"
METADATA_FIELDS = (ENTRY_NO, SOURCE_FILE, WRAPPED_VALUE_KEY)
# Marker file that distinguishes snapshots landed from API responses from archived snapshots.
_LANDED_MARKER = "_LANDED"
_PROVENANCE_SCHEMA = schema(
    source_file=StringType(),
    entry_no=LongType(),
    **{CORRUPT_RECORD_COLUMN: StringType()},
)


def add_extract_date(records_df: DataFrame) -> DataFrame:
    """Add `extract_date`, which is only available from the `source_file` path."""
    return records_df.withColumn("extract_date", extract_snapshot_date("source_file"))


def read_snapshots(
    lake: Lake,
    feed: Feed,
    extra: StructType | None = None,
    dates: Collection[dt.date] | None = None,
) -> DataFrame:
    """Read a feed's records with their `source_file`, `entry_no` and `extract_date`.

    `extra` declares additional fields to read, and `dates` limits which snapshots are scanned.
    Fields that are missing or have the wrong JSON type are null. A malformed line produces a
    record whose data fields are all null.
    """
    record_schema = schema(feed.record, extra or StructType())
    return cast_variant_fields(
        scan_snapshots(lake, feed, record_schema.names, dates), record_schema
    ).drop(CORRUPT_RECORD_COLUMN)


def scan_snapshots(
    lake: Lake,
    feed: Feed,
    field_names: Sequence[str],
    dates: Collection[dt.date] | None = None,
) -> DataFrame:
    """Like `read_snapshots`, but return the given fields as variants, plus `CORRUPT_RECORD_COLUMN`.

    Type checking costs more than parsing, so jobs that filter out most records should cast last.
    """
    variant_schema = schema(**dict.fromkeys(field_names, VariantType()))
    read_schema = schema(
        variant_schema, **{SOURCE_FILE: StringType(), ENTRY_NO: LongType()}
    )
    scans = open_snapshots(lake, list_snapshot_names(lake, feed, dates), read_schema)
    return _union_with_provenance(lake, scans, variant_schema)


def cast_variant_fields(
    records_df: DataFrame, fields: Iterable[StructField]
) -> DataFrame:
    """Cast variant columns to the types in `fields`, skipping missing and non-variant columns."""
    variant_columns = {
        field.name for field in records_df.schema if field.dataType == VariantType()
    }
    fields_to_cast = [field for field in fields if field.name in variant_columns]
    return records_df.withColumns(
        {f.name: cast_variant(F.col(f.name), f.dataType) for f in fields_to_cast}
    )


def read_records(
    lake: Lake, feed: Feed, dates: Collection[dt.date] | None = None
) -> DataFrame:
    """Like `scan_snapshots`, but return each record in a single variant column, `record`."""

    def explode_records(lines_df: DataFrame) -> DataFrame:
        line_records = F.coalesce(
            lines_df.line.try_cast("array<variant>"), F.array("line")
        )
        provenance_columns = {
            SOURCE_FILE: F.try_variant_get("record", f"$.{SOURCE_FILE}", "string"),
            ENTRY_NO: F.try_variant_get("record", f"$.{ENTRY_NO}", "long"),
        }
        return lines_df.withColumn("record", F.explode(line_records)).withColumns(
            provenance_columns
        )

    snapshot_names = list_snapshot_names(lake, feed, dates)
    read_schema = schema(line=VariantType())
    scans = open_snapshots(
        lake, snapshot_names, read_schema, singleVariantColumn="line"
    )
    return _union_with_provenance(
        lake, [*map(explode_records, scans)], schema(record=VariantType())
    )


def read_field_maps(
    lake: Lake, feed: Feed, dates: Collection[dt.date] | None = None
) -> DataFrame:
    """Like `scan_snapshots`, but return all fields in `members`, a map from name to variant."""
    records_df = read_records(lake, feed, dates)
    return records_df.withColumn("members", members(F.col("record"))).drop("record")


def list_snapshot_dates(lake: Lake, feed: Feed) -> list[dt.date]:
    """Return the feed's snapshot dates in ascending order."""
    dates = []
    for name in list_snapshot_names(lake, feed):
        if match := re.fullmatch(
            rf"{feed.file_stem}_(\d{{8}})\.json", name.removesuffix(STAGING_SUFFIX)
        ):
            with suppress(ValueError):
                dates.append(dt.datetime.strptime(match[1], "%Y%m%d").date())
    return dates


def write_snapshots(lake: Lake, feed: Feed, records_df: DataFrame) -> int:
    """Write (run_date, entry_no, json) rows, overwriting the snapshot for each `run_date`."""
    lines_df = records_df.select(
        raw_folder(feed, F.col("run_date")).alias("folder"),
        add_numeric_field(F.col("json"), ENTRY_NO, F.col("entry_no")).alias("value"),
    )
    return lake.write_folders(lines_df, "text", marker=_LANDED_MARKER)


def rewrite_snapshots(lake: Lake, feed: Feed, records_df: DataFrame) -> int:
    """Overwrite snapshots with a subset of their `read_records` rows, preserving provenance."""

    def serialize_field(name: Column, value: Column) -> Column:
        double_value = F.when(
            F.schema_of_variant(value) == "DOUBLE", value.try_cast("double")
        )
        json_value = F.coalesce(double_value.cast("string"), F.to_json(value))
        return F.concat(F.to_json(name.cast("variant")), F.lit(":"), json_value)

    data_fields = F.map_filter(
        members(F.col("record")), lambda name, _: ~name.isin(SOURCE_FILE, ENTRY_NO)
    )
    serialized_fields = F.transform(
        F.map_entries(data_fields),
        lambda entry: serialize_field(entry["key"], entry["value"]),
    )
    provenance = F.struct(
        F.col("source_file").alias(SOURCE_FILE), F.col("entry_no").alias(ENTRY_NO)
    )
    json_parts = F.array_append(
        serialized_fields, F.substr(F.to_json(provenance), F.lit(2))
    )
    line = F.concat(F.lit("{"), F.array_join(json_parts, ","))
    folder = raw_folder(feed, F.col("extract_date")).alias("folder")
    return lake.write_folders(
        records_df.select(folder, line.alias("value")).distinct(), "text"
    )


def retire_landed_snapshots(lake: Lake, feed: Feed, dates: Iterable[dt.date]) -> None:
    """Soft-delete the snapshots landed for `dates`, leaving archived snapshots in place."""
    for folder in (raw_folder(feed, date) for date in dates):
        if any(
            lake.files.exists(lake.path(f"{folder}{suffix}/{_LANDED_MARKER}"))
            for suffix in ("", STAGING_SUFFIX)
        ):
            lake.retire(folder)


def restore_snapshots(lake: Lake, feed: Feed, archive_df: DataFrame) -> int:
    """Restore archived records to the raw snapshots identified by their `source_file`."""
    record = F.struct(
        *feed.record.names,
        F.col("source_file").alias(SOURCE_FILE),
        F.col("entry_no").alias(ENTRY_NO),
    )
    line = F.to_json(record)
    if double_columns := [
        field.name for field in feed.record if field.dataType == DoubleType()
    ]:
        # Spark quotes NaN and infinities; unquote them so they aren't read back as strings.
        non_finite_pattern = f',"({"|".join(double_columns)})":"(NaN|-?Infinity)"'
        has_non_finite = F.array_max(F.array(*map(F.abs, double_columns))) >= float(
            "inf"
        )
        line = F.when(
            has_non_finite, F.regexp_replace(line, non_finite_pattern, ',"$1":$2')
        ).otherwise(line)
    folder = _restored_folder(feed).alias("folder")
    lines_df = repartition_if_small(archive_df, "source_file").select(
        folder, line.alias("value")
    )
    return lake.write_folders(lines_df, "text")


def _union_with_provenance(
    lake: Lake, scans: list[DataFrame], data_schema: StructType
) -> DataFrame:
    """Union the scans' `data_schema` columns, adding source file, entry number and extract date."""
    if not scans:
        return add_extract_date(
            empty_dataframe(lake.spark, schema(_PROVENANCE_SCHEMA, data_schema))
        )
    path = _path_in_zone(lake.files.url_path(lake.path(RAW_ZONE)))
    columns = [
        F.coalesce(SOURCE_FILE, _logical_file(path)).alias("source_file"),
        F.coalesce(ENTRY_NO, position_in_file()).alias("entry_no"),
        CORRUPT_RECORD_COLUMN,
        *data_schema.names,
        extract_snapshot_date(path).alias("extract_date"),
    ]
    return safe_union_by_name(*[scan.select(*columns) for scan in scans])


def _path_in_zone(zone_path: str) -> Column:
    url = F.col("_metadata.file_path")
    return F.substr(url, F.instr(url, f"{zone_path}/") + len(zone_path) + 1)


def _logical_file(path: Column) -> Column:
    """Return the decoded path, using the parent directory for part files with numbered records."""
    logical_path = F.when(F.isnull(ENTRY_NO), path).otherwise(
        F.regexp_replace(path, "/part-[^/]*$", "")
    )
    return F.concat(
        F.lit(f"{RAW_ZONE}/"),
        F.url_decode(F.replace(logical_path, F.lit("+"), F.lit("%2B"))),
    )


def _restored_folder(feed: Feed) -> Column:
    """Derive the restore directory from `source_file`.

    The raw zone portion of the path is used if it is well formed and matches the full path's date.
    Any other path is URL-encoded into a single name, under the snapshot for its date if it has one.
    """
    pattern = (
        rf"(?:\A|/)({RAW_ZONE}/{feed.file_stem}_[\w.-]*\.json(?:/[^\W_][\w.-]*)*)\z"
    )
    relative_path = F.regexp_extract("source_file", pattern, 1)
    date = extract_snapshot_date("source_file")
    snapshot_dir = F.concat(raw_folder(feed, date), F.lit("/"))
    is_undated = extract_snapshot_date(relative_path).isNull()
    matches_date = F.coalesce(
        F.concat(relative_path, F.lit("/")).startswith(snapshot_dir), is_undated
    )
    prefix = F.coalesce(snapshot_dir, F.lit(f"{RAW_ZONE}/{feed.file_stem}_"))
    fallback_path = F.concat(
        prefix, F.lit("from-"), F.url_encode("source_file"), F.lit("-.json")
    )
    return F.when((relative_path != "") & matches_date, relative_path).otherwise(
        fallback_path
    )
