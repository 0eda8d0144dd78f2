"""Tests for scratch storage, the lake, keyed tables and the warehouse, focusing on failed writes."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reelhouse import scratch
from reelhouse.sources.warehouse import Warehouse
from tests.comparing import collect_sorted_rows
from tests.made_up import make_df


def make_labels_df(spark, *rows):
    return make_df(spark, "id long, label string", list(rows)).coalesce(1)


def make_failing_labels_df(spark):
    return spark.range(9).withColumn(
        "label", F.expr("if(id < 8, 'x', raise_error('stop'))")
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def write_scratch_file() -> Path:
        return Path(
            urlparse(
                scratch.materialize(spark.range(5), "numbers").inputFiles()[0]
            ).path
        )

    unscoped_file = write_scratch_file()
    with scratch.temporary_tables(spark):
        scoped_file = write_scratch_file()
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(
        urlparse(spark.conf.get("spark.checkpoint.dir", "/")).path
    )


def test_read_fails_without_success_marker(spark, lake):
    lake.write("numbers", spark.range(5))
    Path(lake.path("numbers/_SUCCESS")).unlink()
    with pytest.raises(FileNotFoundError):
        lake.read("numbers")


def test_table_replacement_is_atomic(spark, warehouse):
    assert not warehouse.has("things")
    warehouse.replace("things", make_labels_df(spark, (1, "old")))
    with pytest.raises(Exception, match="stop"):
        warehouse.replace("things", make_failing_labels_df(spark))
    snapshot_df = warehouse.read("things")
    warehouse.replace(
        "things", make_labels_df(spark, (2, "new")).withColumn("more", F.lit(True))
    )
    assert collect_sorted_rows(snapshot_df) == [(1, "old")]
    assert collect_sorted_rows(warehouse.read("things")) == [(2, "new", True)]


def test_table_replacement_is_atomic_when_column_types_change(
    spark, warehouse, monkeypatch
):
    warehouse.replace("things", make_labels_df(spark, (1, "old")))
    original_sql, existence_checks = spark.sql, []

    def spy_on_sql(statement: str):
        result = original_sql(statement)
        existence_checks.append(warehouse.has("things"))
        return result

    monkeypatch.setattr(spark, "sql", spy_on_sql)
    warehouse.replace("things", spark.range(1).select(F.lit("one").alias("id")))
    assert (
        existence_checks
        and all(existence_checks)
        and collect_sorted_rows(warehouse.read("things")) == [("one",)]
    )


def test_externally_created_table_can_be_replaced(spark, warehouse):
    warehouse.create_namespace()
    spark.range(3).write.saveAsTable(f"{warehouse.namespace}.things")
    warehouse.replace("things", make_labels_df(spark, (7, "new")))
    assert collect_sorted_rows(warehouse.read("things")) == [(7, "new")]


@pytest.mark.parametrize("name", [None, "", "a`; DROP TABLE b"])
def test_invalid_namespace_names_are_rejected(spark, name):
    with pytest.raises(ValueError):
        Warehouse(spark, name)
