"""Named tables in a single namespace, in either the session catalog or an external store."""

from __future__ import annotations

import re
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelhouse.scratch import new_scratch_path
from reelhouse.sources.files import FileSystem

ConnectorOptions = Mapping[str, str]


class Warehouse:
    """Session catalog tables that are updated by full overwrite.

    Each table is a view over immutable directories. New data is written to a new directory, then
    a single view update swaps the data and schema atomically. Readers see either the old version
    or the new one, and an interrupted load leaves the table unchanged. Cleanup of superseded
    directories is left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = _validate_identifier(namespace, "namespace")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch storage for the lifetime of the application."""
        warehouse = cls(spark, f"reelhouse_{uuid4().hex[:12]}")
        warehouse.create_namespace(new_scratch_path(spark, "warehouse"))
        return warehouse

    def create_namespace(self, location: str | None = None) -> None:
        location_clause = f"LOCATION {_quote_sql_string(location)}" if location else ""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` {location_clause}"
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists, or False if the namespace is missing."""
        return self.spark.catalog.tableExists(self._qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema with `df`, which may read from the same table."""
        self.create_namespace()
        namespace_uri = self.spark.catalog.getDatabase(self.namespace).locationUri
        path = (
            f"{namespace_uri}/{_validate_identifier(table, 'table')}-{uuid4().hex[:12]}"
        )
        df.write.parquet(path)
        self.attach(table, path, df.schema)

    def attach(self, table: str, path: str, schema: StructType) -> None:
        """Point the table at a fully written, immutable Parquet directory."""
        columns = ", ".join(f"`{name}`" for name in schema.names)
        relation = FileSystem(self.spark, path).parquet_relation(path)
        self.expose(table, f"SELECT {columns} FROM {relation}")

    def expose(self, table: str, query: str) -> None:
        """Define the table as a view over `query`. An existing non-view is renamed, not dropped."""
        name = self._qualified(table)
        if not self.has(table):
            self.create_namespace()
            self.spark.sql(f"CREATE VIEW {name} AS {query}")
        elif self.spark.catalog.getTable(name).tableType == "VIEW":
            self.spark.sql(f"ALTER VIEW {name} AS {query}")
        else:
            prefix = f"{table}_{uuid4().hex[:8]}"
            staging = self._qualified(f"{prefix}_next")
            backup = self._qualified(f"{prefix}_superseded")
            self.spark.sql(f"CREATE VIEW {staging} AS {query}")
            self.spark.sql(f"ALTER TABLE {name} RENAME TO {backup}")
            self.spark.sql(f"ALTER VIEW {staging} RENAME TO {name}")

    def _qualified(self, table: str) -> str:
        return f"`{self.namespace}`.`{_validate_identifier(table, 'table')}`"


class ExternalWarehouse:
    """Tables backed by any Spark data source.

    `connector` holds the `format` and the reader and writer options. Option values can contain
    `{namespace}` and `{table}` placeholders, as in `path=s3a://store/{namespace}/{table}`
    or `dbtable={namespace}.{table}`. Whether an overwrite is atomic depends on the data source.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, connector: ConnectorOptions
    ):
        if "format" not in connector or not any(
            "{table}" in v for v in connector.values()
        ):
            raise ValueError(
                "a warehouse needs a format, and an option that contains {table}"
            )
        self.spark = spark
        self.namespace = _validate_identifier(namespace, "namespace")
        self.connector = dict(connector)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.load(**self._options(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or overwrite the table with `df`."""
        df.write.save(mode="overwrite", **self._options(table))

    def _options(self, table: str) -> dict[str, str]:
        table = _validate_identifier(table, "table")
        return {
            key: value.replace("{namespace}", self.namespace).replace("{table}", table)
            for key, value in self.connector.items()
        }


def open_warehouse(
    spark: SparkSession, namespace: str, outside: ConnectorOptions | None = None
) -> Warehouse | ExternalWarehouse:
    return (
        ExternalWarehouse(spark, namespace, outside)
        if outside
        else Warehouse(spark, namespace)
    )


def _validate_identifier(name: str | None, kind: str) -> str:
    if not name or not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"a {kind} name of letters, digits and underscores is required"
        )
    return name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
