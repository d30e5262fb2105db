"""Where each layer lives and how it is read back.

A lake root holds one bronze change table per source table
(``<root>/<change_table>.parquet``), the warehouse wide table
(``<root>/wide_orders.parquet``), raw topic records and the schema registry
table. Silver snapshots are written to ``<silver_root>/<table>_current``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..specs import TableSpec, spec


@dataclass(frozen=True)
class Lake:
    root: str

    def changes_path(self, table: str | TableSpec) -> str:
        s = table if isinstance(table, TableSpec) else _spec_or_none(table)
        name = s.change_table if s is not None else f"{table}_changes"
        return f"{self.root}/{name}.parquet"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    @property
    def wide_orders(self) -> str:
        return self.path("wide_orders")

    @property
    def topic_records(self) -> str:
        return self.path("topic_records")

    @property
    def schema_versions(self) -> str:
        return self.path("schema_versions")


def _spec_or_none(name: str) -> TableSpec | None:
    try:
        return spec(name)
    except KeyError:
        return None


def read_changes(spark: SparkSession, root: str, table: str | TableSpec) -> DataFrame:
    """A table's whole bronze change history, repeats included."""
    return spark.read.parquet(Lake(root).changes_path(table))


def read_history(spark: SparkSession, *paths: str) -> DataFrame:
    """One history from files of several schema versions; a column that a file lacks reads as null."""
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(Lake(root).path(name))
