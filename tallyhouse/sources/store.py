"""The election's system of record: the candidate, voter roll and vote ledger tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyhouse.schemas import CANDIDATES, LEDGER, ROLL, TableSpec
from tallyhouse.sources.jdbc import NUM_CONNECTIONS, JdbcTable
from tallyhouse.sources.tables import ParquetTable, Table

TABLE_SPECS = (CANDIDATES, ROLL, LEDGER)


@dataclass(frozen=True)
class Store:
    """The three election tables, independent of the storage backend."""

    candidates: Table
    voters: Table
    votes: Table

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        location: str,
        properties: Mapping[str, str] | None = None,
        connections: int = NUM_CONNECTIONS,
    ) -> "Store":
        """Open a store at a folder or ``jdbc:`` URL. ``connections`` applies per JDBC table."""

        def open_table(spec: TableSpec) -> Table:
            if location.startswith("jdbc:"):
                return JdbcTable(spark, location, spec, properties, connections)
            path = f"{location}/{spec.name}"
            return ParquetTable(
                spark, path, spec.schema, defaults=spec.defaults, key=spec.key
            )

        return cls(*map(open_table, TABLE_SPECS))

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``."""
        return getattr(self, spec.name)

    def create(self) -> None:
        """Create any tables that do not exist."""
        for spec in TABLE_SPECS:
            self.table(spec).create()

    def compact(self) -> None:
        """Compact small files in the Parquet tables. Stop their writers first."""
        for table in map(self.table, TABLE_SPECS):
            if isinstance(table, ParquetTable):
                table.compact()
