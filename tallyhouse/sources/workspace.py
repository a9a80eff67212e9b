"""A single root directory for all of a job's output."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from tallyhouse.schemas import TableSpec, record
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.recording import Recording
from tallyhouse.sources.store import TABLE_SPECS, Store
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.topics import FolderTopic


class Workspace:
    """Factory for tables and topics under ``root``, by default a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self._spark = spark
        self._root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{self._root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> ParquetTable:
        """Return a table for a job's output or state."""
        return ParquetTable(
            self._spark, self.path(name), schema, partition_by=partition_by
        )

    def store_table(
        self, spec: TableSpec, base: str | None = None, **lineage_columns: DataType
    ) -> ParquetTable:
        """Return the store table for ``spec``, extended with the given lineage columns."""
        schema = record(spec.schema, **lineage_columns)
        path = self.path(f"store/{spec.name}")
        return ParquetTable(
            self._spark, path, schema, defaults=spec.defaults, base=base, key=spec.key
        )

    def store(self, recording: Recording, *seeded_tables: str) -> Store:
        """Return a store with ``seeded_tables`` initialized from ``recording``. Others start empty."""
        base_paths = {name: recording.path(name) for name in seeded_tables}
        return Store(
            *(self.store_table(spec, base_paths.get(spec.name)) for spec in TABLE_SPECS)
        )

    def journal(self, name: str) -> Journal:
        """Return a journal of validation results."""
        return Journal(self._spark, self.path(f"journals/{name}"))

    def topic(
        self,
        name: str,
        base: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> FolderTopic:
        """Return a topic stored in the workspace."""
        return FolderTopic(self._spark, self.path("topics"), name, base, options)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df`` and return the stored rows."""
        table = self.table(name)
        table.replace(df)
        return table.read()
