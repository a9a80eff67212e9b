"""Audit log of a table's accepted and rejected rows, with rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.footprint import ORDINAL
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.tables import ParquetTable


class Journal:
    """Stores one validation result per input row, partitioned by ``accepted``.

    Each journal covers one target table and one input type. A load is *finished* once its
    accepted rows have been stored and published.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = ParquetTable(spark, path, partition_by=["accepted"])
        self._receipts = Folder(spark, f"{path}/_finished")

    def is_empty(self) -> bool:
        """Return True if no loads have been recorded."""
        return self._table.load_count() == 0

    def has_load(self, load: str) -> bool:
        """Return whether the named load has been recorded."""
        return self._table.has_load(load)

    def record(self, results: DataFrame, load: str) -> None:
        """Write a load's validation results. Rows with a null ``reason`` are marked accepted."""
        self._table.append(
            results.withColumn("accepted", F.col("reason").isNull()), load
        )

    def verdicts(self) -> DataFrame:
        """Return all validation results."""
        return self._table.read()

    def accepted(self, load: str | None = None) -> DataFrame:
        """Return the accepted rows of ``load``, or of all loads if it is omitted."""
        results = self._table.read_load(load) if load else self.verdicts()
        return results.filter("accepted").drop("accepted", ORDINAL, "reason", "winner")

    def rejected(self) -> DataFrame:
        """Return the rejected rows with their ``reason`` and, for duplicates, the ``winner``."""
        return self.verdicts().filter("NOT accepted").drop("accepted", ORDINAL)

    def finish(self, load: str) -> None:
        """Write the completion marker for a load."""
        self._receipts.write_text(load, "")

    def unfinished(self) -> list[str]:
        """Return the names of loads interrupted between ``record`` and ``finish``."""
        if self._receipts.count("*") == self._table.load_count():
            return []
        return sorted(set(self._table.loads()) - set(self._receipts.names("*")))
