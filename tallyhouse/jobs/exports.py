"""Exports partitioned by location: public results per city and reminder lists of non-voters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import partition_label
from tallyhouse.operators.electorate import (
    CITY_COLUMNS,
    STATE_COLUMNS,
    count_ballots,
    fill_missing_candidates,
    filter_has_location,
    with_demographics,
)
from tallyhouse.sources.tables import ParquetTable

MIN_PUBLIC_COUNT = 5


class LocationExport:
    """A table partitioned by location, so each location can be read or shared independently."""

    def __init__(self, spark: SparkSession, path: str, levels: Sequence[str]):
        self._folders = {level: f"{level}_folder" for level in levels}
        self._table = ParquetTable(
            spark, path, partition_by=list(self._folders.values())
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the export, rebalancing to write small partitions as one file and split large ones."""
        labels = {
            column: partition_label(F.col(level))
            for level, column in self._folders.items()
        }
        self._table.replace(df.withColumns(labels).hint("rebalance", *labels))

    def read(self, **location: str | None) -> DataFrame:
        """Read all rows, or prune partitions to one location, e.g. ``read(country=name)``."""
        df = self._table.read()
        for level, name in location.items():
            value = F.lit(name).cast("string")
            partition_filter = F.col(self._folders[level]).eqNullSafe(
                partition_label(value)
            )
            df = df.filter(partition_filter & F.col(level).eqNullSafe(value))
        return df.drop(*self._folders.values())


def public_city_results(
    votes: DataFrame,
    voters: DataFrame,
    candidates: DataFrame,
    min_count: int = MIN_PUBLIC_COUNT,
) -> DataFrame:
    """Count ballots per city and candidate, suppressing small counts that could reveal a vote.

    Zero counts are included and suppressed too, since a missing row would disclose them. Totals
    are omitted because they could be used to derive a suppressed count.
    """
    counts_df = count_ballots(
        votes, filter_has_location(voters), candidates, CITY_COLUMNS
    )
    is_suppressed = F.col("ballots") < min_count
    return fill_missing_candidates(
        counts_df, CITY_COLUMNS, "ballots", candidates
    ).select(
        *CITY_COLUMNS,
        "candidate_id",
        F.when(~is_suppressed, F.col("ballots")).alias("ballots"),
        is_suppressed.alias("suppressed"),
    )


def find_non_voters(
    voters: DataFrame, votes: DataFrame, ballots: DataFrame
) -> DataFrame:
    """Return contact details for voters with no vote in the ledger and no pending ballot."""
    voted_ids_df = (
        votes.select("voter_id").union(ballots.select("voter_id")).dropna().distinct()
    )
    non_voters_df = voters.join(voted_ids_df, "voter_id", "left_anti")
    return with_demographics(non_voters_df).select(
        "voter_id", "voter_name", "email", "phone", *STATE_COLUMNS
    )
