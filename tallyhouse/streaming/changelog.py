"""Changelog tables for streaming results, where each micro-batch appends its changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.keyed import get_last_per_key
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.streaming.runner import Progress, StateSize, start_aggregate

REVISION = "revision"


def append_revision(changelog: ParquetTable, changes_df: DataFrame, load: str) -> bool:
    """Append changed rows as the next revision. Return False if the load was already committed."""
    revision = F.lit(changelog.load_count()).cast("long")
    return changelog.append(changes_df.withColumn(REVISION, revision), load)


def start_changelog(
    aggregate_df: DataFrame,
    changelog: ParquetTable,
    progress: Progress,
    state_size: StateSize,
) -> StreamingQuery:
    """Start a query that appends the changed rows of a streaming aggregate to ``changelog``."""

    def write_batch(changes_df: DataFrame, load: str) -> bool:
        return append_revision(changelog, changes_df, load)

    return start_aggregate(aggregate_df, write_batch, progress, state_size)


def get_latest_revisions(changelog: ParquetTable, keys: Sequence[str]) -> DataFrame:
    """Return the current snapshot: the latest revision for each key."""
    return get_last_per_key(changelog.read(), keys, [REVISION]).drop(REVISION)
