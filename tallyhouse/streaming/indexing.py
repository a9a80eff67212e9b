"""Tally topic consumers that maintain the document index and the current standings table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.checks import first_failure_reason
from tallyhouse.functions.payloads import top_level_keys
from tallyhouse.operators.keyed import get_last_per_key
from tallyhouse.operators.messages import decode
from tallyhouse.schemas import (
    ARRIVAL_ORDER,
    GENDER_GROUP,
    MESSAGE,
    POSITION_COLUMNS,
    TALLY,
    record,
    select_fields,
)
from tallyhouse.session import cached, run_concurrently
from tallyhouse.sources.index import DocumentIndex
from tallyhouse.sources.message_log import append_unseen
from tallyhouse.sources.tables import ParquetTable, Table
from tallyhouse.sources.topics import TopicSource
from tallyhouse.streaming.runner import Progress, start_foreach_batch

STANDING = record(TALLY, select_fields(MESSAGE, *ARRIVAL_ORDER))


def start_indexing(
    tally_topic: TopicSource,
    index: DocumentIndex,
    rejects: ParquetTable,
    progress: Progress,
) -> StreamingQuery:
    """Index every parseable message in a tally topic, preserving the history of the totals.

    Document IDs are built from the topic, partition and offset, so replays are idempotent.
    """

    def index_batch(batch_df: DataFrame, load: str) -> None:
        field_names = F.array_sort(F.array_distinct(top_level_keys(F.col("msg_value"))))
        documents_df = batch_df.filter("readable").select(
            F.concat_ws("-", F.lit(tally_topic.name), *POSITION_COLUMNS).alias(
                "doc_id"
            ),
            *ARRIVAL_ORDER,
            *TALLY.names,
            F.array_join(field_names, ",").alias("field_names"),
            F.col("msg_value").cast("string").alias("body"),
        )
        rejected_df = batch_df.filter(~F.col("readable")).select(
            *MESSAGE.names, F.lit("unreadable").alias("reason")
        )
        with cached(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                partial(index.put, documents_df, load),
                partial(append_unseen, rejects, rejected_df, load),
            )

    return start_foreach_batch(
        decode(tally_topic.stream(), TALLY), index_batch, progress
    )


def start_standings(
    tally_topic: TopicSource,
    standings: Table,
    rejects: ParquetTable,
    progress: Progress,
) -> StreamingQuery:
    """Upsert the latest ``STANDING`` for each group in a tally topic.

    A row is replaced only by a message that arrived later, so replayed or out-of-order messages
    never restore a stale total.
    """
    reason = first_failure_reason(
        unreadable=~F.col("readable"), no_total=F.col("votes").isNull()
    )
    validated_df = decode(tally_topic.stream(), TALLY).withColumn("reason", reason)

    def upsert_batch(batch_df: DataFrame, load: str) -> None:
        is_valid = F.col("reason").isNull()
        totals_df = (
            batch_df.filter(is_valid)
            .select(*STANDING.names)
            .unionByName(standings.read())
        )
        rejected_df = batch_df.filter(~is_valid).select(*MESSAGE.names, "reason")
        with cached(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                partial(
                    standings.replace,
                    get_last_per_key(totals_df, GENDER_GROUP, ARRIVAL_ORDER),
                    load,
                ),
                partial(append_unseen, rejects, rejected_df, load),
            )

    standings.create()
    return start_foreach_batch(validated_df, upsert_batch, progress)
