"""Copy the votes topic into tables: a typed archive and a quarantine for invalid messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.checks import any_of, first_failure_reason
from tallyhouse.functions.payloads import ill_typed, decode_utf8
from tallyhouse.operators.messages import decode_votes
from tallyhouse.schemas import INT, MESSAGE, VOTE_EVENT
from tallyhouse.sources.message_log import filter_new_messages
from tallyhouse.sources.tables import ParquetTable, new_load_name

_INTEGER_FIELDS = [field.name for field in VOTE_EVENT if field.dataType == INT]


def archive_events(messages: DataFrame, archive: ParquetTable) -> None:
    """Append each new message as a typed event. ``archive`` should be partitioned by ``vote_date``.

    No shuffle is needed: a task's messages are close in time, so it writes to only a few dates.
    """
    events = decode_votes(filter_new_messages(archive, messages)).drop("msg_value")
    events_with_date = events.withColumn("vote_date", F.col("voting_time").cast("date"))
    archive.append(events_with_date, new_load_name())


def quarantine_invalid_messages(messages: DataFrame, target: ParquetTable) -> None:
    """Append each new message with its raw bytes and, if it is invalid, a failure ``reason``.

    Partition ``target`` by ``quarantined`` to separate valid and invalid messages in one pass.
    """
    value = F.col("msg_value")
    unreadable = ~F.col("readable")
    size = F.coalesce(F.length(value), F.lit(0))
    reason = first_failure_reason(
        empty=size == 0,
        bad_encoding=unreadable & decode_utf8(value).isNull(),
        not_object=unreadable,
        no_voter=F.col("voter_id").isNull(),
        no_candidate=F.col("candidate_id").isNull(),
        bad_type=any_of(map(ill_typed, _INTEGER_FIELDS)),
        bad_time=F.col("voting_time").isNull(),
        key_mismatch=~F.col("msg_key").eqNullSafe(F.col("voter_id")),
    )
    new_messages = filter_new_messages(target, messages)
    events = decode_votes(
        new_messages, "voter_id", "candidate_id", "voting_time", *_INTEGER_FIELDS
    )
    validated = events.select(
        *MESSAGE.names, size.alias("value_bytes"), reason.alias("reason")
    )
    target.append(
        validated.withColumn("quarantined", F.col("reason").isNotNull()),
        new_load_name(),
    )
