"""An anonymized vote stream for consumers that must not be able to link votes to voters."""

from collections.abc import Sequence

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import HOUR, floor_time
from tallyhouse.operators.messages import decode_votes, encode
from tallyhouse.schemas import CANDIDATE, GENDER_GROUP, INT, TEXT, TIME, record
from tallyhouse.sources.topics import Topic, TopicSource
from tallyhouse.streaming.runner import Progress, start_foreach_batch

ANONYMIZED_VOTE = record(CANDIDATE, voter_gender=TEXT, vote=INT, voting_hour=TIME)
TALLY_FIELDS = (*GENDER_GROUP, "vote", "voting_hour")


def start_anonymous_feed(
    votes_topic: TopicSource,
    public_topic: Topic,
    progress: Progress,
    fields: Sequence[str] = TALLY_FIELDS,
) -> StreamingQuery:
    """Republish each parseable vote with no message key and only the given ``fields``.

    Raises ``ValueError`` if any field is not in ``ANONYMIZED_VOTE``.
    """
    disallowed_fields = [name for name in fields if name not in ANONYMIZED_VOTE.names]
    if disallowed_fields:
        raise ValueError(
            f"these fields may not be published: {', '.join(disallowed_fields)}"
        )
    source_fields = [
        "voting_time" if name == "voting_hour" else name for name in fields
    ]
    events_df = decode_votes(votes_topic.stream(), *source_fields).filter("readable")
    if "voting_hour" in fields:
        events_df = events_df.withColumn(
            "voting_hour", floor_time(F.col("voting_time"), HOUR)
        )
    return start_foreach_batch(
        encode(events_df, fields), public_topic.publish, progress
    )
