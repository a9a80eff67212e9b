"""Explicit schemas for all record types. The library never uses schema inference."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()  # Always UTC.

MAX_TEXT_LENGTH = 255


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [column for schema in base_schemas for column in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


CANDIDATE = record(
    candidate_id=TEXT,
    candidate_name=TEXT,
    candidate_age=INT,
    candidate_gender=TEXT,
    party=TEXT,
    image_url=TEXT,
)
VOTER = record(
    voter_id=TEXT,
    voter_name=TEXT,
    voter_age=INT,
    voter_gender=TEXT,
    email=TEXT,
    phone=TEXT,
    address=TEXT,
)
VOTER_DETAILS = tuple(name for name in VOTER.names if name != "voter_id")
VOTE = record(candidate_id=TEXT, voter_id=TEXT, voting_time=TIME, vote=INT)
BALLOT = record(record(seq=LONG), VOTE)
VOTE_EVENT = record(VOTER, CANDIDATE, voting_time=TIME, vote=INT)
TALLY = record(
    candidate_id=TEXT, candidate_name=TEXT, party=TEXT, voter_gender=TEXT, votes=LONG
)

PERSON = record(
    login=record(uuid=TEXT),
    name=record(first=TEXT, last=TEXT),
    dob=record(age=INT),
    gender=TEXT,
    email=TEXT,
    phone=TEXT,
    picture=record(large=TEXT),
    location=record(
        street=record(number=INT, name=TEXT), city=TEXT, state=TEXT, country=TEXT
    ),
)
RESPONSE = record(seq=LONG, status_code=INT, results=ArrayType(PERSON))
CANDIDATE_RESPONSE = record(RESPONSE, attempt=INT, slot=INT)
LANDED_LINE = record(line_id=LONG, file_name=TEXT, line_text=TEXT)

MESSAGE = record(
    msg_partition=LONG,
    msg_offset=LONG,
    msg_time=TIME,
    msg_key=TEXT,
    msg_value=BinaryType(),
)
# Messages published by the library also carry a JSON header identifying their source row.
TRACED_MESSAGE = record(MESSAGE, msg_origin=TEXT)

# Partition and offset uniquely identify a message; a topic's messages are ordered by arrival.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_time", *POSITION_COLUMNS)

# Name and party are part of the grouping key, so a renamed candidate splits into two groups.
CANDIDATE_GROUP = ("candidate_id", "candidate_name", "party")
GENDER_GROUP = (*CANDIDATE_GROUP, "voter_gender")

# Topic and document index names.
VOTERS_TOPIC = "voters_topic"
VOTES_TOPIC = "voting_topic"
CANDIDATE_TALLY_TOPIC = "votes_per_candidate"
GENDER_TALLY_TOPIC = "votes_by_gender"
TALLY_INDEX = "votes"

PAYLOAD_SCHEMAS = {
    VOTERS_TOPIC: VOTER,
    VOTES_TOPIC: VOTE_EVENT,
    CANDIDATE_TALLY_TOPIC: TALLY,
    GENDER_TALLY_TOPIC: TALLY,
}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints: unique key, text length limits and column defaults."""

    name: str
    schema: StructType
    key: str
    key_required: bool = True
    unbounded_text: tuple[str, ...] = ()
    defaults: Mapping[str, int] = field(default_factory=dict)

    @property
    def bounded_text(self) -> list[str]:
        """Names of the text columns limited to ``MAX_TEXT_LENGTH`` characters."""
        return [
            column.name
            for column in self.schema
            if column.dataType == TEXT and column.name not in self.unbounded_text
        ]


CANDIDATES = TableSpec(
    "candidates", CANDIDATE, "candidate_id", unbounded_text=("image_url",)
)
ROLL = TableSpec("voters", VOTER, "voter_id")
LEDGER = TableSpec("votes", VOTE, "voter_id", key_required=False, defaults={"vote": 0})
