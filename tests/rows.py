"""Builders for small test inputs. All people, addresses and payloads in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schemas import MESSAGE
from tallyhouse.sources.recording import TABLE_SCHEMAS
from tallyhouse.sources.topics import FolderTopic

POLLS_OPEN_TIME = datetime(2024, 3, 8)

Record = Mapping | Sequence


def time_after_open(**offset: float) -> datetime:
    """Return the poll opening time plus an offset, e.g. ``time_after_open(hours=2)``."""
    return POLLS_OPEN_TIME + timedelta(**offset)


def _to_arrow_table(schema: StructType, rows: Iterable[Record]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Record]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing fields default to null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_recording(folder: Path, **tables: Iterable[Record]) -> str:
    """Write an election recording as Parquet files. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def add_to_recording(folder: Path, **tables: Iterable[Record]) -> str:
    """Append a part file to each given table of a recording that stores tables as directories."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(_to_arrow_table(TABLE_SCHEMAS[name], rows), part_path)
    return str(folder)


def make_message(
    offset: int,
    value: Mapping | bytes | None,
    key: str | None = None,
    partition: int = 0,
    time: datetime | None = None,
) -> dict:
    """Build a message row. Arrival time defaults to ``offset`` seconds after the polls open."""
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": time or time_after_open(seconds=offset),
        "msg_key": key,
        "msg_value": (
            json.dumps(value).encode() if isinstance(value, Mapping) else value
        ),
    }


def make_vote(
    voter: str | None,
    candidate: str | None,
    time: datetime = POLLS_OPEN_TIME,
    **overrides,
) -> dict:
    """Build a vote payload with a default weight of 1."""
    event = {
        "voter_id": voter,
        "candidate_id": candidate,
        "voting_time": str(time),
        "vote": 1,
    }
    return event | overrides


def make_person(uuid: str | None, first_name: str | None = "Ada", **overrides) -> dict:
    """Build a person record as returned by the profile service."""
    return {
        "login": {"uuid": uuid},
        "name": {"first": first_name, "last": "Quill"},
        "dob": {"age": 40},
        "gender": "female",
        "location": {
            "street": {"number": 7, "name": "Elm Row"},
            "city": "Arn",
            "state": "North",
            "country": "Vell",
        },
    } | overrides


def make_response(
    seq: int, *people: Mapping | None, status: int | None = 200, **overrides
) -> dict:
    """Build a profile service response."""
    return {"seq": seq, "status_code": status, "results": list(people)} | overrides


def append_messages_at_offsets(
    spark: SparkSession, topic: FolderTopic, *messages: Mapping
) -> None:
    """Append messages to a topic, preserving their partitions and offsets."""
    topic.table.append(
        make_df(spark, MESSAGE, messages), f"delivery-{topic.table.load_count()}"
    )
