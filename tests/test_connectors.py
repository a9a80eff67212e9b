"""Tests for topics and the document index, using fakes for the Kafka broker and search cluster."""

import json
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.operators.messages import decode, encode_voters
from tallyhouse.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, TRACED_MESSAGE, VOTER
from tallyhouse.sources.index import FolderIndex, SearchIndex
from tallyhouse.sources.recording import Recording
from tallyhouse.sources.topics import KafkaTopic
from tallyhouse.streaming.indexing import start_indexing
from tallyhouse.streaming.runner import await_all
from tests.compare import collect_sorted_rows
from tests.faults import fail_first_attempt
from tests.rows import (
    append_messages_at_offsets,
    make_df,
    make_message,
    write_recording,
)

SENT_AT = datetime(2024, 3, 10, 2, 30)


def voter_messages(spark, *voter_ids):
    return encode_voters(
        make_df(spark, VOTER, [{"voter_id": key} for key in voter_ids]), ["voter_id"]
    )


class FakeKafkaBroker:
    """Captures Kafka connector writes and options, and returns records in the connector's schema."""

    def __init__(self):
        self.sent, self.options = [], {}

    def records(self):
        return self.sent[0].select(
            F.col("key").cast("binary"),
            "value",
            F.lit(3).alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            F.lit(SENT_AT.replace(tzinfo=UTC)).alias("timestamp"),
            "headers",
        )


@pytest.fixture
def broker(monkeypatch) -> FakeKafkaBroker:
    fake_broker = FakeKafkaBroker()

    def fake_save(writer, **options):
        fake_broker.options = options
        fake_broker.sent.append(writer._df)

    def fake_load(_reader, **options):
        fake_broker.options = options
        return fake_broker.records()

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    return fake_broker


def test_messages_round_trip_through_kafka_schema(spark, out, broker):
    topic = KafkaTopic(
        spark, "broker.example.test:9092", "voters", out.path("receipts")
    )
    assert topic.publish(voter_messages(spark, "ü"), "first")
    assert not topic.publish(voter_messages(spark, "ü"), "first")
    assert len(broker.sent) == 1
    assert broker.options == {
        "format": "kafka",
        "topic": "voters",
        "kafka.bootstrap.servers": "broker.example.test:9092",
    }
    assert topic.read().schema.simpleString() == TRACED_MESSAGE.simpleString()
    columns = ("msg_partition", "msg_time", "msg_key", "voter_id", "msg_origin")
    decoded_rows = collect_sorted_rows(decode(topic.read(), VOTER), *columns)
    assert decoded_rows == [(3, SENT_AT, "ü", "ü", '{"voter_id":"ü"}')]


def test_kafka_stream_starts_at_earliest_offset(spark, out, broker):
    options = {"maxOffsetsPerTrigger": "9"}
    topic = KafkaTopic(
        spark, "broker.example.test:9092", "voters", out.path("receipts"), options
    )
    topic.publish(voter_messages(spark, "v"), "first")
    for allow_data_loss in (False, True):
        topic.stream(allow_data_loss)
        expected_options = {
            "subscribe": "voters",
            "startingOffsets": "earliest",
            **options,
        }
        assert broker.options.items() >= expected_options.items()
        assert broker.options["failOnDataLoss"] is not allow_data_loss


def test_folder_topic_assigns_unique_offsets_despite_task_retries(spark, out, tmp_path):
    recording_path = write_recording(
        tmp_path / "data", voter_messages=[make_message(500, {}, "old")]
    )
    topic = out.topic(
        "voters", base=Recording(spark, recording_path).path("voter_messages")
    )
    topic.publish(
        fail_first_attempt(voter_messages(spark, *"abcd").repartition(2)), "first"
    )
    topic.publish(voter_messages(spark, "last"), "second")
    assert not topic.publish(voter_messages(spark, "last"), "second")

    messages = topic.read().orderBy(*ARRIVAL_ORDER).collect()
    assert (
        len(messages) == topic.read().select(*POSITION_COLUMNS).distinct().count() == 6
    )
    assert (messages[0].msg_key, messages[-1].msg_key) == ("old", "last")
    offsets = [message.msg_offset for message in messages if message.msg_partition == 0]
    assert offsets == sorted(offsets)


def test_same_offset_in_different_topics_gets_distinct_document_ids(
    spark, out, progress
):
    index = FolderIndex(spark, out.path("index"))
    for name in ("one", "other"):
        topic = out.topic(name)
        rejects_table = out.table(f"rejects/{name}")
        append_messages_at_offsets(
            spark, topic, make_message(0, {"votes": 1}), make_message(1, b"cut off {")
        )
        await_all(start_indexing(topic, index, rejects_table, progress.child(name)))
        assert collect_sorted_rows(rejects_table.read(), "msg_value", "reason") == [
            (b"cut off {", "unreadable")
        ]
    assert collect_sorted_rows(index.read(), "doc_id") == [("one-0-0",), ("other-0-0",)]


def test_search_index_sends_bulk_requests_with_document_ids(spark, tmp_path):
    def fake_post(url, headers, payload):
        (tmp_path / uuid.uuid4().hex).write_text(
            json.dumps([url, headers, payload.decode()])
        )
        return {"errors": False}

    documents = {f'id"{n}': {"votes": n, "party": "Ö\n"} for n in range(5)}
    rows = [(doc_id, json.dumps(body, indent=1)) for doc_id, body in documents.items()]
    index = SearchIndex("http://search.example.test/", bulk_size=2, post=fake_post)
    index.put(make_df(spark, "doc_id STRING, body STRING", rows).coalesce(1), "first")

    requests = [json.loads(file.read_text()) for file in tmp_path.iterdir()]
    assert [url for url, _, _ in requests] == [
        "http://search.example.test/votes/_bulk"
    ] * 3
    lines = [
        json.loads(line) for _, _, payload in requests for line in payload.splitlines()
    ]
    assert {
        action["index"]["_id"]: body for action, body in zip(lines[::2], lines[1::2])
    } == documents


def test_rejected_document_fails_the_load(spark):
    def fake_post(_url, _headers, _payload):
        return {
            "errors": True,
            "items": [{"index": {"_id": "a", "error": "mapping clash"}}],
        }

    index = SearchIndex("http://search.example.test", post=fake_post)
    with pytest.raises(Exception, match="mapping clash"):
        index.put(make_df(spark, "doc_id STRING, body STRING", [("a", "{}")]), "first")
