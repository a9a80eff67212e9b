"""Ingestion health reports: offset gaps, schema drift, late votes and failed requests.

Reports that accept messages from multiple topics identify the topic by the ``source`` column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from tallyhouse.functions.checks import request_failed
from tallyhouse.functions.payloads import json_type, type_code, decode_utf8
from tallyhouse.functions.times import HOUR, MINUTE, seconds_between
from tallyhouse.operators.messages import decode_votes, with_json_object
from tallyhouse.operators.running import (
    chunk_by_offset,
    chunk_by_sequence,
    with_preceding_totals,
    with_previous,
)
from tallyhouse.operators.tallies import sum_or_zero
from tallyhouse.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, TEXT
from tallyhouse.session import materialize, session_settings

DEFAULT_LATENESS_THRESHOLDS = (MINUTE, 5 * MINUTE, 15 * MINUTE, HOUR, 6 * HOUR)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each partition, with the adjacent message timestamps."""
    partition_cols = ["source", "msg_partition"]
    positions = messages.select("source", *ARRIVAL_ORDER).distinct()
    offset = F.col("msg_offset")
    previous_offset = F.col("previous.msg_offset")
    return (
        with_previous(
            positions, partition_cols, ["msg_offset"], chunk_by_offset(), ["msg_time"]
        )
        .filter(offset - previous_offset > 1)
        .select(
            *partition_cols,
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("missing"),
            F.col("previous.msg_time").alias("time_before"),
            F.col("msg_time").alias("time_after"),
        )
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute the message count, size in bytes, duplicate reads and skew of each partition.

    ``imbalance`` is the partition's message count divided by the mean for its topic. Each
    partition is read by a single consumer, so the maximum imbalance shows how much longer the
    topic takes to consume than it would with balanced partitions.
    """
    message_count = F.col("messages")
    return (
        messages.groupBy("source", *POSITION_COLUMNS)
        .agg(F.count("*").alias("readings"), F.max(F.length("msg_value")).alias("size"))
        .groupBy("source", "msg_partition")
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.col("readings") - 1).alias("read_again"),
            sum_or_zero("size").alias("value_bytes"),
            F.max("size").alias("largest_value_bytes"),
        )
        .withColumn(
            "imbalance",
            message_count / F.avg(message_count).over(Window.partitionBy("source")),
        )
    )


def find_late_votes(events: DataFrame, allowed_seconds: int = MINUTE) -> DataFrame:
    """Return events more than ``allowed_seconds`` behind their partition's max event time so far."""
    with_running_max = with_preceding_totals(
        events,
        ["msg_partition"],
        ["msg_offset"],
        chunk_by_offset(),
        newest_seen=(F.max, F.col("voting_time")),
    )
    lateness = seconds_between(F.col("voting_time"), F.col("newest_seen"))
    return with_running_max.withColumn("seconds_late", lateness).filter(
        F.col("seconds_late") > allowed_seconds
    )


def compute_lateness_losses(
    messages: DataFrame, thresholds: Sequence[int] = DEFAULT_LATENESS_THRESHOLDS
) -> DataFrame:
    """Count the messages and votes that each lateness threshold would drop, per candidate."""
    fields = ("candidate_id", "voting_time", "vote")
    events = materialize(
        decode_votes(messages, *fields)
        .dropna(subset="voting_time")
        .select(*POSITION_COLUMNS, *fields)
    )
    return (
        find_late_votes(events, min(thresholds))
        .withColumn("allowed_seconds", F.explode(F.lit(list(thresholds))))
        .filter(F.col("seconds_late") > F.col("allowed_seconds"))
        .groupBy("allowed_seconds", "candidate_id")
        .agg(
            F.count("*").alias("lost_messages"), sum_or_zero("vote").alias("lost_votes")
        )
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Profile each source's top-level JSON keys and their types without a predefined schema.

    Messages are pre-aggregated by *shape* (their list of keys and types), which has low cardinality.
    """
    object_schema = MapType(TEXT, VariantType())
    parsed = with_json_object(
        messages, "object", decode_utf8(F.col("msg_value")), object_schema
    )
    shape_counts = (
        parsed.filter(F.col("object").isNotNull())
        .select(
            "source",
            *ARRIVAL_ORDER,
            F.map_keys("object").alias("keys"),
            F.transform(F.map_values("object"), type_code).alias("types"),
        )
        .distinct()
        .groupBy("source", "keys", "types")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    with session_settings(
        messages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        shapes = materialize(shape_counts)
    source_totals = shapes.groupBy("source").agg(F.sum("messages").alias("objects"))
    # If an object has duplicate keys, use the last value.
    position_from_end = F.array_position(F.reverse("keys"), F.col("field")).cast("int")
    return (
        shapes.withColumn("field", F.explode(F.array_distinct("keys")))
        .groupBy(
            "source",
            "field",
            json_type(F.element_at("types", -position_from_end)).alias("json_type"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .join(source_totals, "source")
        .withColumn("share", F.col("messages") / F.col("objects"))
        .drop("objects")
    )


def registration_outages(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of consecutive failed profile requests, whose registrations must be refetched.

    Each run is keyed by the sequence number of the last successful request before it.
    """
    status = F.col("status_code")
    is_failure = request_failed(status)
    runs = with_preceding_totals(
        responses.select("seq", "status_code"),
        [],
        ["seq"],
        chunk_by_sequence(responses, "seq"),
        last_success=(F.max, F.when(~is_failure, F.col("seq"))),
    )
    status_counts = (
        runs.filter(is_failure)
        .groupBy("last_success", "status_code")
        .agg(
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
            F.count("*").alias("count"),
        )
    )
    frequency_order = F.when(status.isNotNull(), F.struct(-F.col("count"), status))
    return (
        status_counts.groupBy("last_success")
        .agg(
            F.min("first").alias("first_seq"),
            F.max("last").alias("last_seq"),
            F.sum("count").alias("failures"),
            F.sum(F.when(status.isNull(), F.col("count")).otherwise(0)).alias(
                "timeouts"
            ),
            F.min_by(status, frequency_order).alias("main_status"),
        )
        .filter(F.col("failures") >= min_failures)
        .drop("last_success")
    )
