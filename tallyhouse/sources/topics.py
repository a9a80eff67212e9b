"""Topics: ordered logs of keyed messages, backed by Kafka or a directory.

Both backends return ``schemas.TRACED_MESSAGE`` rows and accept ``operators.messages.encode`` output.
"""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import from_instant, utc_literal
from tallyhouse.schemas import MESSAGE, TRACED_MESSAGE
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.tables import ParquetTable, validate_load_name

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33
_ORIGIN_HEADER = "origin"
_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"

# Payloads are expensive to parse and mostly unique: small row groups improve parallelism,
# and dictionary encoding would build a dictionary only to discard it.
_PAYLOAD_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.enable.dictionary": "false",
}


class TopicSource(Protocol):
    """A readable topic."""

    name: str

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""

    def stream(
        self, allow_data_loss: bool = False, since: datetime | None = None
    ) -> DataFrame:
        """Stream from the earliest offset. By default, fail if messages expire before being read.

        Topics that can seek by timestamp may skip messages that arrived before ``since`` (UTC).
        """


class Topic(TopicSource, Protocol):
    """A readable and writable topic."""

    def publish(self, messages: DataFrame, load: str) -> bool:
        """Publish messages as a named load. Return False if it was already published."""


class FolderTopic:
    """A Parquet-backed ``Topic`` for running without a broker. Publishing is exactly-once.

    Each write task maps to a topic partition, which avoids a shuffle. Offsets increase, with gaps
    between loads. Timestamps also increase, even if the system clock moves backwards. ``base``
    is the path to recorded messages that seed the topic, and ``options`` are passed to Spark's
    file source, for example ``maxBytesPerTrigger``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        base: str | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.name = name
        self.table = ParquetTable(
            spark,
            f"{folder}/{name}",
            TRACED_MESSAGE,
            base=base,
            write_options=_PAYLOAD_WRITE_OPTIONS,
        )
        self._options = dict(options or {})
        self._recorded = spark.read.schema(MESSAGE).parquet(base) if base else None
        self._stamps = Folder(spark, f"{folder}/{name}/_stamps")

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""
        return self.table.read()

    def stream(
        self, allow_data_loss: bool = False, since: datetime | None = None
    ) -> DataFrame:
        """Stream from the earliest offset. By default, fail if unread files are deleted."""
        return self.table.stream(
            ignoreMissingFiles=str(allow_data_loss), **self._options
        )

    def publish(self, messages: DataFrame, load: str) -> bool:
        """Publish messages as a named load. Return False if it was already published."""
        if self.table.has_load(load):
            return False
        row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        records_df = messages.select(
            F.spark_partition_id().cast("long").alias("msg_partition"),
            (row_index + self._next_offset()).alias("msg_offset"),
            utc_literal(self._next_time()).alias("msg_time"),
            *messages.columns,
        )
        return self.table.append(records_df, load)

    def _next_time(self) -> datetime:
        """Return the later of now and the last timestamp plus 1 ms, saving it as a marker file."""
        timestamp = datetime.now(UTC).replace(tzinfo=None)
        if last_marker := self._stamps.last("*"):
            last_timestamp = datetime.strptime(
                last_marker.rpartition("/")[2], _TIMESTAMP_FORMAT
            )
            timestamp = max(timestamp, last_timestamp + timedelta(milliseconds=1))
        self._stamps.write_text(timestamp.strftime(_TIMESTAMP_FORMAT), "")
        return timestamp

    def _next_offset(self) -> int:
        start_offset = 0
        if self._recorded is not None:
            start_offset = self._recorded.agg(F.max("msg_offset") + 1).first()[0] or 0
        return start_offset + (self.table.load_count() << _ROW_BITS)


class KafkaTopic:
    """A Kafka-backed ``Topic``. Requires Spark's Kafka connector on the classpath.

    A commit marker in the ``receipts`` directory prevents republishing a completed load. A load
    that fails midway is resent in full, so delivery is at-least-once.
    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger`` or ``kafka.sasl.*``.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        receipts: str,
        options: Mapping[str, str] | None = None,
    ):
        self.name = name
        self._spark = spark
        self._receipts = Folder(spark, f"{receipts}/{name}")
        self._options = {
            "format": "kafka",
            "kafka.bootstrap.servers": servers,
            **(options or {}),
        }
        self._read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self._options,
        }

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""
        return _from_kafka_records(self._spark.read.load(**self._read_options))

    def stream(
        self, allow_data_loss: bool = False, since: datetime | None = None
    ) -> DataFrame:
        """Stream from the earliest offset, or from ``since``. By default, fail on data loss."""
        options = {"failOnDataLoss": not allow_data_loss, **self._read_options}
        if since:
            options["startingTimestamp"] = int(
                since.replace(tzinfo=UTC).timestamp() * 1000
            )
            options["startingOffsetsByTimestampStrategy"] = "latest"
        return _from_kafka_records(self._spark.readStream.load(**options))

    def publish(self, messages: DataFrame, load: str) -> bool:
        """Publish messages as a named load. Return False if it was already published."""
        if self._receipts.exists(validate_load_name(load)):
            return False
        _to_kafka_records(messages).write.mode("append").save(
            topic=self.name, **self._options
        )
        self._receipts.write_text(load, "")
        return True


def _to_kafka_records(messages: DataFrame) -> DataFrame:
    origin = F.col("msg_origin").cast("binary")
    header = F.struct(F.lit(_ORIGIN_HEADER).alias("key"), origin.alias("value"))
    return messages.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.when(origin.isNotNull(), F.array(header)).alias("headers"),
    )


def _from_kafka_records(records_df: DataFrame) -> DataFrame:
    origin_headers = F.filter("headers", lambda header: header["key"] == _ORIGIN_HEADER)
    return records_df.select(
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        from_instant(F.col("timestamp")).alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.get(origin_headers, 0)["value"].cast("string").alias("msg_origin"),
    )
