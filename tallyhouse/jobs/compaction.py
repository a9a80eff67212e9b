"""Reduce a topic to the latest message per key, like Kafka log compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import get_last_per_key
from tallyhouse.operators.tallies import sum_or_zero
from tallyhouse.schemas import MESSAGE
from tallyhouse.sources.message_log import append_unseen
from tallyhouse.sources.tables import ParquetTable, new_load_name

_COMPACTION_KEY = ["msg_partition", "msg_key"]


def compact_topic(
    messages: DataFrame, compacted: ParquetTable, rejects: ParquetTable
) -> None:
    """Overwrite ``compacted`` with the unmodified highest-offset message per partition and key.

    Values are not decoded, so null values are retained as tombstones. Each row includes its size
    (``kept_bytes``) and the count (``removed``) and size (``bytes_saved``) of the messages it
    supersedes. Messages with a null key go to ``rejects``. Replayed messages are counted once.
    """
    keyless = messages.filter(F.isnull("msg_key")).withColumn("reason", F.lit("no_key"))
    append_unseen(rejects, keyless.select(*MESSAGE.names, "reason"), new_load_name())

    keyed = messages.dropna(subset="msg_key").select(*MESSAGE.names)
    size = F.octet_length("msg_key").cast("long") + F.zeroifnull(
        F.octet_length("msg_value")
    )
    latest_size = F.max_by("size", "msg_offset")
    stats = (
        keyed.select(*_COMPACTION_KEY, "msg_offset", size.alias("size"))
        .distinct()
        .groupBy(*_COMPACTION_KEY)
        .agg(
            latest_size.alias("kept_bytes"),
            (F.count("*") - 1).alias("removed"),
            (F.sum("size") - latest_size).alias("bytes_saved"),
        )
    )
    latest = get_last_per_key(keyed, _COMPACTION_KEY, ["msg_offset"]).join(
        stats, _COMPACTION_KEY
    )
    compacted.replace(
        latest.select(*MESSAGE.names, "kept_bytes", "removed", "bytes_saved")
    )


def compaction_totals(compacted: DataFrame) -> DataFrame:
    """Return a single row with the message and byte counts retained and removed by compaction."""
    sums = (
        sum_or_zero(name).alias(name)
        for name in ("kept_bytes", "removed", "bytes_saved")
    )
    return compacted.agg(F.count("*").alias("kept"), *sums)
