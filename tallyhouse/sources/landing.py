"""Read and write JSON Lines files in landing folders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import from_instant
from tallyhouse.operators.footprint import broadcast_if_small
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.tables import UNLIMITED_FILE_AGE_OPTIONS

# Sort key that orders lines by file arrival, then by position within the file.
LANDING_ORDER = ("landed_at", "file_name", "block_start", "block_row")

_PARTS = "file_parts"
_NAMES = "file_names.parquet"


def _decode_file_name() -> Column:
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(file_name, line_text)`` rows from plain files or ``write_landed_lines`` output."""
    reader = spark.read.option("lineSep", "\n")
    if Folder(spark, folder).exists(_NAMES):
        file_names = spark.read.schema("file STRING, file_name STRING").parquet(
            f"{folder}/{_NAMES}"
        )
        parts = reader.schema("value STRING, file STRING").text(f"{folder}/{_PARTS}")
        lines = parts.join(broadcast_if_small(file_names), "file")
    else:
        lines = reader.text(folder).withColumn("file_name", _decode_file_name())
    return lines.select("file_name", F.col("value").alias("line_text"))


def stream_landed_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream lines from files arriving in a folder. Pass each micro-batch to ``number_lines``."""
    reader = spark.readStream.options(
        lineSep="\n", **UNLIMITED_FILE_AGE_OPTIONS | options
    )
    return reader.text(folder).select(
        from_instant(F.col("_metadata.file_modification_time")).alias("landed_at"),
        _decode_file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(batch: DataFrame) -> DataFrame:
    """Add ``block_row`` for ``LANDING_ORDER``. Relies on one task reading each block in order."""
    return batch.withColumn("block_row", F.monotonically_increasing_id())


def write_landed_lines(lines: DataFrame, folder: str) -> None:
    """Write recorded lines to a new folder in parallel, partitioned by source file.

    The partition key is a hash of the file name, since not every name is valid in a path.
    """
    hashed_lines = lines.withColumn("file", F.sha2("file_name", 256))
    writer = hashed_lines.select("line_text", "file").write.partitionBy("file")
    writer.text(f"{folder}/{_PARTS}", lineSep="\n")
    hashed_lines.select("file", "file_name").distinct().write.parquet(
        f"{folder}/{_NAMES}"
    )
