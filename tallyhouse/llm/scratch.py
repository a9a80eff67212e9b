"""Intermediate tables written to shared storage so that they survive executor loss."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import new_scratch_path, session_settings

_LOW_FOOTPRINT_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: each is copied several times between the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

SaveFn = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield ``save``, which writes a DataFrame to Parquet and reads it back to truncate lineage.

    Tables are stored in a temporary directory that is deleted on exit, so any result used
    outside the ``with`` block must be checkpointed.
    """
    scratch_dir = new_scratch_path(spark)
    table_ids = itertools.count()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def save(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        with session_settings(spark, _LOW_FOOTPRINT_CONF):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    fs.mkdirs(hadoop_path)
    try:
        yield save
    finally:
        fs.delete(hadoop_path, True)
