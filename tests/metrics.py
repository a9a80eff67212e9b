"""Collect task read metrics for a block of code from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ReadMetrics:
    """Total rows read from storage and the maximum shuffle records read by a single task."""

    stored_rows: int = 0
    largest_task: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ReadMetrics]:
    """Yield a ``ReadMetrics`` that is populated on exit from every stage run in the block."""
    spark_context = spark.sparkContext._jsc.sc()
    read_metrics = ReadMetrics()
    first_job_id = spark_context.dagScheduler().numTotalJobs()
    yield read_metrics
    spark_context.listenerBus().waitUntilEmpty()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    job_ids = range(first_job_id, spark_context.dagScheduler().numTotalJobs())
    jobs = filter(None, map(spark.sparkContext.statusTracker().getJobInfo, job_ids))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        for task in as_java(spark_context.statusStore().taskList(stage_id, 0, 10_000)):
            task_metrics = task.taskMetrics().get()
            read_metrics.stored_rows += task_metrics.inputMetrics().recordsRead()
            read_metrics.largest_task = max(
                read_metrics.largest_task,
                task_metrics.shuffleReadMetrics().recordsRead(),
            )
