"""Helpers for collecting shuffle write metrics from Spark jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    n_rows: int = 0
    n_bytes: int = 0


@contextmanager
def counting_shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle write totals for the jobs run inside the block. The totals are populated on exit."""
    metrics = ShuffleMetrics()
    tag = uuid4().hex
    scala_sc = spark.sparkContext._jsc.sc()
    scala_sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        scala_sc.removeJobTag(tag)
    scala_sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in scala_sc.statusTracker().getJobIdsForTag(tag)
    ]
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long-running session, Spark quickly evicts skipped stages from the status store.
        if tracker.getStageInfo(stage_id):
            stage_data = scala_sc.statusStore().lastStageAttempt(stage_id)
            metrics.n_rows += stage_data.shuffleWriteRecords()
            metrics.n_bytes += stage_data.shuffleWriteBytes()
