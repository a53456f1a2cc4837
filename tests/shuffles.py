"""Measure an action's shuffle writes using the session's in-memory stage metrics."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def count_shuffle_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of shuffle records written by its jobs."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
