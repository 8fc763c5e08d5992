"""Test helper for tracking executed Spark stages."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[set[int]]:
    """Yield a set that is populated on exit with the IDs of stages that ran tasks in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_ids = set()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(job_group):
        job_stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        stage_ids.update(
            stage.stageId for stage in job_stages if stage and stage.numCompletedTasks
        )
