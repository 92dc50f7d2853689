"""Helpers for overriding session limits and measuring the task parallelism of Spark actions."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from basketweave.plans.limits import IntSetting


def new_session_with_limit(
    spark: SparkSession, limit: IntSetting, value: int
) -> SparkSession:
    """Create a new session with one limit overridden."""
    session = spark.newSession()
    session.conf.set(limit.key, str(value))
    return session


def measure_max_stage_tasks(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, int]:
    """Run an action and return its result and the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return result, max(stage.numTasks for stage in stages if stage)
