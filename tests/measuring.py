"""Collect Spark task metrics for tests of how a job scales with its input."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple


class ShuffleMetrics(NamedTuple):
    shuffled_rows: int
    most_rows_of_a_task: int


def measure_shuffle(spark, action: Callable[[], object]) -> ShuffleMetrics:
    """Run the action and return the total shuffle records written and the maximum read by any one task."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    task_lists = [status_store.taskList(stage, 0, 10_000) for stage in stages]
    task_metrics = [
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    ]
    task_metrics = [metrics.get() for metrics in task_metrics if metrics.isDefined()]
    return ShuffleMetrics(
        sum(metrics.shuffleWriteMetrics().recordsWritten() for metrics in task_metrics),
        max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics),
    )
