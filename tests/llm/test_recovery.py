"""Tests that operators return the same rows when Spark recomputes partitions, as it does after executor loss."""

import threading
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from borrowdesk.llm import queries


@contextmanager
def losing_work(spark: SparkSession) -> Iterator[Counter]:
    """Kill running tasks and discard all shuffle output once per job. Yield counts of the affected jobs and tasks."""
    context = spark.sparkContext._jsc.sc()
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = context.env().mapOutputTracker()
    scheduler = context.taskScheduler()
    slots = spark.sparkContext.defaultParallelism
    failure_counts = Counter()
    stop_event = threading.Event()

    def inject_failures() -> None:
        seen_jobs = set()
        while not stop_event.wait(0.02):
            if new_jobs := set(status_tracker.getActiveJobsIds()) - seen_jobs:
                seen_jobs |= new_jobs
                map_output_tracker.removeOutputsOnExecutor("driver")
                next_id = scheduler.nextTaskId()
                killed = sum(
                    context.killTaskAttempt(task, False, "lost")
                    for task in range(next_id - slots, next_id)
                )
                failure_counts.update(jobs=len(new_jobs), tasks=killed)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield failure_counts
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.nearest_embeddings,
        queries.document_shards,
        queries.url_verdicts,
    ],
)
def test_results_are_unchanged_after_simulated_executor_loss(spark, sample_dir, query):
    expected = sorted(query(spark, sample_dir).collect())
    with losing_work(spark) as failure_counts:
        result = sorted(query(spark, sample_dir).collect())
    assert failure_counts["jobs"] and failure_counts["tasks"]
    assert result == expected
