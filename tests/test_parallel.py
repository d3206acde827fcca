"""Tests that independent jobs run concurrently and all finish before a failure is raised."""

import threading
import time

import pytest

from casetally.parallel import run_concurrently


def test_jobs_run_concurrently_and_results_preserve_order(spark):
    barrier = threading.Barrier(2, timeout=10)

    def wait_at_barrier(name):
        barrier.wait()
        return name

    assert run_concurrently(
        spark, lambda: wait_at_barrier("a"), lambda: wait_at_barrier("b")
    ) == ["a", "b"]
    assert run_concurrently(spark) == []


def test_failure_is_raised_only_after_other_jobs_finish(spark):
    finished = threading.Event()

    def run_slow_job():
        time.sleep(0.2)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_job)
    assert finished.is_set()


def test_jobs_inherit_caller_job_group_for_cancellation(spark):
    sc = spark.sparkContext
    job_group_key = "spark.jobGroup.id"
    sc.setLocalProperty(job_group_key, "month end")
    try:
        assert run_concurrently(spark, lambda: sc.getLocalProperty(job_group_key)) == [
            "month end"
        ]
    finally:
        sc.setLocalProperty(job_group_key, None)
