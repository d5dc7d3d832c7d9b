"""Tests for concurrent job execution."""

from threading import Barrier

import pytest

from tickerloom.parallel import run_concurrently


def test_steps_run_concurrently_and_preserve_result_order_and_job_group(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_step(name: str) -> tuple:
        barrier.wait()
        return name, sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, [lambda: run_step("a"), lambda: run_step("b")]
        ) == [("a", "nightly"), ("b", "nightly")]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_step_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
