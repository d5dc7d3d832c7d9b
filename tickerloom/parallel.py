"""Submit independent Spark jobs concurrently to make use of idle cores."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](
    spark: SparkSession, jobs: Sequence[Callable[[], T]], max_workers: int | None = None
) -> list[T]:
    """Run jobs in a thread pool and return their results in input order.

    Jobs inherit the caller's job group, so they are cancelled with it. If a job fails, its exception is
    raised after the running jobs finish, and queued jobs are not started.
    """
    with ThreadPoolExecutor(max_workers or len(jobs)) as pool:
        return list(
            pool.map(
                lambda job: job(),
                [inheritable_thread_target(spark)(job) for job in jobs],
            )
        )
