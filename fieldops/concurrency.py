"""Submit independent Spark jobs concurrently to improve cluster utilization."""

import contextvars
import functools
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS_SETTING = "spark.fieldops.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 12


def run_concurrently[R](spark: SparkSession, *jobs: Callable[[], R]) -> list[R]:
    """Run jobs in a thread pool and return their results in submission order.

    Jobs inherit the caller's job group, so cancelling the group cancels them too.
    """
    pool = ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENT_JOBS_SETTING, str(DEFAULT_CONCURRENT_JOBS)))
    )
    try:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    return run_concurrently(spark, *(functools.partial(job, item) for item in items))
