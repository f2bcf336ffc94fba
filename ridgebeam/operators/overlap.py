"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable], max_workers: int | None = None
) -> list:
    """Run the jobs, up to ``max_workers`` at a time, and return their results in order.

    Jobs inherit the caller's job group and tags. Pending jobs are cancelled once a failure is observed.
    """
    pool = ThreadPoolExecutor(max_workers or max(len(jobs), 1))
    try:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
