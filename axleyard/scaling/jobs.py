"""Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from threading import Event
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run jobs concurrently and return results in input order; skip pending jobs after an error."""
    stop_event = Event()

    def run_job(job: Callable[[], Result]) -> Result | None:
        try:
            return None if stop_event.is_set() else job()
        except BaseException:
            stop_event.set()
            raise

    with ThreadPoolExecutor(max_workers) as pool:
        try:
            futures = [
                pool.submit(inheritable_thread_target(spark)(run_job), job)
                for job in jobs
            ]
            return [future.result() for future in futures]
        finally:
            stop_event.set()
