"""Concurrent execution of independent steps, to keep cores busy during query planning and straggler tasks."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits `step(*args)` to a thread pool and returns its future.

    Each step inherits the caller's job group and `scratch_scope`. On exit, the context waits for all steps
    and raises the first failure in submission order.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(step: Callable[..., object], *args: object) -> Future:
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(step), *args
                )
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
