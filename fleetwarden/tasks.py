"""Helpers for running work on the cluster."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors need not install the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps one job's straggler tasks from leaving the cluster idle. Actions inherit the caller's
    job group and scheduler pool. If one fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
