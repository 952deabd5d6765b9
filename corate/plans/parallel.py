"""Run independent Spark jobs concurrently so that stragglers do not leave the cluster idle."""

from __future__ import annotations

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from corate.plans.scratch import materialize

MAX_CONCURRENT_STEPS = 6


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps in the caller's job group and scratch scope; return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
        return [future.result() for future in futures]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_in_parallel(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
