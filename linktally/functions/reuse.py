"""Memoization for large Column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.utils import get_active_spark_context

Arguments = ParamSpec("Arguments")


def built_once(build: Callable[Arguments, Column]) -> Callable[Arguments, Column]:
    """Memoize a function that builds a Column from hashable arguments. Only the expression is cached, not data.

    Every operator in an expression requires a JVM call, which for the parser adds noticeable latency
    before each job and batch. Columns reference JVM objects, so the cache is keyed by SparkContext.
    """

    @lru_cache
    def cached_build(
        context: SparkContext, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> Column:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Column:
        return cached_build(get_active_spark_context(), *args, **kwargs)

    return wrapper
