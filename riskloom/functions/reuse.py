"""Memoization for column expressions that are expensive to build."""

from collections.abc import Callable, Hashable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Result = TypeVar("Result")


def reused(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize an expression builder per SparkContext. Its arguments must be hashable.

    Each operator in an expression takes several JVM calls to build. Columns are immutable and hold
    no data, so they are safe to share across jobs and micro-batches.
    """

    @cache
    def cached_build(
        context: SparkContext, *args: Hashable, **kwargs: Hashable
    ) -> Result:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Hashable, **kwargs: Hashable) -> Result:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
