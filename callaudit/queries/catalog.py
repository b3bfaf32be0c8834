"""Look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callaudit.queries import (
    evaluation,
    insights,
    intake,
    operations,
    privacy,
    reports,
    responses,
    rubric,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (
            intake,
            privacy,
            rubric,
            evaluation,
            responses,
            reports,
            operations,
            insights,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
