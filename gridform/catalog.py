"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridform.plans import (
    calendar,
    cleaning,
    dataset,
    exploration,
    forecasts,
    form,
    live,
    loading,
    prediction,
    refresh,
)
from gridform.streaming import accuracy, feed, results

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    loading,
    cleaning,
    form,
    refresh,
    calendar,
    live,
    dataset,
    prediction,
    forecasts,
    exploration,
)
_STREAMING_MODULES = (feed, results, accuracy)

JOBS: dict[str, Job] = {
    name: function
    for module in _BATCH_MODULES + _STREAMING_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_summary(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]
