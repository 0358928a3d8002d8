"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom.plans import (
    audit,
    candidates,
    drift,
    evaluation,
    explanations,
    history,
    intake,
    preparation,
    production,
    release,
    retraining,
    run_history,
    service,
    serving,
    training,
    whatif,
)
from riskloom.streaming import access_log, assessments, labels, live_service, requests


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(
    intake,
    audit,
    preparation,
    training,
    candidates,
    evaluation,
    retraining,
    release,
    run_history,
    serving,
    explanations,
    whatif,
    history,
    production,
    drift,
    service,
    requests,
    assessments,
    labels,
    live_service,
    access_log,
)
