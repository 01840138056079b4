"""Registry of all predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from blotter.plans import (
    dashboards,
    deliveries,
    evaluation,
    features,
    forms,
    history,
    live,
    monitoring,
    reports,
    serving,
    training,
)

MODULES = (
    history,
    deliveries,
    features,
    training,
    evaluation,
    serving,
    forms,
    reports,
    live,
    monitoring,
    dashboards,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
