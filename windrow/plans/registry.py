"""Job registry used by the CLI to look up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from windrow.plans import (
    chain,
    datasets,
    experiments,
    forecasting,
    network,
    processing,
    scoring,
    store,
    streams,
    training,
)

JOB_MODULES = (
    store,
    processing,
    datasets,
    forecasting,
    scoring,
    chain,
    training,
    network,
    experiments,
    streams,
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public ``(spark, data_dir) -> DataFrame`` functions by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }
