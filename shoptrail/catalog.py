"""Job registry: discovers the public ``(spark, data_dir, settings)`` functions in each ``jobs.py``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "reports",
    "audits",
    "ingest",
    "extracts",
    "journeys",
    "customers",
    "streaming",
    "sketches",
    "models",
)

Job = Callable[..., DataFrame]


def get_jobs_in_area(area: str) -> dict[str, Job]:
    module = import_module(f"shoptrail.{area}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    return {name: job for area in AREAS for name, job in get_jobs_in_area(area).items()}
