"""Registry of jobs that can be run by name.

A job is a public function in one of the modules below whose first two parameters are ``spark`` and
``folder`` (the input directory).
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from locuslake.cookbook import expressions, reading, shaping, storing
from locuslake.plans import (
    annotation,
    batches,
    clinical,
    delivery_checks,
    evidence,
    genes,
    key_checks,
    models,
    phenotypes,
    predictors,
    regulatory,
    releases,
    sequence,
    stored_checks,
)
from locuslake.streaming import clinical as clinical_streams
from locuslake.streaming import scores as score_streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    releases,
    batches,
    delivery_checks,
    stored_checks,
    key_checks,
    annotation,
    predictors,
    clinical,
    evidence,
    sequence,
    regulatory,
    genes,
    phenotypes,
    models,
    score_streams,
    clinical_streams,
)
EXAMPLE_MODULES = (reading, shaping, expressions, storing)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
EXAMPLES = {
    name: job
    for module in EXAMPLE_MODULES
    for name, job in discover_jobs(module).items()
}
