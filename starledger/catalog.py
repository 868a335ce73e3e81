"""Registry of runnable jobs. Each job takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starledger.plans.activity import jobs as activity
from starledger.plans.businesses import jobs as businesses
from starledger.plans.estimates import jobs as estimates
from starledger.plans.extracts import jobs as extracts
from starledger.plans.ingest import jobs as ingest
from starledger.plans.models import jobs as models
from starledger.plans.quality import jobs as quality
from starledger.plans.reports import jobs as reports
from starledger.plans.social import jobs as social
from starledger.plans.upkeep import jobs as upkeep
from starledger.streaming import jobs as streaming

JOB_MODULES = (
    reports,
    ingest,
    quality,
    extracts,
    upkeep,
    businesses,
    activity,
    social,
    estimates,
    models,
    streaming,
)


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a `jobs` module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in get_module_jobs(module).items()
}
