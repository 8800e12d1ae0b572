"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tellerwatch.plans.archive import jobs as archive
from tellerwatch.plans.detector import jobs as detector
from tellerwatch.plans.detector import live
from tellerwatch.plans.ingest import export_folders
from tellerwatch.plans.ingest import jobs as ingest
from tellerwatch.plans.monitors import jobs as monitors
from tellerwatch.plans.network import jobs as network
from tellerwatch.plans.patterns import jobs as patterns
from tellerwatch.plans.quality import jobs as quality
from tellerwatch.plans.reports import jobs as reports
from tellerwatch.plans.rules import jobs as rules
from tellerwatch.plans.scoring import jobs as scoring
from tellerwatch.plans.store import jobs as store
from tellerwatch.plans.tuning import jobs as tuning

Job = Callable[..., DataFrame]

_MODULES = (
    live,
    detector,
    rules,
    ingest,
    export_folders,
    store,
    archive,
    quality,
    reports,
    tuning,
    patterns,
    monitors,
    network,
    scoring,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*_MODULES)
