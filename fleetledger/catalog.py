"""Registry of runnable jobs and their reference SQL."""

import inspect
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from fleetledger.plans import (
    cleaning,
    conversions,
    coordination,
    databases,
    datasets,
    edits,
    fleet,
    forecasts,
    history,
    jobs,
    queue,
    rebuild,
    reliability,
    search,
    workers,
)
from fleetledger.streaming import counters, deadlines, live, liveness, registries

Job = Callable[..., DataFrame]

STORE_JOBS = (workers, jobs, queue, coordination, history, rebuild)
TABLE_JOBS = (search, edits, cleaning, conversions, datasets, databases)
REPORTS = (fleet, reliability, forecasts)
STREAMS = (liveness, deadlines, counters, registries, live)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*STORE_JOBS, *TABLE_JOBS, *REPORTS, *STREAMS)


def get_reference_sql(job: Job) -> str | None:
    """Return DuckDB SQL over the source tables equivalent to the job with default arguments, if any exists."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
