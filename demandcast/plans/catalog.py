"""Every job of the library by name, for the command line and for tests."""

from __future__ import annotations

from demandcast.plans import (
    branch_jobs, calendar_jobs, competition_jobs, forecast_jobs, history_jobs, indicator_jobs,
    model_jobs, profile_jobs,
)

_MODULES = [history_jobs, profile_jobs, calendar_jobs, indicator_jobs, competition_jobs,
            forecast_jobs, model_jobs, branch_jobs]


def jobs() -> dict:
    """Job name to ``job(spark, source_dir)`` for every public job."""
    out = {}
    for module in _MODULES:
        for name in getattr(module, "JOBS", ()):
            out[name] = getattr(module, name)
    return out
