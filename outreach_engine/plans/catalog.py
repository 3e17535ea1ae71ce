"""Every job of ``(spark, tables_dir)`` by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from . import jobs, outreach_run, stream_jobs, sync_jobs


def all_jobs() -> dict[str, Callable]:
    found = {}
    for module in (sync_jobs, jobs, stream_jobs, outreach_run):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                found[name] = fn
    return found
