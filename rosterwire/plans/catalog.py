"""Registry of jobs and their reference SQL queries."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from rosterwire.plans import predictions
from rosterwire.plans.feed import audits as feed_audits
from rosterwire.plans.feed import drills, ingest, messages
from rosterwire.plans.feed import monitors as feed_monitors
from rosterwire.plans.roster import legs, staff
from rosterwire.plans.roster import monitors as roster_monitors
from rosterwire.plans.table import audits as table_audits
from rosterwire.plans.table import exports, merges, retention

_MODULES = (
    *(ingest, drills, feed_monitors, messages, feed_audits),
    *(merges, retention, table_audits, exports),
    *(legs, staff, roster_monitors, predictions),
)

# Every public function defined in a job module is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def sql_statements() -> dict[str, str]:
    """Return the DuckDB reference query of every job that has one, keyed by job name."""
    sql_files = {
        name: files(job.__module__.rpartition(".")[0]) / f"{name}.sql"
        for name, job in JOBS.items()
    }
    return {
        name: file.read_text("utf-8")
        for name, file in sql_files.items()
        if file.is_file()
    }
