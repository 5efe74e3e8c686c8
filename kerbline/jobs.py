"""The registry of jobs by name, and the reference SQL that specifies each job's result."""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from kerbline.plans import (
    attributes,
    changesets,
    downloads,
    exports,
    feature_tables,
    geometry,
    history,
    linear,
    live,
    models,
    network,
    profiles,
    proximity,
    relations,
    repairs,
    requests,
    stores,
    submissions,
)
from kerbline.streaming import changesets as changeset_streams
from kerbline.streaming import downloads as download_streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    feature_tables,
    exports,
    downloads,
    stores,
    attributes,
    requests,
    history,
    network,
    linear,
    relations,
    changesets,
    repairs,
    submissions,
    geometry,
    proximity,
    profiles,
    models,
    download_streams,
    changeset_streams,
    live,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a job module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS: dict[str, Job] = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query for the job's result with default parameters, or None if missing.

    The query references the registry tables by name.
    """
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return (
        with_shared_definitions(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_definitions(statement: str) -> str:
    """Prepend as CTEs the `plans/sql/shared` files listed in a first line like `-- uses: a, b`."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in _resolve_shared_definitions(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_shared_definitions(statement: str) -> dict[str, str]:
    """Recursively collect the shared definitions that a statement uses, in dependency order."""
    header = re.match(r"-- uses: (.*)", statement)
    definitions = {}
    for name in header[1].split(", ") if header else ():
        sql_file = resources.files("kerbline.plans") / "sql" / "shared" / f"{name}.sql"
        sql = sql_file.read_text(encoding="utf-8")
        definitions |= _resolve_shared_definitions(sql) | {name: sql}
    return definitions
