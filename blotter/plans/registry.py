"""Job registry used by the command line to look up jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.store import Store

JOB_PACKAGES = (
    "audits",
    "export",
    "ingest",
    "models",
    "plans",
    "reports",
    "sketches",
    "spatial",
    "streaming",
)


def registered_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all `run_NAME` functions in `JOB_PACKAGES` and return them keyed by NAME."""
    packages = (importlib.import_module(f"blotter.{name}") for name in JOB_PACKAGES)
    listings = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in packages
    )
    modules = (
        importlib.import_module(module_info.name)
        for listing in listings
        for module_info in listing
    )
    members = {
        name: value for module in modules for name, value in vars(module).items()
    }
    return {
        name.removeprefix("run_"): members[name]
        for name in sorted(members)
        if name.startswith("run_")
    }


def store_job_result(
    spark: SparkSession, name: str, source: str, output: str
) -> DataFrame:
    """Run one job on `source` with its default settings and save the result to the store at `output`.

    The result is written to the table `NAME_result`. Any data the job itself writes also goes under `output`.
    """
    job = registered_jobs().get(name)
    if job is None:
        raise ValueError(f"unknown job {name!r}")
    result = (
        job(spark, source, output)
        if "output" in inspect.signature(job).parameters
        else job(spark, source)
    )
    store = Store(spark, output)
    table = f"{name}_result"
    store.commit(store.replacement(table, result))
    return store.read(table)
