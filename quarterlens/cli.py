"""Run a job by name from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from quarterlens.plans import (
    backtests,
    datasets,
    evaluation,
    features,
    handovers,
    modelling,
    portfolio,
    prices,
    reports,
    research,
    selection,
    statements,
)
from quarterlens.session import build_session
from quarterlens.sources.stages import WRITE_OPTIONS, write_stage
from quarterlens.sources.storage import Location
from quarterlens.sources.tables import read_settings
from quarterlens.streaming import bars, crawl, loads, scores

_BATCH_JOB_MODULES = (
    statements,
    prices,
    reports,
    features,
    datasets,
    modelling,
    backtests,
    selection,
    research,
)
_JOB_MODULES = (
    *_BATCH_JOB_MODULES,
    handovers,
    evaluation,
    portfolio,
    crawl,
    loads,
    bars,
    scores,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` whose first parameters are ``spark`` and ``data_dir``, by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job from ``modules``, then show the first rows or save the full result."""
    jobs = discover_jobs(modules)
    parser = argparse.ArgumentParser(
        prog="quarterlens", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--format",
            choices=WRITE_OPTIONS,
            default="parquet",
            help="file format for --save",
        )
        if "settings" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--settings", metavar="FILE", help="JSON settings file"
            )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quarterlens").setLevel(logging.INFO)
    spark = build_session()
    if args.save and Location(spark, args.save).exists():
        parser.error(f"{args.save} already exists")
    job_kwargs = (
        {"settings": read_settings(spark, args.settings)}
        if getattr(args, "settings", None)
        else {}
    )
    result = jobs[args.job](spark, args.data_dir, **job_kwargs)
    if args.save:
        write_stage(result, Location(spark, args.save), args.format)
    else:
        result.show()
