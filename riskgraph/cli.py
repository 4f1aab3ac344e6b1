"""Run one job from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from riskgraph import plans, streaming
from riskgraph.session import build_session
from riskgraph.storage.tables import Table

Job = Callable[..., DataFrame]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions that take `(spark, data_dir, ...)`, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs for the entity graph."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(importlib.import_module(module_info.name))
    return jobs


def _format_default(default: object) -> str:
    """Format a default value as JSON, escaping percent signs (as in date formats) for argparse."""
    return json.dumps(default).replace("%", "%%")


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskgraph", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--output-dir", help="where the result and all other output go"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY and not callable(param.default):
                is_string = param.annotation in ("str", "str | None")
                is_required = param.default is param.empty
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=str if is_string else json.loads,
                    metavar="TEXT" if is_string else "JSON",
                    default=argparse.SUPPRESS,
                    required=is_required,
                    help=(
                        None
                        if is_required
                        else f"default: {_format_default(param.default)}"
                    ),
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run a job and show its first rows. With `--output-dir`, write all rows under `results`."""
    jobs = jobs or all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    output_dir = options["output_dir"]
    if "output_dir" not in inspect.signature(jobs[name]).parameters:
        del options["output_dir"]
    spark = build_session()
    result = jobs[name](spark, **options)
    if output_dir:
        result = Table(spark, f"{output_dir}/results/{name}").write(result)
    result.show()
