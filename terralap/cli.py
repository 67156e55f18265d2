"""Command-line interface: ``terralap JOB --data-dir DIR``, with one option per job parameter."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from terralap import plans, streaming
from terralap.plans.deliveries import extract_from_files, import_files
from terralap.plans.projects import project_folder_reports
from terralap.plans.sql import query_workspace
from terralap.plans.sync import sync_delivery_folders
from terralap.session import get_session

Job = Callable[..., DataFrame]

FILE_JOBS = (
    extract_from_files,
    import_files,
    project_folder_reports,
    sync_delivery_folders,
)

# argparse settings by parameter annotation. Parameters of other types are not exposed as options.
_OPTION_TYPES = {
    "str": {},
    "str | Aoi": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[str]": {"nargs": "*"},
    "Sequence[float]": {"nargs": "+", "type": float},
    "Mapping[str, str]": {"type": json.loads},
}


def discover_table_jobs() -> dict[str, Job]:
    """Return public jobs whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its signature and docstring."""
    parser = argparse.ArgumentParser(
        "terralap", description="Vector overlay analysis on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*FILE_JOBS, query_workspace, *discover_table_jobs().values()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            option_kwargs = _OPTION_TYPES.get(
                parameter.annotation.removesuffix(" | None")
            )
            if option_kwargs is not None:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=required,
                    default=argparse.SUPPRESS,
                    help=None if required else f"default: {parameter.default}",
                    **option_kwargs,
                )
        subparser.add_argument(
            "--output", help="new folder for the result; else a preview is shown"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write its result as Parquet or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("terralap").setLevel(logging.INFO)
    result = job(get_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()
