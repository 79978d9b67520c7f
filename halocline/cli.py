"""Command-line interface: ``python -m halocline JOB DATA_DIR [options]``.

A job is any public function in `halocline.plans` or `halocline.streaming` whose first two parameters
are ``spark`` and ``data_dir``. Its remaining parameters become command-line options.
"""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from halocline import plans, streaming
from halocline.plans.explore import PREVIEW_ROWS
from halocline.runtime import build_session

PASSWORD_ENV_VAR = "HALOCLINE_DATABASE_PASSWORD"

Job = Callable[..., DataFrame]


def get_jobs() -> dict[str, Job]:
    """Discover all job functions and return them keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    # Defaults that differ between the CLI and the Python API.
    cli_defaults = {"run_time": datetime.now(UTC)}
    parser = argparse.ArgumentParser(
        "halocline", description="Spark jobs for an archive of ocean floats."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in get_jobs().items():
        description = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the warehouse folder to read")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=PREVIEW_ROWS, help="rows of the result to print"
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            default = (
                None
                if parameter.default is None
                else cli_defaults.get(parameter.name, parameter.default)
            )
            _add_option(subparser, parameter, default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    num_rows = options.pop("show")
    if "output_dir" in options:
        options["output_dir"] = options["output_dir"] or options["data_dir"]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("halocline").setLevel(logging.INFO)
    result_df = job(build_session(master), **options)
    if num_rows:
        result_df.show(num_rows, truncate=60)


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, default: object
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    types = typing.get_args(parameter.annotation) or (parameter.annotation,)
    if parameter.name == "password":
        parser.set_defaults(password=os.environ.get(PASSWORD_ENV_VAR))
        parser.epilog = f"The database password is read from ${PASSWORD_ENV_VAR}."
    elif parameter.name == "output_dir":
        parser.add_argument(
            flag, help="the warehouse folder to write; by default data_dir itself"
        )
    elif bool in types:
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help="default: %(default)s",
        )
    else:
        converter = (
            datetime.fromisoformat
            if datetime in types
            else str if str in types else types[0]
        )
        is_required = default is parameter.empty
        help_text = "required" if is_required else "default: %(default).60s"
        parser.add_argument(
            flag, type=converter, default=default, required=is_required, help=help_text
        )
