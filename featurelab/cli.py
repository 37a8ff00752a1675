"""Command-line interface: ``python -m featurelab JOB --data-dir DIR [options]``.

Each job is exposed as a subcommand, with options generated from its parameters.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from featurelab.runtime.session import build_session

_JOB_PACKAGES = (
    "plans.csv_profile",
    "plans.passengers",
    "plans.text",
    "plans.images",
    "plans.runs",
    "streaming",
)


def jobs(
    packages: Sequence[str] = _JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the functions exported by the job packages, keyed by name."""
    modules = (import_module(f"featurelab.{name}") for name in packages)
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


def _get_argument_kwargs(type_hint: object) -> dict[str, object]:
    if type_hint is bool:
        return {"action": "store_true"}
    value_type, *_ = typing.get_args(type_hint) or [type_hint]
    return {"type": value_type}


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    type_hints = typing.get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        kwargs = _get_argument_kwargs(type_hints[parameter.name])
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        elif parameter.default is not None:
            kwargs.update(default=parameter.default, help="default: %(default)s")
        parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def build_parser(packages: Sequence[str] = _JOB_PACKAGES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="featurelab")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs(packages).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result there as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = _JOB_PACKAGES
) -> None:
    options = vars(build_parser(packages).parse_args(argv))
    job, output_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("featurelab").setLevel(logging.INFO)

    spark = build_session(job.__name__)
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    result.show(num_rows)
