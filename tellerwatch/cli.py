"""Command-line interface: one subcommand per job, with job parameters exposed as arguments."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from tellerwatch.config import RuleSettings
from tellerwatch.plans.catalog import JOBS, Job
from tellerwatch.sessions import session_settings

# Keep window state on disk in RocksDB regardless of input size, unless another store is configured.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the selected job, then save its result or print the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    num_rows = options.pop("show")
    if "settings" in inspect.signature(job).parameters:
        rule_options = {
            field.name: options.pop(field.name)
            for field in dataclasses.fields(RuleSettings)
        }
        options["settings"] = RuleSettings(**rule_options)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tellerwatch").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tellerwatch {job.__name__}").getOrCreate()
    default_conf = {
        key: value
        for key, value in _STATE_STORE_CONFIG.items()
        if not spark.conf.get(key, None)
    }
    with session_settings(spark, default_conf):
        result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands from job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="tellerwatch", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, func: Job | type) -> None:
    for name, parameter in inspect.signature(func).parameters.items():
        annotation = parameter.annotation
        default = parameter.default
        if annotation is SparkSession:
            continue
        if annotation is RuleSettings:
            _add_parameters(parser, RuleSettings)
        elif default is parameter.empty:
            parser.add_argument(name, **_get_argument_options(annotation))
        else:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=default,
                help=f"default {default}",
                **_get_argument_options(annotation),
            )


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options for a type annotation."""
    if get_origin(annotation) is UnionType:
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": get_args(annotation)[0]}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": datetime.fromisoformat if annotation is datetime else annotation}
