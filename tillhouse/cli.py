"""Command-line interface: ``tillhouse JOB --source FOLDER --target FOLDER [options]``.

Job options are derived from each job's function signature. ``tillhouse show`` inspects a target.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import JOBS, STREAMING_JOBS
from tillhouse.scratch import scratch_scope
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.snapshots import publish, read_published, list_superseded_paths


def _read_database_settings(path: str) -> Database:
    """Read connection settings from a JSON file to keep passwords off the command line."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


_CONVERTERS = {date: date.fromisoformat, Database: _read_database_settings}
_HELP = {
    "source": "folder to read: an export, or the target of an earlier job",
    "target": "folder to publish in; without it, the first rows are only shown",
    "database": "JSON file with the keys url, properties, connections, rows_per_slice and tables",
    "user_database": "the same kind of file for the database of users",
    "feed_folder": "folder of UTF-8 catalog files to read in place of the upload log",
    "allow_final_newline": "don't take a newline at the end of a file for an empty line",
    "logs": "folder with the input logs; by default the source",
    "model": "target of an earlier run, whose saved model is used without training",
}


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a job parameter."""
    if parameter.annotation is bool:
        return {"action": "store_true", "help": _HELP.get(parameter.name)}
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    required = parameter.default is inspect.Parameter.empty
    default_help = (
        None if parameter.default is None else f"default: {parameter.default}"
    )
    return {
        "type": _CONVERTERS.get(value_type, value_type),
        "nargs": "+" if get_origin(parameter.annotation) is Sequence else None,
        "required": required,
        "help": _HELP.get(parameter.name, default_help),
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run one of the shop's jobs."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    show_parser = subparsers.add_parser(
        "show", help="List what a target holds, or show one of its tables."
    )
    show_parser.add_argument("folder", help="the target of an earlier job")
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument("--version", type=int, help="by default the latest")
    superseded_parser = subparsers.add_parser(
        "superseded",
        help="List the paths in a target that only its earlier versions need.",
    )
    superseded_parser.add_argument("folder", help="the target of an earlier job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        job_parser.add_argument("--target", help=_HELP["target"])
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "target"):
                job_parser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter),
                )
        if name in STREAMING_JOBS:
            job_parser.add_argument(
                "--arrivals", help="follow this folder, not the source's log"
            )
            job_parser.add_argument(
                "--every", help="keep running, with a batch every '1 minute', say"
            )
            job_parser.add_argument("--files-per-batch", type=int)
    return parser


def _show_published(
    spark: SparkSession, folder: str, table: str | None, version: int | None
) -> None:
    snapshot = read_published(spark, folder, version)
    if table:
        snapshot[table].show(truncate=60)
        return
    print(f"{snapshot.folder}, version {snapshot.version}")
    for name, table_metadata in sorted(snapshot.tables.items()):
        print(f"table {name}", *table_metadata.folders.values(), sep="\n    ")
    for name, path in sorted(snapshot.files.items()):
        print(f"file {name}", path, sep="\n    ")


def _run_batch_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    target: str | None = None,
    **options: Any,
) -> None:
    with scratch_scope(spark):
        if "target" in inspect.signature(job).parameters:
            result_df = job(spark, target=target, **options)
        else:
            result_df = job(spark, **options)
            if target:
                publish(target, **{job.__name__: result_df})
        if not target:
            result_df.show(truncate=60)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a SparkSession if none is given."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    name, master, settings = (options.pop(key) for key in ("job", "master", "conf"))
    streaming_flags = options.keys() & {"arrivals", "every", "files_per_batch"}
    if streaming_flags and not options.keys() >= {"arrivals", "target"}:
        parser.error("following a folder needs both --arrivals and --target")
    if not all("=" in setting for setting in settings):
        parser.error("--conf takes KEY=VALUE")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = spark or build_session(
        master, dict(setting.split("=", 1) for setting in settings)
    )
    if name == "show":
        _show_published(spark, **options)
    elif name == "superseded":
        for path in list_superseded_paths(spark, **options):
            print(path)
    elif streaming_flags:
        STREAMING_JOBS[name].follow(spark, **options).awaitTermination()
    else:
        _run_batch_job(spark, JOBS[name], **options)
