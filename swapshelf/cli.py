"""Run any job from the command line: `python -m swapshelf <job> <source> [options]`."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from swapshelf.registry import all_jobs
from swapshelf.session import build_session
from swapshelf.sources.scratch import scratch_scope
from swapshelf.streaming import Pace

# Option parsers keyed by the job parameter's type annotation. Unsupported types get no CLI option.
_ARG_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    datetime: datetime.fromisoformat,
    datetime
    | None: lambda value: None if value == "live" else datetime.fromisoformat(value),
}


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "swapshelf", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="folder of the tables")
        subparser.add_argument(
            "--output", help="new folder for the result, instead of printing it"
        )
        _add_options(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.annotation is Pace:
            subparser.add_argument(
                "--files-per-batch", type=int, help="default: all that arrived"
            )
            subparser.add_argument(
                "--interval", help="keep running, for example every '1 minute'"
            )
        elif parameter.annotation in _ARG_PARSERS:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=_ARG_PARSERS[parameter.annotation],
                required=required,
                default=parameter.default,
                help=None if required else "default: %(default)s",
            )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(jobs or all_jobs()).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    spark = build_session()
    with scratch_scope(spark):
        result = job(spark, **options)
        if output:
            result.write.parquet(output)
        else:
            result.show(truncate=60)
