"""Run any job from the command line. A job's options are its keyword parameters."""

import argparse
import inspect
import logging
import time
import types
import typing
from collections.abc import Sequence
from functools import partial

from kerbline.filesystem import FileSystem
from kerbline.jobs import JOBS
from kerbline.session import build_session
from kerbline.sinks.formats import FORMATS, write_export
from kerbline.sinks.outputs import publish


class _ErrorTracker(logging.Handler):
    """Records whether a job logged an error, such as a download with no usable page."""

    def __init__(self):
        super().__init__(logging.ERROR)
        self.failed = False

    def emit(self, record: logging.LogRecord) -> None:
        self.failed = True


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    inner_type = next(iter(typing.get_args(annotation)), None)
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif annotation in (str, int, float):
        kwargs = {"type": annotation}
    elif typing.get_origin(annotation) is tuple:
        kwargs = {"type": inner_type, "nargs": "+"}
    elif typing.get_origin(annotation) is types.UnionType:
        kwargs = {"type": lambda text: inner_type(text) if text else None}
    else:
        return
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {
            "default": argparse.SUPPRESS,
            "help": f"default: {parameter.default!r}",
        }
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("kerbline", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result", help="new folder for the result; else its top is shown"
        )
        subparser.add_argument("--result-format", choices=FORMATS, default="parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified by the command-line arguments and return the exit code."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("result")
    file_format = options.pop("result_format")
    spark = build_session()
    if output_path and FileSystem(spark, output_path).exists(output_path):
        parser.error(f"{output_path} exists already")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("kerbline")
    error_tracker = _ErrorTracker()
    logger.setLevel(logging.INFO)
    logger.addHandler(error_tracker)
    start_time = time.monotonic()
    try:
        result_df = job(spark, **options)
        if output_path:
            publish(
                spark,
                output_path,
                partial(write_export, result_df, file_format=file_format),
            )
        else:
            result_df.show()
    finally:
        logger.removeHandler(error_tracker)
    logger.info("%s took %.1f seconds", job.__name__, time.monotonic() - start_time)
    return int(error_tracker.failed)
