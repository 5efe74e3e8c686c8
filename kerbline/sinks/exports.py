"""Publish DataFrames as file exports."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from kerbline.scratch import observe_metrics
from kerbline.sinks.formats import resolve_format, write_export
from kerbline.sinks.outputs import JobOutput

log = logging.getLogger(__name__)


def publish_export(
    output: JobOutput,
    name: str,
    df: DataFrame,
    file_format: str,
    single_file: bool = False,
) -> str:
    """Publish `name.<format>` and return the format used."""
    extension = resolve_format(file_format)
    write = partial(write_export, df, file_format=extension, single_file=single_file)
    output.publish(f"{name}.{extension}", write)
    return extension


def publish_download(
    output: JobOutput,
    name: str,
    pages_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    keep_terminal: bool,
    file_format: str,
    single_file: bool = False,
) -> None:
    """Publish `transform(pages_df)` with a report of page metrics collected in the same pass."""
    extension = resolve_format(file_format)
    is_used = f"returnert > 0 AND ({keep_terminal} OR NOT terminal)"

    def write(path: str) -> dict:
        observed_df, observation = observe_metrics(
            pages_df,
            fetched="coalesce(sum(greatest(returnert, 0)), 0)",
            pages_used=f"count_if({is_used})",
            pages_left_out=f"count_if(readable AND NOT ({is_used}))",
            pages_failed="count_if(NOT readable)",
            elements_left_out=f"coalesce(sum(IF({is_used}, 0, n_elements)), 0)",
            success=f"count_if({is_used}) > 0",
        )
        write_export(transform(observed_df), path, extension, single_file)
        return observation.get

    report = output.publish(f"{name}.{extension}", write)
    if not report["success"]:
        log.error("The download behind %s has no usable page: %s", name, report)
    elif report["pages_failed"]:
        log.warning(
            "%s lacks %d pages that were never answered", name, report["pages_failed"]
        )
