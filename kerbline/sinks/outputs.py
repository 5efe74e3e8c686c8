"""Write-once outputs.

Each output is written to a hidden staging directory and then committed atomically (see `commits`).
A rerun skips committed outputs and writes only the missing ones. Nothing is ever overwritten.
"""

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbline.commits import (
    StagedOutput,
    is_committed,
    parent_path,
    resolve_output_path,
)
from kerbline.filesystem import FileSystem
from kerbline.functions.sql import Sql
from kerbline.operators.frames import union
from kerbline.scratch import observe_metrics, get_shared_dir

log = logging.getLogger(__name__)

REPORT_FILE = "_report.json"
_FILE_FINGERPRINT = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"

Writer = Callable[[str], dict | None]


def publish(
    spark: SparkSession, path: str, writer: Writer, by_manifest: bool = False
) -> dict:
    """Run `writer` on a staging directory and commit it as `path`, unless already committed.

    The metrics returned by `writer` are saved with the output and also returned on reruns.
    """
    if is_committed(spark, path, by_manifest):
        log.info("Keeping %s, which an earlier run finished", path)
        return read_report(spark, path)
    with StagedOutput(spark, parent_path(path), by_manifest) as staging:
        report = writer(f"{staging.path}/data") or {}
        if report:
            staging.write_text(
                f"{staging.path}/data/{REPORT_FILE}", json.dumps(report, indent=2)
            )
        staging.commit("data", posixpath.basename(path.rstrip("/")))
    log.info("Wrote %s %s", path, report or "")
    return report


def read_report(spark: SparkSession, path: str) -> dict:
    """Return the metrics saved with a published output, or an empty dict if there are none."""
    fs = FileSystem(spark, path)
    report_path = f"{resolve_output_path(spark, path)}/{REPORT_FILE}"
    return json.loads(fs.read_text(report_path)) if fs.exists(report_path) else {}


def fingerprint_inputs(inputs: Sequence[DataFrame]) -> str | None:
    """Return a hash that changes whenever an input file is added, removed or rewritten."""
    file_hashes = union(
        df.selectExpr(f"{_FILE_FINGERPRINT} AS stamp") for df in inputs
    ).distinct()
    return file_hashes.selectExpr("hex(bit_xor(stamp))").first()[0]


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return `out_dir` if given, otherwise a unique path under the shared checkpoint directory."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_dir(spark)}/{job}-{uuid.uuid4().hex}"
    )


class JobOutput:
    """The output directory of a job run with specific inputs and parameters.

    The directory records the job, parameters and input fingerprint, and rejects any run that
    doesn't match. This prevents a different run from reusing the committed outputs.
    """

    def __init__(
        self, out_dir: str | None, job: str, inputs: Sequence[DataFrame], **parameters
    ):
        self.spark = inputs[0].sparkSession
        self.folder = resolve_output_dir(self.spark, out_dir, job)
        if out_dir:
            self._claim(job, inputs, parameters)

    def _claim(self, job: str, inputs: Sequence[DataFrame], parameters: dict) -> None:
        current_run = {
            "job": job,
            "parameters": json.loads(json.dumps(parameters, default=str)),
            "input_files": fingerprint_inputs(inputs),
        }
        recorded_run = self.publish("_run", lambda _: current_run)
        if recorded_run != current_run:
            raise FileExistsError(
                f"Use a new folder; {self.folder} belongs to the run {recorded_run}"
            )

    def path(self, name: str) -> str:
        """Return the path to the files of a published output."""
        return resolve_output_path(self.spark, f"{self.folder}/{name}")

    def publish(self, name: str, writer: Writer) -> dict:
        return publish(self.spark, f"{self.folder}/{name}", writer)

    def table(self, name: str, df: DataFrame, /, **metrics: Sql) -> DataFrame:
        """Publish `df` as a Parquet table with a report of aggregate metrics, and read it back."""
        self._publish_table(name, df, metrics)
        return self._read(name, df)

    def set_aside(self, name: str, df: DataFrame) -> DataFrame:
        """Publish quarantined rows like `table`, logging a warning if there are any."""
        if count := self._publish_table(name, df, {"rows": "count(*)"})["rows"]:
            log.warning("Set aside %d rows in %s", count, self.path(name))
        return self._read(name, df)

    def _read(self, name: str, reference_df: DataFrame) -> DataFrame:
        return self.spark.read.schema(reference_df.schema).parquet(self.path(name))

    def _publish_table(self, name: str, df: DataFrame, metrics: dict[str, Sql]) -> dict:
        def write_with_metrics(path: str) -> dict:
            observed_df, observation = observe_metrics(df, **metrics)
            observed_df.write.parquet(path)
            return observation.get

        return self.publish(name, write_with_metrics if metrics else df.write.parquet)
