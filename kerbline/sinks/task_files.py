"""Files with names of the job's choosing, written and put in place by the tasks themselves.

Executors write through `pyarrow.fs`, so the folder must be on a file system that it knows.
"""

import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from kerbline.filesystem import FileSystem, OwnFolder
from kerbline.session import shuffle_partitions

# This module travels with its tasks, so executors needn't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 2**16

FileWriter = Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], None]


def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows that a `Fill` is given, one by one."""
    return (record for batch in batches for record in batch.to_pylist())


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        for name, (start, end) in zip(
            runs.values, pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield name.as_py(), batch.slice(start, end - start)


def _arrow_uri(files: FileSystem, path: str) -> str:
    # Hadoop has names of its own for the scheme that PyArrow calls s3.
    return re.sub("^s3[an]:", "s3:", files.uri(path))


def create_folders(rows: DataFrame, path: str) -> None:
    """Have the tasks create each `folder_name` under `path`, unless it is there already."""
    parent = _arrow_uri(FileSystem(rows.sparkSession, path), path)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, folder = pyarrow.fs.FileSystem.from_uri(parent)
            for name in batch["folder_name"].to_pylist():
                files.create_dir(f"{folder}/{name}")
            yield batch

    rows.select("folder_name").mapInArrow(make, "folder_name string").count()


def write_named_files(rows: DataFrame, path: str, order: str, fill: FileWriter) -> dict:
    """Let `fill` stream the rows of each `file_name`, in `order`, into that file of a new folder.

    No file is held in memory, and a file gets its name only once it is complete. The order must be
    unique within a file, so that every attempt of a task writes the same content. A file that
    can't be written fails its task with an error that names it. Returns the number of files.
    """
    attempts = OwnFolder(rows.sparkSession, path, "_attempts")
    attempts.make_folder(attempts.path)
    drafts = _arrow_uri(attempts, attempts.path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = pyarrow.fs.FileSystem.from_uri(drafts)
        for name, own in groupby(_split_batches_by_file(batches), itemgetter(0)):
            draft = f"{folder}/{uuid.uuid4().hex}"
            target = f"{posixpath.dirname(folder)}/{name}"
            try:
                with files.open_output_stream(
                    draft, buffer_size=_BUFFER_BYTES
                ) as stream:
                    fill(stream, map(itemgetter(1), own))
                files.create_dir(posixpath.dirname(target))
                if not files.get_file_info(target).is_file:
                    files.move(draft, target)
            except OSError as error:
                raise OSError(f"Could not write {name}: {error}") from error
            yield pa.record_batch({"file_name": [name]})

    dealt = rows.repartition(shuffle_partitions(rows.sparkSession), "file_name")
    ordered = dealt.sortWithinPartitions("file_name", order)
    try:
        return {
            "files": ordered.mapInArrow(write_partition, "file_name string").count()
        }
    finally:
        attempts.discard()
