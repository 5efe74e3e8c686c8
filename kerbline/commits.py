"""Atomic commits of output directories on any storage backend.

On file systems with atomic directory renames, the staged directory is moved into place. An object
store would copy it file by file, so an interruption would leave partial output. There the files
stay in their hidden staging directory, and only a manifest pointing to it is written to the output
path, since writing a single small object is atomic. Readers follow the manifest with
`resolve_output_path`.
"""

import json
import posixpath
import uuid
from typing import Self
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from kerbline.filesystem import FileSystem, OwnFolder

# Commit mode, either 'rename' or 'manifest'; inferred from the path's URI scheme by default.
COMMIT = "spark.kerbline.commit"
MANIFEST_FILE = "_manifest.json"
# URI schemes of the Hadoop connectors for object stores, which have no real directories.
_OBJECT_STORES = (
    "cos",
    "cosn",
    "gs",
    "obs",
    "oss",
    "s3",
    "s3a",
    "s3n",
    "swift",
    "wasb",
    "wasbs",
)


def uses_manifest_commit(spark: SparkSession, path: str) -> bool:
    """Return whether outputs at this path are committed with a manifest."""
    commit_mode = spark.conf.get(COMMIT, None)
    if commit_mode is None:
        return urlsplit(FileSystem(spark, path).uri(path)).scheme in _OBJECT_STORES
    if commit_mode not in ("rename", "manifest"):
        raise ValueError(f"{COMMIT} must be rename or manifest, not {commit_mode!r}")
    return commit_mode == "manifest"


def parent_path(path: str) -> str:
    """Return the parent directory of the path."""
    return posixpath.dirname(path.rstrip("/")) or "."


def resolve_output_path(spark: SparkSession, path: str) -> str:
    """Return the directory the output's manifest points to, or `path` if there is no manifest."""
    fs = FileSystem(spark, path)
    manifest_path = f"{path}/{MANIFEST_FILE}"
    if fs.is_folder(path) and fs.exists(manifest_path):
        return (
            f"{parent_path(path)}/{json.loads(fs.read_text(manifest_path))['folder']}"
        )
    return path


def is_committed(spark: SparkSession, path: str, by_manifest: bool = False) -> bool:
    """Return whether the path has a committed output. See `StagedOutput` for `by_manifest`."""
    if not FileSystem(spark, path).exists(path):
        return False
    return (
        not (by_manifest or uses_manifest_commit(spark, path))
        or resolve_output_path(spark, path) != path
    )


class StagedOutput(OwnFolder):
    """A hidden staging directory for outputs that will be committed under `parent`.

    `by_manifest` forces a manifest commit regardless of the storage backend. The directory is
    deleted on context exit, unless a manifest may reference it.
    """

    def __init__(self, spark: SparkSession, parent: str, by_manifest: bool = False):
        super().__init__(spark, parent, "_staging")
        self._parent, self._is_named = parent, False
        self._by_manifest = by_manifest or uses_manifest_commit(spark, parent)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if not self._is_named:
            self.discard()

    def commit(self, subdir: str, name: str) -> None:
        """Commit a fully written subdirectory as the output `name` under the parent directory."""
        output_path = f"{self._parent}/{name}"
        if not self._by_manifest:
            self.rename(f"{self.path}/{subdir}", output_path)
            return
        temp_manifest_path = f"{self.path}/_{uuid.uuid4().hex}.json"
        data_dir = f"{posixpath.basename(self.path)}/{subdir}"
        self.write_text(temp_manifest_path, json.dumps({"folder": data_dir}))
        self._is_named = True
        self.rename(temp_manifest_path, f"{output_path}/{MANIFEST_FILE}")
