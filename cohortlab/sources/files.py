"""Path utilities and small-file I/O for any Hadoop file system available to the session."""

import json
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from cohortlab.errors import MissingInputError

MAX_JSON_BYTES = 256 * 1024 * 1024


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists. The path may be a glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def expand_glob(spark: SparkSession, glob: str) -> list[str]:
    """Return the paths that match a glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, glob)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, matching how Spark reports input files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_files(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Raise `MissingInputError` listing any of `names` that are missing from the folder."""
    missing = [name for name in names if not exists(spark, f"{folder}/{name}")]
    if missing:
        raise MissingInputError(f"Part of {folder}", missing)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"Could not move {source} to {target}")


def archive_existing(spark: SparkSession, path: str) -> None:
    """Move any existing file or folder at `path` into a sibling `_replaced` folder.

    Nothing is deleted, so a mistyped output path cannot cause data loss. Spark ignores
    folders whose names start with an underscore.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        archive_id = (
            f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        )
        move(
            spark,
            path,
            f"{hadoop_path.getParent()}/_replaced/{archive_id}/{hadoop_path.getName()}",
        )


class RotatingFolders:
    """Allocates folders under `parent`, retaining only the latest `kept` folders.

    Only paths allocated by this instance are deleted, so earlier runs are never affected.
    """

    def __init__(self, parent: str, kept: int):
        self._parent = parent
        self._kept = kept
        self._made = []

    def new(self, spark: SparkSession, prefix: str) -> str:
        """Return a new folder path, deleting the oldest folder if over the retention limit."""
        self._made.append(f"{self._parent}/{prefix}-{uuid.uuid4().hex}")
        if len(self._made) > self._kept:
            fs, hadoop_path = _get_filesystem_and_path(spark, self._made.pop(0))
            fs.delete(hadoop_path, True)
        return self._made[-1]


def write_json(
    spark: SparkSession, path: str, content: object, indent: int | None = 2
) -> None:
    """Write a JSON document as a single file at `path`, archiving any existing file first."""
    text = json.dumps(content, indent=indent)
    archive_existing(spark, path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    """Read a single JSON document, rejecting files larger than `MAX_JSON_BYTES`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > MAX_JSON_BYTES:
        raise ValueError(f"{path} is larger than {MAX_JSON_BYTES} bytes")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
