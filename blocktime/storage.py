"""Helpers for small files and directories on any Hadoop file system available to the session.

Tables go through Spark's readers and writers. These helpers are for small, fixed-size artifacts:
models, metric summaries and progress markers.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is an empty directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return len(fs.listStatus(hadoop_path)) == 0


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for status in fs.globStatus(hadoop_path) or ():
        yield status.getPath().toString()


def find_files(
    spark: SparkSession, folder: str, name_pattern: str
) -> Iterator[tuple[str, int]]:
    """Recursively yield the URI and modification time, in milliseconds, of each matching file."""
    fs, _ = _resolve_hadoop_path(spark, folder)
    while fs.globStatus(_resolve_hadoop_path(spark, folder)[1]):
        for status in (
            fs.globStatus(_resolve_hadoop_path(spark, f"{folder}/{name_pattern}")[1])
            or ()
        ):
            if status.isFile():
                yield status.getPath().toUri().toASCIIString(), status.getModificationTime()
        folder += "/[^_.]*"


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a strictly valid JSON document, atomically replacing any existing file."""
    content = json.dumps(document, allow_nan=False).encode() + b"\n"
    fs, target = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    )
    force_overwrite = fs.exists(target)
    if fs.getUri().getScheme() == "file" and not fs.exists(fs.getChecksumFile(target)):
        # Avoid creating a local checksum sidecar file, since two files cannot be renamed atomically.
        fs = getattr(spark._jvm, "org.apache.hadoop.fs.RawLocalFileSystem")()
        fs.initialize(fs.getUri(), spark._jsc.hadoopConfiguration())
        force_overwrite = False
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(content)
    _move(spark, fs, temp_path, target, forced=force_overwrite)


def _move(
    spark: SparkSession, system: Any, source: Any, target: Any, forced: bool
) -> None:
    """Rename a file. Most file systems overwrite an existing target only if ``forced`` is set."""
    if forced:
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        file_context_cls.getFileContext(system.getUri(), system.getConf()).rename(
            source, target, options
        )
    elif not system.rename(source, target):
        raise OSError(f"could not write {target.toString()}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a single JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory that is deleted on success and kept for recovery on failure."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
