"""Hadoop FileSystem helpers for directory listings, renames and small JSON files."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from groveworks.errors import MissingInputError


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI, including the file system scheme."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def required(spark: SparkSession, location: str) -> str:
    """Return an input path or glob pattern unchanged. Raises if it matches nothing."""
    fs, path = _resolve(spark, location)
    if not fs.globStatus(path):
        raise MissingInputError(f"no input at {location}")
    return location


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def children(
    spark: SparkSession, folder: str, pattern: str = "*", hidden: bool = False
) -> list[str]:
    """List the sorted names in `folder` that match a glob; empty if `folder` does not exist."""
    fs, path = _resolve(spark, f"{folder}/{pattern}")
    names = (status.getPath().getName() for status in fs.globStatus(path) or ())
    return sorted(name for name in names if hidden or not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not already exist."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def scratch(spark: SparkSession, folder: str, prefix: str = "scratch") -> Iterator[str]:
    """Yield a unique temporary path in `folder` and delete it recursively on exit."""
    location = f"{folder}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _resolve(spark, location)
    try:
        yield location
    finally:
        fs.delete(path, True)


class TempFolders:
    """Generates unique temporary directory names and only deletes the ones it generated."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._made: dict[str, str] = {}

    def new(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made[name] = f"{self._folder}/{name}"
        return name

    def discard(self, name: str) -> None:
        """Delete the directory for a name returned by `new`. Other names are ignored."""
        if location := self._made.pop(name, None):
            fs, path = _resolve(self._spark, location)
            fs.delete(path, True)


def staging(spark: SparkSession, beside: str) -> AbstractContextManager[str]:
    """Provide a hidden `scratch` path for staging output before moving it into place.

    Readers skip hidden paths, so they never see a partial write.
    """
    return scratch(spark, qualify_path(spark, beside).rpartition("/")[0], ".staging")


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Atomically write a small JSON document to a new file."""
    with staging(spark, location) as staging_path:
        fs, path = _resolve(spark, staging_path)
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(json.dumps(document, indent=1).encode()))
        finally:
            stream.close()
        move(spark, staging_path, location)


def read_json(spark: SparkSession, location: str) -> Any:
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def get_or_create_json(spark: SparkSession, location: str, document: Any) -> Any:
    """Return the JSON at `location` if it exists; otherwise write and return `document`."""
    if exists(spark, location):
        return read_json(spark, location)
    write_json(spark, location, document)
    return document


def get_or_create_job_id(spark: SparkSession, output: str) -> str:
    """Return a random ID for the job that writes to `output`, stable across restarts."""
    return get_or_create_json(spark, f"{output}/job.json", {"id": uuid.uuid4().hex})[
        "id"
    ]
