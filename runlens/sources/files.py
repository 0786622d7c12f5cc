"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted non-hidden entry names, or an empty list if it does not exist."""
    return (
        sorted(_iter_visible_names(spark, directory))
        if exists(spark, directory)
        else []
    )


def find_any_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of any non-hidden entry in a directory, or None if there are none."""
    return next(
        (f"{directory}/{name}" for name in _iter_visible_names(spark, directory)), None
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"Another job has just written {location}")


def _iter_visible_names(spark: SparkSession, directory: str) -> Iterator[str]:
    file_system, path = _get_fs_and_path(spark, directory)
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return (name for name in names if not name.startswith(("_", ".")))


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
