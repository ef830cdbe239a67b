"""File system helpers that use the Hadoop API to support any path Spark can read."""

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Fetch the listing as a single string to avoid a JVM round trip per entry.
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(entries)[1:-1]
    return sorted(f",{listing}".split(f",{file_system.makeQualified(path)}/")[1:])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file rather than a folder."""
    file_system, path = _resolve_path(spark, location)
    return file_system.getFileStatus(path).isFile()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write text to a small file, overwriting any existing content."""
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file as text."""
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme, so that equivalent paths compare equal."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def partitions(
    spark: SparkSession, folder: str, paths: Iterable[str], depth: int
) -> list[str]:
    """List ``column=value`` partitions ``depth`` levels below ``paths``, relative to ``folder``."""
    for _ in range(depth):
        entries = (
            (path, name)
            for path in paths
            for name in list_names(spark, f"{folder}/{path}")
        )
        paths = [f"{path}/{name}" for path, name in entries if "=" in name]
    return list(paths)


def put_in_place(spark: SparkSession, staged: str, location: str) -> None:
    """Rename a staged file or folder to its final location, which must not already exist."""
    file_system, path = _resolve_path(spark, location)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        _resolve_path(spark, staged)[1], path
    ):
        raise OSError(f"cannot put {staged} at {location}")
