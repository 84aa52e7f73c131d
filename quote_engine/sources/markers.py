"""Empty files whose names say something: written once, never replaced, and found by listing their folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _opened(spark: SparkSession, path: str):
    """The file system that holds a path, and the path in its terms."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def add_marker(spark: SparkSession, path: str) -> None:
    """Creates the file; fails if it exists."""
    files, place = _opened(spark, path)
    if not files.createNewFile(place):
        raise FileExistsError(path)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, in order; none if it doesn't exist."""
    files, place = _opened(spark, folder)
    try:
        found = files.listStatus(place)
    except Exception:
        if files.exists(place):
            raise
        return []
    return sorted(status.getPath().getName() for status in found)


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _opened(spark, path)
    return files.exists(place)


def delete(spark: SparkSession, path: str) -> None:
    """Deletes a file, or a folder with all it holds."""
    files, place = _opened(spark, path)
    files.delete(place, True)
