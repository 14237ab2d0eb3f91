"""Landing paths of file streams and versioned stream state, on any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The path as Hadoop sees it, and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, folder: str) -> list[int]:
    """Epochs stored under a folder as epoch=<n>, in order; none if the folder doesn't exist."""
    path, files = _located(spark, folder)
    if not files.exists(path):
        return []
    names = [s.getPath().getName() for s in files.listStatus(path)]
    return sorted(int(n.removeprefix("epoch=")) for n in names if n.startswith("epoch="))


def stream_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """(path, options) for a file stream over a folder, or over one landed file.

    The file source lists a folder; a single file is matched with a glob on
    its own name inside its folder.
    """
    located, files = _located(spark, path)
    if files.exists(located) and files.getFileStatus(located).isFile():
        folder, _, name = path.rpartition("/")
        return f"{folder}/{name[:-1]}[{name[-1]}]", {"basePath": folder}
    return path, {}
