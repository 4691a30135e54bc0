"""Small questions to the file system that holds the tables, whichever it is."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    fs, target = _open(spark, path)
    return bool(fs.exists(target))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table of several files."""
    fs, target = _open(spark, path)
    return bool(fs.exists(target) and fs.getFileStatus(target).isDirectory())


def completed_write(spark: SparkSession, path: str) -> bool:
    """Whether a whole-table write to ``path`` committed (its ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``, with its folders. It appears at once or not at all."""
    fs, target = _open(spark, path)
    fs.create(target, True).close()


def folder_names(spark: SparkSession, root: str) -> list[str]:
    """The names of the folders in ``root`` (none if it does not exist)."""
    if not path_exists(spark, root):
        return []
    fs, folder = _open(spark, root)
    return sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory())


def numbered_folders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """The ids of the ``<prefix>=<id>`` folders in ``root``, ascending."""
    names = folder_names(spark, root)
    return sorted(int(name.split("=", 1)[1]) for name in names if name.startswith(f"{prefix}="))
