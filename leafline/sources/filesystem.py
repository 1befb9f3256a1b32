"""Hadoop file system helpers for operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def get_directory_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of a directory, including subdirectories."""
    fs, path = get_fs_and_path(spark, directory)
    return fs.getContentSummary(path).getLength()


def get_glob_size(spark: SparkSession, pattern: str) -> int:
    """Return the recursive size in bytes of all paths matching a glob, or 0 if none match."""
    fs, glob_path = get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(glob_path) or ()
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def make_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = get_fs_and_path(spark, location)
    fs.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    fs, path = get_fs_and_path(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(get_fs_and_path(spark, source)[1], path):
        raise OSError(f"Cannot rename {source} to {target}")


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``directory`` that match a glob pattern."""
    fs, glob_path = get_fs_and_path(spark, f"{directory}/{pattern}")
    matches = (status.getPath().toString() for status in fs.globStatus(glob_path) or ())
    return sorted(
        "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches
    )


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    fs, marker = get_fs_and_path(spark, f"{directory}/_SUCCESS")
    return fs.exists(marker)


def check_replaceable(spark: SparkSession, location: str) -> None:
    """Raise ``FileExistsError`` if ``location`` exists and holds anything but Spark output."""
    fs, path = get_fs_and_path(spark, location)
    if not fs.exists(path):
        return

    def count(pattern: str) -> int:
        return len(fs.globStatus(get_fs_and_path(spark, f"{location}/{pattern}")[1]))

    if fs.getFileStatus(path).isFile() or count("[^._]*") > count("part-*") + count(
        "*=*"
    ):
        raise FileExistsError(
            f"{location} holds other files than a table's and is not replaced"
        )
