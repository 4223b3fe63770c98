"""Helpers for small files and directories on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at a location."""
    file_system, path = get_fs_and_path(spark, location)
    return file_system.exists(path)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, using Spark's default scheme and authority where missing."""
    file_system, path = get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def list_dir(spark: SparkSession, location: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, path = get_fs_and_path(spark, location)
    return (
        [entry.getPath().getName() for entry in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    file_system, path = get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a new file atomically by renaming a temporary file."""
    file_system, target_path = get_fs_and_path(spark, location)
    temp_path = target_path.suffix(".draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"Could not write {location}")


def remove_owned_dir(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller named and created in this run."""
    file_system, path = get_fs_and_path(spark, location)
    file_system.delete(path, True)
