"""File utilities for any Hadoop-compatible file system accessible from the Spark session."""

import json
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_temporary_folders: list[str] = []


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _locate(spark, folder)
    if not fs.exists(path):
        return []
    # Fetch all paths as one "{a,b}" string to avoid per-entry Py4J calls; a streaming table has thousands of entries.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    prefix = f"{fs.makeQualified(path).toString()}/"
    return sorted(entry[:-1] for entry in listing.split(prefix)[1:])


def list_file_metadata(
    spark: SparkSession, location: str
) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of a file, or of every file under a folder, recursively."""
    fs, path = _locate(spark, location)
    file_iterator = fs.listFiles(path, True)
    metadata = []
    while file_iterator.hasNext():
        status = file_iterator.next()
        metadata.append(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
        )
    return sorted(metadata)


def create_file(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a UTF-8 text file. Fails if the file exists."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write bytes to a new file. Fails if the file exists."""
    fs, path = _locate(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read an entire file as bytes."""
    fs, path = _locate(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, including its file system scheme."""
    fs, path = _locate(spark, location)
    return fs.makeQualified(path).toUri().toString()


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or folder. Fails if the destination exists."""
    fs, path = _locate(spark, location)
    _, new_path = _locate(spark, new_location)
    if fs.exists(new_path) or not fs.rename(path, new_path):
        raise OSError(f"Cannot rename {location} to {new_location}")


def write_json(spark: SparkSession, location: str, content: dict[str, Any]) -> None:
    """Create a JSON file. Fails if the file exists."""
    create_file(spark, location, json.dumps(content, indent=2) + "\n")


def read_json(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read a JSON file written by ``write_json``."""
    return json.loads(read_bytes(spark, location))


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a temporary folder that is deleted when the Spark application exits."""
    folder = f"{parent}/{name}"
    fs, path = _locate(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _temporary_folders.append(folder)
    return folder


def remove_temporary_folders(spark: SparkSession) -> None:
    """Delete all folders created by ``make_temporary_folder`` in this process, without waiting for application exit."""
    while _temporary_folders:
        remove_temporary_folder(spark, _temporary_folders[-1])


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by ``make_temporary_folder`` in this process. No-op for any other folder."""
    if folder in _temporary_folders:
        _temporary_folders.remove(folder)
        fs, path = _locate(spark, folder)
        fs.delete(path, True)


def _locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)
