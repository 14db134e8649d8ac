"""Helpers for folders and marker files on the cluster's shared file system."""

import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from prizeledger.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that all executors can access. It is deleted on application exit."""
    folder = f"{_get_checkpoint_dir(spark).rstrip('/')}/prizeledger-{label}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def resolve_output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Return ``out_dir`` if given, otherwise a new temporary folder for a trial run."""
    return out_dir or create_temp_folder(spark, label)


def reserve_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Reserve ``<folder>/<name>`` as an output of this library and return that path.

    Only paths with a ``.claimed`` marker file are ever overwritten. Any other existing path raises
    ``FileExistsError``, so a mistyped folder cannot cause data loss.
    """
    output_path = f"{folder}/{name}"
    parent, _, basename = output_path.rpartition("/")
    marker_path = f"{parent}/_{basename}.claimed"
    if not _path_exists(spark, marker_path):
        if _path_exists(spark, output_path):
            raise FileExistsError(
                f"{output_path} is not an earlier output of ours; it is left alone."
            )
        write_control_file(spark, marker_path, "")
    return output_path


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return _path_exists(spark, f"{folder}/_SUCCESS")


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write the ``_SUCCESS`` marker if missing, as on clusters configured not to write it."""
    if not is_committed(spark, folder):
        write_control_file(spark, f"{folder}/_SUCCESS", "")


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a file rather than a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def read_control_file(spark: SparkSession, file_path: str) -> str | None:
    """Return the contents of a small control file, or None if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_control_file(spark: SparkSession, file_path: str, text: str) -> None:
    """Create or overwrite a small control file with the given text."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="prizeledger-"))
    return spark_context.getCheckpointDir()


def _path_exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
