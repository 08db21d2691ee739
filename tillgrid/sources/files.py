"""Helpers for small files and folders on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Parquet readers ignore folders whose names start with an underscore.
STAGING_FOLDER = "_drafts"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified absolute path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the non-hidden entries in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_latest_file(spark: SparkSession, folder: str) -> str | None:
    """Return the contents of the last numbered file in ``folder`` in name order, or None if there is none."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/[0-9]*")
    sorted_statuses = file_system.globStatus(pattern)
    return (
        read_text(spark, sorted_statuses[-1].getPath().toString())
        if sorted_statuses
        else None
    )


def fingerprint(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """Return a hash of ``settings`` and the metadata of the files under ``paths``, without opening them.

    The hash changes when a file is added, deleted or rewritten.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    listing_hash = listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return sha256(repr((listing_hash, settings)).encode()).hexdigest()[:32]


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create the file ``path`` containing ``text``. An existing file is never overwritten."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    staging_path = f"{hadoop_path.getParent().toString()}/.{uuid4().hex}"
    stream = file_system.create(_resolve_hadoop_path(spark, staging_path)[1], False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, staging_path, path)


def create_folder_if_absent(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """If the folder ``path`` does not exist, call ``write`` on a staging folder and then rename that to ``path``."""
    if not exists(spark, path):
        staging_path = f"{path.rpartition('/')[0]}/{STAGING_FOLDER}/{uuid4().hex}"
        write(staging_path)
        move(spark, staging_path, path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path
