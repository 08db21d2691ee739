"""File listing helpers for detecting new files from metadata alone and passing only those paths to a reader."""

from __future__ import annotations

import re
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.session import with_settings
from tillgrid.sizing import max_tasks

FILE = "file"
# A file that differs from a known file in any of these columns is treated as new.
FILE_KEY = [FILE, "length", "modified"]


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark lists many folders per task instead of starting one task per folder."""
    return with_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": max_tasks(spark)},
    )


def file_key() -> list[Column]:
    """Return the ``FILE_KEY`` columns of each row's source file."""
    fields = "file_path", "file_size", "file_modification_time"
    return [
        F.col(f"_metadata.{field}").alias(name)
        for field, name in zip(fields, FILE_KEY, strict=True)
    ]


def list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return the ``FILE_KEY`` of every non-hidden, non-empty file under ``paths`` without opening any."""
    with batched_listing(spark):
        return (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
            .select(*file_key())
        )


def exact_path(file: str) -> str:
    """URL-decode a listed ``file`` path and escape its glob characters so that a reader matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file))


def collect_paths(files_df: DataFrame) -> list[str]:
    """Collect the listed paths to the driver. They use less memory than the file index Spark keeps to plan any read."""
    return sorted(map(exact_path, files_df.select(FILE).toArrow()[FILE].to_pylist()))
