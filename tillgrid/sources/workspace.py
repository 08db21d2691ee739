"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillgrid.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tillgrid-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder that exists for the lifetime of the application."""
    return files.make_temporary_folder(spark, shared_folder(spark), "tillgrid")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a new scratch folder."""
    return output or create_scratch_folder(spark)


def materialize(table: DataFrame) -> DataFrame:
    """Compute a result once and read it back from Parquet.

    This also prepares an aggregate for use as a lookup table. The planner learns whether it is small enough to
    broadcast, and if not, can apply skew join optimization, which it cannot do directly on top of an aggregation.
    """
    spark = table.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def materialize_with_metrics(
    table: DataFrame, *metrics: Column, columns: Sequence[str] = ("*",)
) -> tuple[DataFrame, list]:
    """Materialize ``columns`` and also return the values of the aggregate ``metrics`` over ``table``.

    The write tasks collect the metrics, so no extra scan is needed and a retried task is counted only once.
    """
    observation = Observation()
    aliased_metrics = (
        metric.alias(f"measure_{index}") for index, metric in enumerate(metrics)
    )
    return materialize(
        table.observe(observation, *aliased_metrics).select(*columns)
    ), list(observation.get.values())


def kept(table: DataFrame, path: str) -> DataFrame:
    """Materialize ``table`` at ``path`` unless it exists. The path identifies the result, so later runs reuse it."""
    files.create_folder_if_absent(table.sparkSession, path, table.write.parquet)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def checkpoint(table: DataFrame) -> DataFrame:
    """Compute a summary once and truncate its lineage. Cheaper than ``materialize`` for small results."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist ``table`` on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as a report or a list of months."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
