"""Shared DataFrame helpers for the text operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillgrid.functions.columns import named
from tillgrid.session import with_settings
from tillgrid.sizing import max_tasks
from tillgrid.sources.files import create_folder_if_absent
from tillgrid.sources.workspace import materialize

# UDF results are yielded after roughly this many input bytes, regardless of the Arrow batch size.
SLICE_BYTES = 1 << 20
# Bloom filter limits for ``prefilter_by_keys``: the maximum number of 64-bit blocks, and of keys per block.
SIEVE_CELLS = 1 << 19
KEYS_PER_CELL = 16

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: each task holds several off-heap copies of a batch, and the UDFs gain nothing from large ones.
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 * SLICE_BYTES,
}


def sanitize_text(name: str) -> Column:
    """Cast column ``name`` to a UDF-safe string, replacing null with the empty string and repairing invalid UTF-8."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def constant(value: list | dict, kind: str) -> Column:
    """Build a nested literal of Spark type ``kind``. The JSON is parsed only once, at planning time."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def annotate(
    rows: DataFrame, input_col: Column, func: Callable[[Any], tuple], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each value of ``input_col``.

    Only ``input_col`` is sent to Python, in Arrow batches. Existing columns with the same names are replaced.
    """
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slice_len = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), slice_len):
                yield pa.array(
                    [
                        func(value)
                        for value in batch.slice(start, slice_len).to_pylist()
                    ],
                    arrow_type,
                )

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from re-running it for a filter.
    results = F.arrow_udf(process_batches, result_type).asNondeterministic()(input_col)
    struct_name = result_type.names[0]
    return rows.withColumn(struct_name, results).withColumns(
        {name: F.col(struct_name)[name] for name in result_type.names}
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a sortable document key from the id (nulls last) and text hash, so that ids may be duplicated or null."""
    doc_id = named(id_column)
    return F.struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("id"),
        F.xxhash64(named(text_column)).alias("digest"),
    )


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only the ``doc`` key and ``text``, so that input columns cannot collide with intermediate ones."""
    return docs.select(
        document_key(id_column, text_column).alias("doc"),
        sanitize_text(text_column).alias("text"),
    )


def pack_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each row's ``doc`` key, with all original columns nested in a ``row`` struct."""
    return docs.select(
        document_key(id_column, text_column).alias("doc"), F.struct("*").alias("row")
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates, whose ``doc`` may be in the materialized ``keys``, and definite non-matches.

    Only the candidates need to be shuffled for a join. Membership is tested with a broadcast Bloom filter of bounded
    size. If the key count exceeds its capacity, all rows are returned as candidates.
    """
    n_keys = keys.count()
    if n_keys > SIEVE_CELLS * KEYS_PER_CELL:
        return rows, rows.where(F.lit(False))
    block_idx = F.pmod(
        F.shiftright("doc_hash", 18), F.lit(min(SIEVE_CELLS, n_keys // 4 + 1))
    )
    hash_bits = (
        F.expr(f"shiftleft(1L, int(shiftright(doc_hash, {shift}) & 63))")
        for shift in (0, 6, 12)
    )
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), hash_bits)
    bloom_df = (
        keys.select(F.xxhash64("doc").alias("doc_hash"))
        .groupBy(block_idx)
        .agg(F.bit_or(bitmask))
        .toDF("cell", "cell_bits")
    )
    probed_df = rows.withColumn("doc_hash", F.xxhash64("doc")).join(
        F.broadcast(bloom_df), block_idx == F.col("cell"), "left"
    )
    is_candidate = F.coalesce("cell_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
    return probed_df.where(is_candidate).select(rows.columns), probed_df.where(
        ~is_candidate
    ).select(rows.columns)


def with_findings(
    rows: DataFrame, findings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the materialized ``findings`` to ``rows`` on ``doc``, prefiltering so most unmatched rows skip the shuffle.

    Findings grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the text.
    """
    candidates_df, unmatched_df = prefilter_by_keys(rows, findings)
    joined_df = candidates_df.join(findings.hint("shuffle_hash"), "doc", how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def pack_and_join_findings(
    docs: DataFrame, findings: DataFrame, id_column: str, text_column: str, how: str
) -> DataFrame:
    """Pack ``docs`` with ``pack_rows``, then join ``findings`` using ``with_findings``."""
    return with_findings(pack_rows(docs, id_column, text_column), findings, how)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping keys, so that AQE can split skewed partitions.

    AQE only splits a join when both sides come directly from a shuffle. Coalescing discards the aggregate's known
    output partitioning, at the cost of one extra shuffle of its few rows.
    """
    return aggregated_df.coalesce(max(2, max_tasks(aggregated_df.sparkSession)))


def store(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result in the shared folder, clean up its shuffle files, and read it back."""
    with with_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows)


def store_if_absent(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``store``, but write atomically to ``path`` and skip ``build`` if the path already exists."""
    with with_settings(spark, _MATERIALIZE_CONF):
        create_folder_if_absent(
            spark, path, lambda staging_path: build().write.parquet(staging_path)
        )
    return spark.read.parquet(path)
