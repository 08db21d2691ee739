"""Approximate nearest neighbour search by Euclidean distance, using random rotation and one-bit quantisation.

Every query is compared with the code of every indexed row. Rows are selected for exact re-ranking by error bounds
rather than a fixed candidate count. Re-ranking runs in the task that holds the rows, which emits only its local top k
per query. Small query sets are broadcast, so the index is not shuffled. Large query sets are cogrouped with the index
in tiles of bounded size, each pairing a query block with an index shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.functions.columns import named
from tillgrid.llm.bit_codes import QuantisedVectors, Quantiser, TopKSearch
from tillgrid.llm.frames import store
from tillgrid.operators.ranking import top_n_per_group

# Maximum size of a broadcast query set, and approximate size of each side of a tile. Does not affect error bounds.
BLOCK_BYTES = 32 << 20
QUERIES_PER_BATCH = 1024
ROWS_PER_BATCH = 128

_RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A materialised table of each ``id``, ``vector`` and quantised code, plus the ``quantiser`` that encoded them."""

    rows: DataFrame
    quantiser: Quantiser


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_rows: int = 1_000,
    seed: int = 0,
) -> VectorIndex:
    """Build a vector index. Only the centre is fitted, as the median of the ``sample_rows`` with the lowest id hashes.

    Ids must be integers. Rows are skipped if the id is null, or if the vector is null, empty, all zeros, or contains
    a null, NaN or infinite value. Vectors may have different dimensions. Other columns are ignored.
    """
    valid = _filter_valid_vectors(vectors, id_column, vector_column)
    sample = valid.orderBy(F.xxhash64("id"), "vector").limit(sample_rows).toArrow()
    quantiser = Quantiser(
        {
            dim: np.median(matrix, axis=0)
            for dim, _, matrix in _group_by_dimension(sample)
        },
        seed,
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows, matrix in _group_by_dimension(pa.table(batch)):
                bits, radius, alignment = quantiser.encode(matrix)
                columns = [
                    *rows.columns,
                    pa.array(map(bytes, bits), pa.binary()),
                    radius,
                    alignment,
                ]
                yield from pa.table(
                    columns, [*rows.column_names, *QuantisedVectors._fields]
                ).to_batches()

    schema = (
        valid.schema.toNullable()
        .add("bits", "binary")
        .add("radius", "double")
        .add("alignment", "float")
    )
    # `slot` is a unique sharding key, so rows are distributed evenly across tiles even when many are duplicates.
    encoded = valid.mapInArrow(encode_batches, schema).withColumn(
        "slot", F.monotonically_increasing_id()
    )
    return VectorIndex(store(encoded), quantiser)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 10,
    error_factor: float = 2.5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the ``count`` nearest neighbours per ``query_id``: one-based ``rank``, ``vec_id`` and distance ``score``.

    Scores are exact, in double precision, and ties are broken by the smaller id. A true neighbour is missed only if
    its distance estimate is off by more than ``error_factor`` standard deviations (under 1% of the time by default).
    Pass ``math.inf`` for an exact search, which provides the ground truth for ``recall``.

    Candidates are all indexed rows with the query's dimension, excluding those with the query's id. Duplicate index
    rows are returned separately. Queries that ``build_index`` would skip return no rows. If several queries share an
    id, the lexicographically smallest vector is used.
    """
    if count < 1 or not error_factor >= 0:
        raise ValueError(
            "count must be positive, and error_factor must not be negative"
        )
    valid_queries = store(
        _filter_valid_vectors(queries, id_column, vector_column)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    quantiser = index.quantiser
    num_blocks = _compute_num_blocks(valid_queries, count)

    def search(
        block: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _search_shard(block, batches, quantiser, count, error_factor)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            search(block, shard.to_batches()), _RESULT_ARROW_SCHEMA
        )

    if num_blocks == 1:
        query_block = valid_queries.toArrow()
        candidates = index.rows.mapInArrow(
            lambda batches: search(query_block, batches), _RESULT_SCHEMA
        )
    else:
        num_shards = _compute_num_blocks(index.rows)
        left = _group_by_tile(
            valid_queries,
            block=_hash_bucket(num_blocks, "id"),
            shard=_explode_buckets(num_shards),
        )
        right = _group_by_tile(
            index.rows,
            block=_explode_buckets(num_blocks),
            shard=_hash_bucket(num_shards, "slot"),
        )
        candidates = left.cogroup(right).applyInArrow(search_tile, _RESULT_SCHEMA)
    ranked = top_n_per_group(
        candidates, ["query_id"], [F.col("score"), F.col("vec_id")], count, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours present in ``retrieved``, or 1.0 if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits = ground_truth.join(
        retrieved.select(join_keys).distinct().withColumn("hit", F.lit(1)),
        join_keys,
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        named(id_column).cast("long").alias("id"), named(vector_column).alias("vector")
    )
    if dict(vectors.dtypes)["vector"] != "array<float>":
        vectors = vectors.withColumn("vector", F.col("vector").cast("array<double>"))
    # Spark orders NaN above all other values, so the infinity check below also rejects NaN.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    has_no_nulls = F.forall("vector", lambda x: x.isNotNull())
    return vectors.filter(
        F.col("id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )


def _compute_num_blocks(vectors: DataFrame, num_neighbours: int = 1) -> int:
    """Return the number of blocks needed to hold the vectors and their neighbour results, at 8 bytes per value."""
    num_values = vectors.agg(F.sum(F.size("vector") + 3 * num_neighbours)).first()[0]
    return math.ceil(8 * (num_values or 1) / BLOCK_BYTES)


def _hash_bucket(num_buckets: int, key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _group_by_tile(df: DataFrame, block: Column, shard: Column):
    return (
        df.withColumn("block", block)
        .withColumn("shard", shard)
        .groupBy("block", "shard")
    )


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """Yield each vector dimension with its rows and their vectors as a matrix."""
    dims = table["vector"].combine_chunks().value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        rows = table.filter(dims == dim)
        yield dim, rows, rows["vector"].combine_chunks().flatten().to_numpy().reshape(
            -1, dim
        )


def _search_shard(
    queries: pa.Table,
    batches: Iterable[pa.RecordBatch],
    quantiser: Quantiser,
    count: int,
    error_factor: float,
) -> Iterator[pa.RecordBatch]:
    """Scan one index shard in batches and yield the top ``count`` neighbours of each query in the block."""
    searches_by_dim = {}
    for dim, rows, matrix in _group_by_dimension(queries):
        ids, chunks = rows["id"].to_numpy(), _make_slices(len(rows), QUERIES_PER_BATCH)
        searches_by_dim[dim] = [
            TopKSearch(quantiser, ids[chunk], matrix[chunk], count, error_factor)
            for chunk in chunks
        ]
    for batch in batches:
        for dim, rows, matrix in _group_by_dimension(pa.table(batch)):
            bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(
                len(rows), -1
            )
            ids, radius, alignment = (
                rows[name].to_numpy() for name in ("id", "radius", "alignment")
            )
            for search in searches_by_dim.get(dim, ()):
                for chunk in _make_slices(len(rows), ROWS_PER_BATCH):
                    search.scan(
                        ids[chunk],
                        matrix[chunk],
                        QuantisedVectors(bits[chunk], radius[chunk], alignment[chunk]),
                    )
    for searches in searches_by_dim.values():
        for search in searches:
            yield pa.record_batch(list(search.neighbours()), _RESULT_ARROW_SCHEMA)


def _make_slices(size: int, step: int) -> list[slice]:
    return [slice(start, start + step) for start in range(0, size, step)]
