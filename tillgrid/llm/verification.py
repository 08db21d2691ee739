"""Verify near-duplicate candidates without enumerating all pairs in an LSH bucket.

Each candidate is first compared with its leader only, which resolves a large cluster of near-duplicates in linear
time. This leaves two groups per leader: matched (``tied``) and unmatched documents. Groups that still share a bucket
are then compared in tiles of bounded size, so no edge is missed, and each tile emits at most one edge per document.
Documents with too many unique shingles to reach the threshold are pruned before tiling. A large comparison, such as
one over all pages sharing a site's boilerplate, is first split into partitions with provably no edges between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.llm.components import connected_components
from tillgrid.llm.frames import prefilter_by_keys, prepare_for_skew_join, store
from tillgrid.llm.minhash import MinHash

# A tile holds two blocks of about this many shingles. A per-document overhead bounds the number of documents per block.
BLOCK_SHINGLES = 400_000
DOCUMENT_OVERHEAD = 400
# Split comparisons with more than this many blocks on both sides. This affects performance only, not results.
CROWDED_BLOCKS = 8
# Approximate maximum length of the group lists that are joined to a bucket's documents.
GROUPS_PER_LIST = 256


def verify_candidate_pairs(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return similar (``doc``, ``other``) pairs with the same connected components as all similar same-bucket pairs.

    ``candidates`` is a materialized table of ``doc``, ``leader``, ``buckets``, ``size``, ``shingles`` and ``signature``.
    """
    leader_matches = _match_to_leaders(candidates, minhash).withColumn(
        "tied", F.lit(True)
    )
    group = F.struct(
        "leader", F.coalesce("tied", F.col("doc") == F.col("leader")).alias("tied")
    )
    members = store(
        candidates.join(leader_matches, "doc", "left").select(
            "doc", group.alias("group"), "buckets", "size"
        )
    )
    leader_edges = members.filter(F.col("group.tied")).select(
        "doc", F.col("group.leader").alias("other")
    )

    unresolved = store(_filter_unresolved_buckets(members))
    if unresolved.isEmpty():
        return leader_edges
    candidates = store(
        prefilter_by_keys(candidates, unresolved)[0].drop("leader", "buckets")
    )
    visits = store(
        _assign_group_comparisons(
            unresolved.join(_count_unique_shingles(candidates), "doc", "left"), minhash
        )
    )
    tiles = _tiles(_split_large_comparisons(visits, candidates, minhash), candidates)
    schema = members.select("doc", F.col("doc").alias("other")).schema
    return leader_edges.union(
        tiles.groupBy("meeting", "tile").applyInArrow(
            lambda tile: _find_tile_edges(tile, minhash), schema
        )
    )


def _match_to_leaders(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    leaders = candidates.select(
        F.col("doc").alias("leader"),
        F.struct("size", "shingles", "signature").alias("its"),
    )
    agreement = F.size(
        F.filter(
            F.zip_with("signature", "its.signature", lambda a, b: a == b),
            lambda is_equal: is_equal,
        )
    )
    intersection_size = F.size(F.array_intersect("shingles", "its.shingles")).cast(
        "long"
    )
    return (
        candidates.filter(F.col("doc") != F.col("leader"))
        .join(leaders, "leader")
        .filter(
            (agreement >= minhash.min_agreement)
            & minhash.is_similar(intersection_size, F.col("size"), F.col("its.size"))
        )
        .select("doc")
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Drop the ``buckets`` that consist of a single matched group, and any members left without a bucket."""
    entries = members.select(
        "doc", "group", "size", F.explode("buckets").alias("bucket")
    )
    by_bucket = entries.select("bucket", "group").distinct().groupBy("bucket")
    buckets = by_bucket.agg(
        ((F.count("*") == 1) & F.bool_and("group.tied")).alias("settled")
    )
    unresolved = entries.join(
        prepare_for_skew_join(buckets.filter(~F.col("settled"))), "bucket", "left_semi"
    )
    return unresolved.groupBy("doc", "group", "size").agg(
        F.collect_list("bucket").alias("buckets")
    )


def _count_unique_shingles(candidates: DataFrame) -> DataFrame:
    """Count each candidate's shingles that occur in no other candidate."""
    # Aggregating on a hash of the key is faster than on the key itself. Documents whose hashes collide get no count.
    hashed_docs = candidates.withColumn("owner", F.xxhash64("doc"))
    by_shingle = hashed_docs.select(
        "owner", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("owner").alias("owner"), F.count("*").alias("holders")
    ).filter(F.col("holders") == 1)
    doc_lookup = (
        hashed_docs.groupBy("owner")
        .agg(F.min("doc").alias("doc"), F.count("*").alias("keys"))
        .filter(F.col("keys") == 1)
    )
    return (
        unique_shingles.groupBy("owner")
        .agg(F.count("*").alias("private"))
        .join(doc_lookup, "owner")
        .select("doc", "private")
    )


def _assign_group_comparisons(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign each document to its comparisons (``meeting``), between two groups or within one unmatched group.

    A document sees the same group in many of its buckets, so the group lists are deduplicated before being exploded.
    A group always hashes to the same shard (``lane``), and there are enough shards to keep every list short.
    """
    shared_count = F.col("size") - F.zeroifnull("private")

    def could_match(other_size: Column) -> Column:
        return minhash.is_similar(shared_count, F.col("size"), other_size)

    entries = (
        store(members.filter(could_match(shared_count)))
        .withColumn("bucket", F.explode("buckets"))
        .drop("buckets")
    )
    aggregations = F.min("size").alias("smallest"), F.count("*").alias("entries")
    group_stats = store(entries.groupBy("bucket", "group").agg(*aggregations))
    num_shards = (
        group_stats.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
    ) // GROUPS_PER_LIST + 1
    group_lists = group_stats.groupBy(
        "bucket", F.pmod(F.xxhash64("group"), F.lit(num_shards)).alias("lane")
    ).agg(F.collect_list(F.struct("group", "smallest", "entries")).alias("present"))

    def should_compare(other: Column) -> Column:
        has_unmatched_peers = ~F.col("group.tied") & (other["entries"] > 1)
        return ((other["group"] != F.col("group")) | has_unmatched_peers) & could_match(
            other["smallest"]
        )

    return (
        entries.join(prepare_for_skew_join(group_lists), "bucket")
        .withColumn("others", F.filter("present", should_compare)["group"])
        .groupBy("doc", "group", "size", "lane")
        .agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))
        .withColumn("other", F.explode("others"))
        .select(
            "doc",
            F.sort_array(F.array("group", "other")).alias("meeting"),
            (F.col("group") <= F.col("other")).alias("in_first"),
            (F.col("group") >= F.col("other")).alias("in_second"),
            "group.tied",
            "size",
        )
    )


def _compute_block_dimensions(visits: DataFrame) -> DataFrame:
    """Count the ``rows`` and ``columns`` of blocks per comparison, dropping those with an empty side or one document."""

    def count_blocks(side: str) -> Column:
        weight = F.least(F.col("size") + DOCUMENT_OVERHEAD, F.lit(BLOCK_SHINGLES))
        return F.ceil(F.sum(F.when(F.col(side), weight)) / BLOCK_SHINGLES)

    block_counts = count_blocks("in_first").alias("rows"), count_blocks(
        "in_second"
    ).alias("columns")
    dimensions = visits.groupBy("meeting").agg(
        *block_counts, F.count("*").alias("visitors")
    )
    return dimensions.filter(F.col("visitors") > 1).drop("visitors").dropna()


def _split_large_comparisons(
    visits: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Split each large comparison into one per connected component of documents linked by rare shingles."""
    large_comparisons = store(
        _compute_block_dimensions(visits)
        .filter(F.least("rows", "columns") > CROWDED_BLOCKS)
        .select("meeting")
    )
    if large_comparisons.isEmpty():
        return visits
    docs = candidates.join(
        visits.join(large_comparisons, "meeting", "left_semi"), "doc", "left_semi"
    )
    components = connected_components(
        _link_by_rare_shingles(docs, minhash)
    ).withColumnRenamed("node", "doc")
    labeled = visits.join(
        large_comparisons.withColumn("crowded", F.lit(True)), "meeting", "left"
    ).join(components, "doc", "left")
    component_id = F.when(F.col("crowded"), F.coalesce("root", "doc")).alias("part")
    return store(
        labeled.withColumn("meeting", F.struct("meeting", component_id)).select(
            *visits.columns
        )
    )


def _link_by_rare_shingles(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """For each shingle in a document's prefix, link the document to the smallest ``doc`` with it in its own prefix.

    The prefix is a set's rarest shingles, one more than it can fail to share with a similar set. The rarest shingle
    common to two similar sets is therefore in both prefixes (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006).
    """
    doc_shingles = docs.select("doc", "size", F.explode("shingles").alias("shingle"))
    with_frequency = doc_shingles.join(
        prepare_for_skew_join(doc_shingles.groupBy("shingle").count()), "shingle"
    )
    rarity_rank = (
        F.row_number().over(Window.partitionBy("doc").orderBy("count", "shingle")) - 1
    )
    # A shingle is in the prefix if the set would still be similar to itself with all rarer shingles removed.
    ranked = with_frequency.withColumn("rest", F.col("size") - rarity_rank)
    in_prefix = minhash.is_similar(F.col("rest"), F.col("size"), F.col("rest"))
    prefixes = store(
        ranked.filter(in_prefix & (F.col("count") > 1)).select("doc", "shingle")
    )
    first_docs = prepare_for_skew_join(
        prefixes.groupBy("shingle").agg(F.min("doc").alias("first"))
    )
    return prefixes.join(first_docs, "shingle").select("doc", "first").distinct()


def _tiles(visits: DataFrame, candidates: DataFrame) -> DataFrame:
    """Split both sides of each comparison into blocks, and replicate each document to one ``tile`` per opposite block."""
    in_first = F.col("in_first")
    own_block = F.col("own")
    opposite_block = F.col("opposite")
    num_own_blocks = F.when(in_first, F.col("rows")).otherwise(F.col("columns"))
    num_opposite_blocks = F.when(in_first, F.col("columns")).otherwise(F.col("rows"))
    # Within one group, only the tiles on and above the diagonal are needed.
    is_row = in_first & (~F.col("in_second") | (own_block <= opposite_block))
    is_column = F.col("in_second") & (~in_first | (own_block >= opposite_block))
    return (
        visits.join(prepare_for_skew_join(_compute_block_dimensions(visits)), "meeting")
        .join(candidates.select("doc", "shingles", "signature"), "doc")
        .withColumn("own", F.pmod(F.xxhash64("doc"), num_own_blocks))
        .withColumn(
            "opposite", F.explode(F.sequence(F.lit(0), num_opposite_blocks - 1))
        )
        .withColumn(
            "tile",
            F.when(is_row, F.array(own_block, opposite_block)).otherwise(
                F.array(opposite_block, own_block)
            ),
        )
        .withColumns({"is_row": is_row, "is_column": is_column})
        .select(
            "meeting",
            "tile",
            "doc",
            "is_row",
            "is_column",
            "tied",
            "size",
            "shingles",
            "signature",
        )
    )


def _find_tile_edges(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Compare the tile's rows with its columns, by signature and then by shingle set, skipping connected pairs.

    Returns a spanning forest of directly compared pairs, so each edge can be verified independently.
    """
    is_row, is_column, matches_leader, sizes = (
        tile[name].to_numpy() for name in ("is_row", "is_column", "tied", "size")
    )
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    encoded = tile["shingles"].combine_chunks().flatten().dictionary_encode()
    shingle_sets = np.split(encoded.indices.to_numpy(), sizes.cumsum()[:-1])

    positions = np.arange(len(tile))
    roots = positions.copy()
    for side_mask in is_row & matches_leader, is_column & matches_leader:
        roots[side_mask] = side_mask.argmax()
    edges = []
    shingle_mask = np.zeros(len(encoded.dictionary), bool)
    for row in np.flatnonzero(is_row):
        others = np.flatnonzero(
            is_column & (roots != roots[row]) & (~is_row | (positions > row))
        )
        others = others[
            np.count_nonzero(signatures[others] == signatures[row], axis=1)
            >= minhash.min_agreement
        ]
        if len(others):
            shingle_mask[shingle_sets[row]] = True
            hits = shingle_mask.take(
                np.concatenate([shingle_sets[other] for other in others.tolist()])
            )
            shingle_mask[shingle_sets[row]] = False
            intersection_sizes = np.add.reduceat(
                hits, sizes[others].cumsum() - sizes[others], dtype=np.int64
            )
            if len(
                matches := others[
                    minhash.is_similar(intersection_sizes, sizes[row], sizes[others])
                ]
            ):
                matched_roots, first_indices = np.unique(
                    roots[matches], return_index=True
                )
                edges += [(other, row) for other in matches[first_indices]]
                roots[np.isin(roots, matched_roots)] = roots[row]
    doc_indices, other_indices = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {"doc": tile["doc"].take(doc_indices), "other": tile["doc"].take(other_indices)}
    )
