"""Group near-duplicate documents with MinHash LSH.

1. Texts are sketched and deduplicated by shingle set, keeping the first document as the representative.
2. Sets that match in any signature band share an LSH bucket and become candidates.
3. Candidate pairs are verified on their signatures and full sets of shingle hashes (``verification``).
4. The few remaining edges are rechecked on the raw shingles, so a hash collision cannot link two documents.
5. The large-star/small-star algorithm computes connected components from the edges (``components``).

Every step is materialised to shared storage. Nothing that scales with the corpus is collected or broadcast.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.llm.components import connected_components
from tillgrid.llm.frames import (
    annotate,
    select_keyed_texts,
    pack_rows,
    prefilter_by_keys,
    prepare_for_skew_join,
    store,
    with_findings,
)
from tillgrid.llm.minhash import MinHash
from tillgrid.llm.verification import verify_candidate_pairs
from tillgrid.llm.words import WHITESPACE
from tillgrid.session import log
from tillgrid.sizing import max_tasks

DEFAULT_MINHASH = MinHash()
# An original text must contain this many leading characters of the current text's first line.
PREFIX_CHARACTERS = 32
# Maximum number of seeds to try. This many consecutive hash collisions cannot be chance, so the search fails.
MAX_SEEDS = 4


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = DEFAULT_MINHASH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept`` flag.

    Texts are split into words on ASCII whitespace, and only A-Z are lowercased. Null texts and texts without words
    never match and are always kept. Long texts are not truncated, and the similarity threshold is inclusive.
    Rows with the same id and text get the same result. Other rows with a duplicate or null id are separate documents,
    ordered by text hash, with null ids last. Other columns are ignored. Empty input produces empty output.
    """
    return _find_component_roots(
        select_keyed_texts(docs, id_column, text_column), minhash
    ).select(
        F.col("doc.id").alias(id_column),
        "n_shingles",
        F.col("root.id").alias("component_id"),
        (F.col("doc") == F.col("root")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = DEFAULT_MINHASH,
    id_column: str = "doc_id",
    text_column: str = "text",
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep the first document of each near-duplicate group, with all its columns. Duplicate rows are kept once.

    Groups are defined as in ``find_near_duplicate_groups``. Line deduplication can shorten a near duplicate until it
    no longer matches. If the original documents are passed as ``uncut``, two documents are linked when either version
    of one is similar to either version of the other. An original text is used only if its id maps to a single text
    in both inputs and it contains the prefix of the current text.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    if uncut is None:
        roots = _find_component_roots(texts, minhash)
        doc_keys = roots.select("doc")
        non_roots = roots.filter(F.col("doc") != F.col("root")).select("doc")
    else:
        original_texts = store(
            _get_original_texts(
                texts, select_keyed_texts(uncut, id_column, text_column)
            )
        )
        roots = store(
            _find_component_roots(
                _with_version(texts, 0).union(_with_version(original_texts, 1)), minhash
            )
        )
        doc, root = (
            F.col(name).dropFields("version").alias(name) for name in ("doc", "root")
        )
        doc_keys = roots.filter(F.col("doc.version") == 0).select(doc)
        non_roots = connected_components(roots.select(doc, root)).select(
            F.col("node").alias("doc")
        )
    repeated = (
        doc_keys.groupBy("doc")
        .count()
        .filter(F.col("count") > 1)
        .select("doc", F.lit(False).alias("is_later"))
    )
    duplicates = store(repeated.union(non_roots.withColumn("is_later", F.lit(True))))
    candidates, unaffected = prefilter_by_keys(
        pack_rows(docs, id_column, text_column), duplicates
    )
    deduped = candidates.join(
        duplicates.filter("is_later").hint("shuffle_hash"), "doc", "left_anti"
    ).dropDuplicates(["doc"])
    return deduped.union(unaffected).select("row.*")


def _with_version(texts: DataFrame, version: int) -> DataFrame:
    return texts.withColumn("doc", F.col("doc").withField("version", F.lit(version)))


def _get_original_texts(texts: DataFrame, uncut: DataFrame) -> DataFrame:
    """Return the current ``doc`` key and the original ``text`` of each document whose text has changed."""

    def filter_unambiguous_ids(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        digest_aggs = F.min("doc.digest").alias("digest"), F.max("doc.digest").alias(
            "last_digest"
        )
        by_id = df.groupBy("doc.anonymous", "doc.id").agg(*digest_aggs, *extra_aggs)
        unambiguous = by_id.filter(F.col("digest") == F.col("last_digest"))
        return unambiguous.withColumn("doc", F.struct("anonymous", "id", "digest"))

    prefix = F.substring_index(
        F.left(F.ltrim("text", F.lit(WHITESPACE)), F.lit(PREFIX_CHARACTERS)), "\n", 1
    )
    current = filter_unambiguous_ids(
        texts.select("doc", prefix.alias("opening")), F.min("opening").alias("opening")
    )
    joined = current.select("id", F.col("doc").alias("now"), "opening").join(
        filter_unambiguous_ids(uncut.select("doc")), "id"
    )
    changed = store(
        joined.filter(F.col("doc") != F.col("now")).select("doc", "now", "opening")
    )
    matched = with_findings(uncut, changed).filter(
        F.col("text").contains(F.col("opening"))
    )
    return matched.select(F.col("now").alias("doc"), "text")


def _find_component_roots(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``doc``, ``n_shingles`` and ``root`` (the first document in its connected component).

    A false positive edge may have caused valid edges to be skipped as redundant, so dropping it is not enough.
    The whole search is retried with a new seed instead.
    """
    for seed in range(minhash.seed, minhash.seed + MAX_SEEDS):
        if (
            roots := _try_find_component_roots(texts, replace(minhash, seed=seed))
        ) is not None:
            return roots
        log.warning("different shingles have the same hash under seed %d", seed)
    raise RuntimeError(
        f"shingle hashes collided under {MAX_SEEDS} seeds from {minhash.seed}; choose another"
    )


def _try_find_component_roots(texts: DataFrame, minhash: MinHash) -> DataFrame | None:
    schema = "n_shingles long, set_digest binary, buckets array<long>"
    with_digest = texts.withColumn("text_digest", F.unhex(F.sha2("text", 256)))
    sketches = store(
        annotate(with_digest, F.col("text"), minhash.sketch, schema).drop("text")
    )
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    first_doc_aggs = F.min("doc").alias("doc"), F.min_by("text_digest", "doc").alias(
        "first_digest"
    )
    unique_sets = store(
        non_empty.groupBy("set_digest").agg(
            *first_doc_aggs, F.first("buckets").alias("buckets")
        )
    )

    # Shingle sets are larger than their texts and only needed for candidates, so recompute them for those rows.
    candidate_texts = with_findings(
        texts, store(_assign_leaders(_find_docs_sharing_buckets(unique_sets)))
    )
    schema = "size long, shingles array<long>, signature array<int>"
    candidates = store(
        annotate(
            candidate_texts.dropDuplicates(["doc"]),
            F.col("text"),
            minhash.evidence,
            schema,
        ).drop("text")
    )

    edges = store(
        verify_candidate_pairs(candidates, minhash)
        .filter(F.col("doc") != F.col("other"))
        .distinct()
    )
    if not _verify_links(
        edges.union(_link_inexact_copies(non_empty, unique_sets)), texts, minhash
    ):
        return None
    components = connected_components(edges).withColumnRenamed("node", "doc")
    set_roots = unique_sets.join(components, "doc", "left").select(
        "set_digest", F.coalesce("root", "doc").alias("root")
    )
    with_roots = sketches.join(set_roots, "set_digest", "left")
    return with_roots.select(
        "doc", "n_shingles", F.coalesce("root", "doc").alias("root")
    )


def _link_inexact_copies(sketches: DataFrame, unique_sets: DataFrame) -> DataFrame:
    """Return an edge for each text with the same shingle hashes as its representative but a different SHA-256."""
    distinct = sketches.groupBy("set_digest", "text_digest").agg(
        F.min("doc").alias("doc")
    )
    paired = distinct.join(
        unique_sets.select("set_digest", "first_digest", F.col("doc").alias("other")),
        "set_digest",
    )
    return paired.filter(F.col("text_digest") != F.col("first_digest")).select(
        "doc", "other"
    )


def _verify_links(edges: DataFrame, texts: DataFrame, minhash: MinHash) -> bool:
    """Return whether all ``edges`` connect texts with similar raw shingles. Only the linked texts are shuffled.

    The joins are salted with ``lane`` to avoid skew. Each text is replicated to the salt values of its edges, so
    the edges of a high-degree document are spread across many tasks.
    """
    edges = store(
        edges.withColumn(
            "lane",
            F.pmod(F.xxhash64("doc", "other"), F.lit(max_tasks(edges.sparkSession))),
        )
    )
    endpoints = edges.select(F.explode(F.array("doc", "other")).alias("doc"), "lane")
    linked_texts = with_findings(
        texts, store(endpoints.groupBy("doc").agg(F.collect_set("lane").alias("lanes")))
    )
    salted = store(linked_texts.dropDuplicates(["doc"])).select(
        "doc", F.explode("lanes").alias("lane"), "text"
    )
    left = salted.hint("shuffle_hash")
    right = salted.toDF("other", "lane", "other_text").hint("shuffle_hash")
    pairs = edges.join(left, ["doc", "lane"]).join(right, ["other", "lane"])

    def is_similar_pair(pair: list[str]) -> tuple[bool]:
        return (minhash.are_similar_in_words(*pair),)

    checked = annotate(
        pairs, F.array("text", "other_text"), is_similar_pair, "holds boolean"
    )
    return store(checked.filter(~F.col("holds")).select("doc", "other")).isEmpty()


def _find_docs_sharing_buckets(unique_sets: DataFrame) -> DataFrame:
    """Return documents with their shared ``buckets`` and those buckets' total size (``company``), a centrality score."""
    doc_buckets = unique_sets.select("doc", F.explode("buckets").alias("bucket"))
    shared_buckets = prepare_for_skew_join(
        doc_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    by_document = doc_buckets.join(
        shared_buckets.hint("shuffle_hash"), "bucket"
    ).groupBy("doc")
    return store(
        by_document.agg(
            F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets")
        )
    )


def _assign_leaders(candidates: DataFrame) -> DataFrame:
    """Assign each document a ``leader``: the most central document in any of its buckets, possibly itself."""
    doc_buckets = candidates.select(
        "doc", "company", F.explode("buckets").alias("bucket")
    )
    leaders = prepare_for_skew_join(
        doc_buckets.groupBy("bucket").agg(
            F.max(F.struct("company", "doc")).alias("head")
        )
    )
    by_document = doc_buckets.join(leaders, "bucket").groupBy("doc")
    return by_document.agg(
        F.max("head")["doc"].alias("leader"), F.collect_list("bucket").alias("buckets")
    )
