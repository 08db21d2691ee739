"""Queries that run the text operators with production settings on full tables in the ``tables`` directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.llm.chat import rotate_perspectives
from tillgrid.llm.conversation_repair import repair_conversations
from tillgrid.llm.decontamination import find_contamination, search_benchmark
from tillgrid.llm.filter_audit import audit_filters, evaluate_standard_filters
from tillgrid.llm.language import fit_language_model, identify_languages
from tillgrid.llm.licenses import scan_licenses
from tillgrid.llm.line_dedup import remove_repeated_runs
from tillgrid.llm.minhash import MinHash
from tillgrid.llm.near_duplicates import find_near_duplicate_groups
from tillgrid.llm.neighbours import build_index, find_nearest_neighbours
from tillgrid.llm.pieces import encode_pieces
from tillgrid.llm.quality_classifier import fit_quality_network, score_quality
from tillgrid.llm.quality_rules import BASE_COUNT_COLUMNS, evaluate_quality
from tillgrid.llm.urls import ALLOW, BLOCK, classify_urls, mine_rules
from tillgrid.sizing import repartition_across_cores
from tillgrid.sources.tables import read_table

# Manually maintained allow/block list, keyed by host and path prefix.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_across_cores(read_table(spark, tables, "documents"))


def piece_checksum_columns() -> list[Column]:
    """Return the token count and checksum columns used to compare ``encode_pieces`` round trips."""
    return [
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def sentencepiece_round_trip(
    spark: SparkSession, tables: str, model_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning both checksums and the number of source bytes its pieces span."""
    encoded = encode_pieces(read_documents(spark, tables), model_file, round_trip=True)
    spanned_bytes = F.try_element_at("piece_ends", F.lit(-1)) - F.get("piece_starts", 0)
    return encoded.select(
        "doc_id",
        *piece_checksum_columns(),
        F.zeroifnull(spanned_bytes).cast("long").alias("spanned_bytes"),
    )


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Detect each document's license and list the positions of matched license texts and notices."""
    scanned = scan_licenses(read_documents(spark, tables))
    return scanned.select("doc_id", "license", "terms", "coverage", "matches")


def chat_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Render each conversation once per speaker, with that speaker as the assistant, and mark the training spans."""
    return rotate_perspectives(read_table(spark, tables, "conversations"))


def repaired_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Repair each conversation with minimum-cost edits, returning the new turns, the faults and the edit script."""
    return repair_conversations(read_table(spark, tables, "conversations"))


def url_verdicts(
    spark: SparkSession, tables: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to rules mined from labelled URLs.

    ``labelled`` has the columns ``url`` and ``blocked``, and defaults to the ``url_labels`` table.
    """
    rules = mine_rules(
        read_table(spark, tables, "url_labels") if labelled is None else labelled
    )
    classified = classify_urls(
        read_table(spark, tables, "pages").select("page_id", "url"), URL_RULES, rules
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different parameters."""
    return find_contamination(
        read_documents(spark, tables), read_table(spark, tables, "benchmark")
    )


def benchmark_links(spark: SparkSession, tables: str) -> DataFrame:
    """List every benchmark item found in each document, even when many items share the matched text."""
    return search_benchmark(
        read_documents(spark, tables), read_table(spark, tables, "benchmark")
    ).links()


def language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` from training."""
    docs = read_documents(spark, tables).withColumn("held_out", _is_in_fold(1, of=3))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def quality_scores(
    spark: SparkSession, tables: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality with a neural network. One fifth of the documents are ``held_out`` from training."""
    docs = read_documents(spark, tables)
    held_out = _is_in_fold(0, of=5)
    network = fit_quality_network(
        docs, read_table(spark, tables, "labels").filter(~held_out)
    )
    return score_quality(docs, network, threshold).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Keep or reject each document using thresholds learned for its language and source, and list its failed rules."""
    verdicts = evaluate_quality(read_documents(spark, tables))
    return verdicts.select(
        "doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Group the documents that share 85 percent of their three-word shingles, and keep the first of each group."""
    return find_near_duplicate_groups(
        read_documents(spark, tables), MinHash(shingle_words=3, percent=85)
    )


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove previously seen runs of lines from each document, returning the text and the removed line numbers."""
    deduplicated = remove_repeated_runs(
        read_documents(spark, tables).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_removed_lines", "removed_lines", "text")


def embedding_neighbours(
    spark: SparkSession, tables: str, query_step: int = 100
) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of ``query_step``."""
    embeddings = read_table(spark, tables, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % query_step == 0)
    )


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """Report per source what five standard filters remove in every ordering, including good and toxic documents."""
    label_flags = (
        F.bool_or(F.col(label) == 1).alias(label) for label in ("quality", "toxic")
    )
    labels = read_table(spark, tables, "labels").groupBy("doc_id").agg(*label_flags)
    evaluated = evaluate_standard_filters(read_documents(spark, tables)).join(
        labels.hint("merge"), "doc_id", "left"
    )
    filters = dict(
        zip(
            "ABCDE",
            map(F.col, ["short", "repetitive", "shouting", "marked_up", "copied"]),
            strict=True,
        )
    )
    return audit_filters(
        evaluated,
        filters,
        F.col("part"),
        {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")},
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in ``fold``. Folds use the CRC32 of the id, so other tools can reproduce them."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
