"""Corpus pipeline from raw documents to token ids: language ID, deduplication, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and returns the input of the next stage. ``sf_dir`` is the directory
containing the ``documents`` and ``benchmark`` tables. Columns other than ``COLUMNS`` are ignored, texts are never
truncated, and empty input produces empty output. See each stage's operator for how it handles null and duplicate ids.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.llm.decontamination import drop_contaminated
from tillgrid.llm.frames import store_if_absent
from tillgrid.llm.language import fit_language_model, identify_languages
from tillgrid.llm.line_dedup import remove_repeated_runs
from tillgrid.llm.near_duplicates import drop_near_duplicates
from tillgrid.llm.pieces import encode_pieces, read_model
from tillgrid.llm.queries import piece_checksum_columns, read_documents
from tillgrid.session import log, apply_default_settings
from tillgrid.sources.files import fingerprint
from tillgrid.sources.tables import read_table, table_path
from tillgrid.sources.workspace import create_scratch_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Spark's default batch sizes suit short rows. With full documents, each task would hold several copies of its split,
# mostly off-heap. Stages that return lazily evaluated Python work apply these unless the session already sets them.
SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1_000,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or is of ambiguous language, and fill in a null ``lang``.

    The model is trained on the documents' own labels. Without labels it cannot distinguish single-language from
    mixed-language text, so the stage logs a warning and keeps every document that contains letters.
    """
    apply_default_settings(spark, SMALL_ARROW_BATCH_CONF)
    model = fit_language_model(docs)
    if not model.languages:
        log.warning(
            "no document with letters has a lang label, so languages are not identified"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    unambiguous_df = identify_languages(docs, model).filter(~F.col("ambiguous"))
    return unambiguous_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Update ``n_chars`` and drop documents left blank."""
    deduped_df = remove_repeated_runs(docs.select(*COLUMNS))
    is_modified = F.col("n_removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return (
        deduped_df.filter(~is_modified | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Line deduplication has already removed the lines that near-duplicates share, so the original texts in
    ``documents`` are compared as well.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), uncut=read_table(spark, sf_dir, "documents")
    )


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding piece ids, their end byte offsets in the text, and round-trip checksums."""
    apply_default_settings(spark, SMALL_ARROW_BATCH_CONF)
    encoded_df = encode_pieces(docs, round_trip=True)
    return encoded_df.select(
        *COLUMNS, *piece_checksum_columns(), "piece_ids", "piece_ends"
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", remove_benchmark_items),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared scratch directory.

    If ``output`` is given, checkpoints are kept there instead, and an interrupted run resumes after its last
    completed stage. If the input tables or the tokenizer have changed, all stages rerun into a new subdirectory.
    """
    checkpoint_dir = (
        f"{output}/{_input_fingerprint(spark, sf_dir)}"
        if output
        else create_scratch_folder(spark)
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store_if_absent(
            spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    table_paths = [table_path(sf_dir, name) for name in ("documents", "benchmark")]
    return fingerprint(spark, table_paths, [name for name, _ in STAGES], read_model())
