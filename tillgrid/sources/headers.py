"""Group CSV files by header without fully scanning large files.

Spark's readers cannot stop after the first line of each file, so each large file gets its own task, which stops
after the first row. Small files share tasks and are scanned in full, which is cheaper than one task per file.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillgrid.errors import BadValueError
from tillgrid.session import new_session_with_settings
from tillgrid.sizing import fits_one_split
from tillgrid.sources.listing import FILE, exact_path, list_files, collect_paths

# Each layout needs a separate scan. Exceeding this limit suggests that the files have no headers.
MAX_LAYOUTS = 1_000
# Only the start of a file above this size is read. The threshold does not affect results.
SMALL_FILE_BYTES = 16 << 20

_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": 1 << 42,
    "spark.sql.files.openCostInBytes": 1 << 42,
    "spark.sql.files.maxPartitionNum": (1 << 31) - 1,
}


def group_files_by_header(
    spark: SparkSession, paths: str | list[str]
) -> list[list[str]]:
    """Return the file paths under ``paths``, grouped by first non-blank line. Blank files are skipped.

    The number of Spark jobs does not depend on the number of files.
    """
    text_df = _read_text(spark, paths)
    if fits_one_split(text_df):
        header_digests = _scan_header_digests(text_df)
    else:
        files_df = list_files(spark, paths)
        header_digests = _peek_header_digests(
            spark, collect_paths(files_df.filter(F.col("length") > SMALL_FILE_BYTES))
        )
        if remaining_paths := sorted(
            set(collect_paths(files_df)).difference(map(exact_path, header_digests))
        ):
            header_digests |= _scan_header_digests(_read_text(spark, remaining_paths))
    paths_by_digest = defaultdict(list)
    for file, digest in sorted(header_digests.items()):
        paths_by_digest[digest].append(exact_path(file))
    if len(paths_by_digest) > MAX_LAYOUTS:
        raise BadValueError(
            f"the files begin in {len(paths_by_digest)} ways; do they have headers?",
            "malformed",
            "*",
        )
    return list(paths_by_digest.values())


def _read_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.text(paths, recursiveFileLookup=True)


def _hash_first_split_lines(text_df: DataFrame) -> DataFrame:
    """Return a ``digest`` of each non-blank line in the first split of each file, preserving line order."""
    first_split_df = text_df.filter(
        (F.col("_metadata.file_block_start") == 0)
        & F.col("value").rlike(r"[^\x00-\x20]")
    )
    return first_split_df.select("_metadata.file_path", F.xxhash64("value")).toDF(
        FILE, "digest"
    )


def _scan_header_digests(text_df: DataFrame) -> dict[str, int]:
    numbered_df = _hash_first_split_lines(text_df).withColumn(
        "row", F.monotonically_increasing_id()
    )
    return dict(numbered_df.groupBy(FILE).agg(F.min_by("digest", "row")).collect())


def _peek_header_digests(spark: SparkSession, paths: list[str]) -> dict[str, int]:
    """Return each file's header digest without scanning the whole file.

    ``limit(1)`` stops every task after one row. Only one of those rows is returned, but all are observed.
    """
    if not paths:
        return {}
    digests_df = _hash_first_split_lines(
        _read_text(new_session_with_settings(spark, _ONE_FILE_PER_TASK), paths)
    )
    observation = Observation()
    observed_df = digests_df.observe(
        observation, F.collect_list(F.struct(FILE, "digest")).alias("firsts")
    )
    return (
        dict(reversed(observation.get["firsts"]))
        if observed_df.limit(1).count()
        else {}
    )
