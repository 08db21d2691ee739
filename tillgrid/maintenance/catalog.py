"""Upsert delivered catalog changes into the stored item table.

Only the latest line per item and the rejected lines are needed. These are persisted in a table, so each run reads
only new files, and a late-arriving delivery never overrides one with a higher id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.model import CATEGORY, ITEM, ITEM_NAME
from tillgrid.operators.duplicates import COPY_COUNT, expand_duplicates
from tillgrid.sources.arrivals import RUN, find_arrivals
from tillgrid.sources.deliveries import (
    BAD_LINE,
    FILE_ID,
    ITEM_LAYOUT,
    LINE,
    POSITION,
    read_deliveries,
)
from tillgrid.sources.listing import FILE, collect_paths
from tillgrid.sources.store import Progress, StoredTable
from tillgrid.sources.tables import read_table
from tillgrid.sources.workspace import resolve_output_folder

LATEST, REJECTED = "latest", "rejected"


def load_catalog_lines(spark: SparkSession, landing: str, output: str) -> StoredTable:
    """Incrementally load ``landing`` into the ``catalog_lines`` table in ``output``, in one commit, and return it.

    The ``latest`` partition holds each item's last line by ``file_id`` and position. ``rejected`` holds all lines that
    are malformed or have no item id. Lines from a rewritten file are replaced; lines from a deleted file are retained.
    """
    table = StoredTable(spark, f"{output}/catalog_lines", "kind")
    arrivals = find_arrivals(landing, table, f"{output}/catalog_files")
    paths = collect_paths(arrivals.due)
    if table.exists() and not paths:
        return table
    lines = read_deliveries(spark, paths or landing, ITEM_LAYOUT, with_position=True)
    partitions_to_replace = [LATEST] if arrivals.only_grown else [LATEST, REJECTED]
    if table.exists():
        stored = table.read(partitions_to_replace).drop("kind")
        lines = lines.unionByName(
            stored.join(arrivals.due, F.col(POSITION)[FILE] == F.col(FILE), "left_anti")
        )
    table.replace(
        partitions_to_replace,
        _deduplicate_catalog_lines(lines),
        arrivals.admit(),
        extending=[REJECTED],
    )
    return table


def _deduplicate_catalog_lines(lines: DataFrame) -> DataFrame:
    """Keep the latest line per item and all rejected lines, using a single pre-aggregated shuffle.

    A line without an item id is grouped only with its own duplicates.
    """
    has_item = F.col(ITEM).isNotNull()
    rejected_key = F.when(~has_item, F.struct(F.col(POSITION)[FILE], LINE))
    latest_line = F.max_by(F.struct(*lines.columns), F.struct(FILE_ID, POSITION)).alias(
        "line"
    )
    groups = lines.groupBy(ITEM, rejected_key).agg(
        latest_line, F.count("*").alias(COPY_COUNT)
    )
    with_counts = groups.select(
        "line.*", F.when(has_item, 1).otherwise(F.col(COPY_COUNT)).alias(COPY_COUNT)
    )
    return expand_duplicates(with_counts).select(
        *lines.columns, F.when(has_item, LATEST).otherwise(REJECTED).alias("kind")
    )


def apply_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` (one row per item) into ``catalog``, adding a ``status`` for every item."""
    attributes = F.struct(ITEM_NAME, CATEGORY)
    updates = changes.select(ITEM, attributes.alias("new"))
    old, new = F.col("old"), F.col("new")
    status = (
        F.when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    return (
        catalog.select(ITEM, attributes.alias("old"))
        .join(updates, ITEM, "full")
        .select(ITEM, F.coalesce(new, old).alias("entry"), status.alias("status"))
        .select(ITEM, "entry.*", "status")
    )


def merge_deliveries(
    spark: SparkSession, landing: str, output: str, initial_catalog: DataFrame
) -> DataFrame:
    """Merge the files in ``landing`` into the catalog stored in ``output``, initialized from ``initial_catalog``.

    Lines that are malformed or have no item id go to the ``rejected_lines`` table. Reruns do not duplicate them.
    """
    catalog = StoredTable(spark, f"{output}/item_catalog")
    lines = load_catalog_lines(spark, landing, output)
    reason = F.when(F.col(BAD_LINE).isNotNull(), "malformed").otherwise("missing")
    rejected = lines.read([REJECTED]).select(FILE_ID, LINE, reason.alias("reason"))
    StoredTable(spark, f"{output}/rejected_lines").overwrite(
        rejected, Progress(RUN, lines.position(RUN))
    )
    catalog.overwrite(
        apply_changes(
            catalog.read() if catalog.exists() else initial_catalog,
            lines.read([LATEST]),
        )
    )
    return catalog.read()


def item_catalog_upsert(
    spark: SparkSession, tables: str, landing: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered catalog files into the item table, keeping the latest line for each item."""
    return merge_deliveries(
        spark,
        landing,
        resolve_output_folder(spark, output),
        read_table(spark, tables, "item_catalog"),
    )
