"""Validate sales deliveries, accepting or rejecting each one as a whole.

A ledger records the path, size and timestamp of every validated file. It is compared with the listing of the
landing folder, so a run reads only the files that need validation, and each of those only once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.functions.columns import first_matching_label
from tillgrid.functions.numeric import total
from tillgrid.model import SALES_FIELDS
from tillgrid.operators.contract import SALES_CONTRACT, Contract
from tillgrid.operators.duplicates import COPY_COUNT, count_duplicates
from tillgrid.operators.validation import build_row_rules
from tillgrid.session import run_in_parallel
from tillgrid.sources.deliveries import (
    BAD_LINE,
    FILE_ID,
    LINE,
    SALES_LAYOUT,
    list_deliveries,
    load_deliveries,
)
from tillgrid.sources.listing import FILE, FILE_KEY, collect_paths
from tillgrid.sources.store import Progress, StoredTable
from tillgrid.sources.workspace import materialize, resolve_output_folder

RUN = "run"
VALID = "valid"
# Rejection reasons independent of file content: the delivery is already loaded, or the file has no delivery id.
LATE, UNNUMBERED = "late", "unnumbered"

_VERDICT_COLUMNS = ["data_rows", "verdict", "bad_lines", "column_name"]


class DeliveryTables(NamedTuple):
    """The ledger of per-file verdicts, plus the accepted rows and rejected lines, both partitioned by run."""

    verdicts: StoredTable
    accepted: StoredTable
    refused: StoredTable

    @classmethod
    def at(cls, spark: SparkSession, output: str) -> DeliveryTables:
        partitioned_tables = (
            StoredTable(spark, f"{output}/{name}", RUN) for name in cls._fields[1:]
        )
        return cls(StoredTable(spark, f"{output}/verdicts"), *partitioned_tables)


def find_pending_files(listing_df: DataFrame, ledger: StoredTable) -> DataFrame:
    """Return the listed files that need validation, with any content-independent rejection reason in ``objection``.

    A new or modified file causes a rejected delivery to be revalidated in full. In an accepted delivery it is marked late.
    """
    unnumbered_reason = F.when(F.col(FILE_ID).isNull(), UNNUMBERED)
    if not ledger.exists():
        return listing_df.withColumn("objection", unnumbered_reason)
    ledger_df = ledger.read()
    loaded_df = (
        ledger_df.filter(F.col("verdict") == VALID)
        .select(FILE_ID, F.lit(LATE).alias("objection"))
        .distinct()
    )
    new_files_df = listing_df.join(ledger_df, FILE_KEY, "left_anti").join(
        loaded_df, FILE_ID, "left"
    )
    new_files_df = new_files_df.withColumn(
        "objection", F.coalesce("objection", unnumbered_reason)
    )
    pending_ids_df = (
        new_files_df.filter(F.col("objection").isNull())
        .select(FILE_ID, "objection")
        .distinct()
    )
    return materialize(
        listing_df.join(pending_ids_df, FILE_ID).unionByName(
            new_files_df.filter(F.col("objection").isNotNull())
        )
    )


def validate_files(
    deliveries_df: DataFrame, lines_df: DataFrame, contract: Contract
) -> DataFrame:
    """Return one verdict per ``file_id`` in ``deliveries_df``: its ``objection``, the first rule its lines violate, or valid."""
    is_well_formed = F.col("well_formed")
    counted_df = count_duplicates(
        lines_df.select(
            FILE_ID, *SALES_FIELDS, F.col(BAD_LINE).isNull().alias("well_formed")
        )
    )

    checks_by_rule: dict[str, list[tuple[str, Column]]] = {}
    for rule, name, is_violated in build_row_rules(counted_df, contract, SALES_FIELDS):
        checks_by_rule.setdefault(rule, []).append((name, is_violated))

    outcomes = [_verdict_if_violated("malformed", total(COPY_COUNT, ~is_well_formed))]
    for rule, checks in checks_by_rule.items():
        bad_line_count = total(
            COPY_COUNT, reduce(or_, (is_violated for _, is_violated in checks))
        )
        outcomes.append(
            _verdict_if_violated(
                rule,
                bad_line_count,
                [(name, F.bool_or(is_violated)) for name, is_violated in checks],
            )
        )
    if contract.check_duplicates:
        outcomes.append(_verdict_if_violated("duplicate", total(F.col(COPY_COUNT) - 1)))

    results_df = counted_df.groupBy(FILE_ID).agg(
        total(COPY_COUNT).alias("lines"),
        total(COPY_COUNT, is_well_formed).alias("data_rows"),
        F.coalesce(*outcomes).alias("outcome"),
    )
    bad_line_count = F.when(
        F.col("objection").isNull(), F.col("outcome.bad_lines")
    ).otherwise(F.col("lines"))
    return _join_by_delivery(deliveries_df, results_df, "left").select(
        FILE_ID,
        F.zeroifnull("data_rows").alias("data_rows"),
        F.coalesce("objection", "outcome.verdict", F.lit(VALID)).alias("verdict"),
        F.zeroifnull(bad_line_count).alias("bad_lines"),
        F.when(F.col("objection").isNull(), F.col("outcome.column_name")).alias(
            "column_name"
        ),
    )


def _join_by_delivery(
    df: DataFrame, results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    join_condition = F.col(FILE_ID).eqNullSafe(F.col("judged_id"))
    return df.join(
        results_df.withColumnRenamed(FILE_ID, "judged_id"), join_condition, how
    ).drop("judged_id")


def _verdict_if_violated(
    verdict: str, bad_line_count: Column, checks: list[tuple[str, Column]] | None = None
) -> Column:
    column_name = first_matching_label(checks or []).alias("column_name")
    return F.when(
        bad_line_count > 0,
        F.struct(
            F.lit(verdict).alias("verdict"),
            bad_line_count.alias("bad_lines"),
            column_name,
        ),
    )


def get_latest_verdicts(ledger_df: DataFrame) -> DataFrame:
    """Return the latest verdict per delivery, plus one row totalling its late files and one for all unnumbered files."""
    run_verdicts_df = ledger_df.select(FILE_ID, *_VERDICT_COLUMNS, RUN).distinct()

    def aggregate_column(name: str) -> Column:
        latest = F.max_by(name, RUN)
        is_count = name in ("data_rows", "bad_lines")
        return (
            F.when(F.col("is_stray"), F.sum(name)).otherwise(latest)
            if is_count
            else latest
        ).alias(name)

    flagged_df = run_verdicts_df.withColumn(
        "is_stray", F.col("verdict").isin(LATE, UNNUMBERED)
    )
    return (
        flagged_df.groupBy(FILE_ID, "is_stray")
        .agg(*map(aggregate_column, _VERDICT_COLUMNS))
        .drop("is_stray")
    )


def ingest_deliveries(
    spark: SparkSession, landing: str, output: str, contract: Contract
) -> DataFrame:
    """Validate the pending files in ``landing``, load the valid deliveries and quarantine the lines of rejected ones.

    The ledger is committed last and marks the run complete. After an interruption, the next run reuses the run number
    and overwrites any partial output, so no file is lost, loaded twice or loaded without validation.
    """
    tables = DeliveryTables.at(spark, output)
    run_id = (tables.verdicts.position(RUN) or 0) + 1
    pending_df = find_pending_files(list_deliveries(spark, landing), tables.verdicts)
    paths = collect_paths(pending_df)
    was_interrupted = (
        str(run_id) in tables.accepted.partitions() | tables.refused.partitions()
    )
    if paths or was_interrupted or run_id == 1:
        lines_df = load_deliveries(spark, paths, SALES_LAYOUT).lines
        deliveries_df = pending_df.select(FILE_ID, "objection").distinct()
        verdicts_df = materialize(
            validate_files(deliveries_df, lines_df, contract).withColumn(
                RUN, F.lit(run_id)
            )
        )
        flagged_df = _join_by_delivery(lines_df, verdicts_df)
        is_valid = F.col("verdict") == VALID
        writes = [
            (
                tables.accepted,
                flagged_df.filter(is_valid).select(FILE_ID, *SALES_FIELDS, RUN),
            ),
            (
                tables.refused,
                flagged_df.filter(~is_valid).select(
                    FILE_ID, LINE, "verdict", "column_name", FILE, RUN
                ),
            ),
        ]
        run_in_parallel(
            spark, lambda write: write[0].replace([run_id], write[1]), writes
        )
        ledger_entries_df = _join_by_delivery(pending_df.drop("objection"), verdicts_df)
        tables.verdicts.append(
            tables.verdicts.arranged(ledger_entries_df), Progress(RUN, run_id)
        )
    return get_latest_verdicts(tables.verdicts.read())


def delivery_gate(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    contract: Contract = SALES_CONTRACT,
) -> DataFrame:
    """Accept or reject each delivered sales file as a whole, reporting the first violated rule for rejected files."""
    return ingest_deliveries(
        spark, landing, resolve_output_folder(spark, output), contract
    )
