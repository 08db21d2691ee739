"""Apply a revised data contract to sales stored in accepted and quarantine partitions.

Quarantined rows are revalidated. Accepted rows are scanned only for rules that became stricter, so the cost of
widening a range does not depend on their number, and only files containing withdrawn rows are rewritten. Both
partitions and the active contract are updated in one commit, which also records the revision so it can be reverted.
"""

from __future__ import annotations

import json
from dataclasses import asdict, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.errors import BadValueError
from tillgrid.functions.columns import explode_rows, named
from tillgrid.functions.numeric import replace_nan_with_null
from tillgrid.model import ITEM, MONTH, PRICE, RECEIVED, SALE_DATE, SHOP, UNITS
from tillgrid.operators.contract import Contract, adapt_contract_to_catalog
from tillgrid.operators.duplicates import COPY_COUNT, count_duplicates
from tillgrid.operators.validation import (
    check_schema,
    first_violation,
    build_row_rules,
    screen_rows,
)
from tillgrid.plans.validation import (
    ACCEPTED,
    QUARANTINE,
    VALIDATION_COLUMNS,
    get_active_contract,
    validated_sales_table,
    write_validated_sales,
    with_outcome,
)
from tillgrid.sources.store import Progress, StoredTable
from tillgrid.sources.tables import read_sales, read_table
from tillgrid.sources.workspace import (
    literal_table,
    materialize_with_metrics,
    resolve_output_folder,
)

REVISION = "revision"

# Storage types of the raw sales, and the value ranges required for the next forecasting period.
STORED_SALES_TYPES = {
    MONTH: "int32",
    SHOP: "int64",
    ITEM: "int64",
    PRICE: "float64",
    UNITS: "float64",
    SALE_DATE: "date",
    RECEIVED: "timestamp_ntz",
}
REVISED_RANGES = {MONTH: (0, 34), SHOP: (0, 61), PRICE: (1.0, 100_000.0)}

_HISTORY_SCHEMA = "revision int, released bigint, withdrawn bigint, previous_contract string, contract string"


def verdict_changes_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of rows whose verdict changed, partitioned by revision number (starting at 1)."""
    return StoredTable(spark, f"{output}/verdict_changes", REVISION)


def revalidate_rows(validated_df: DataFrame, old: Contract, new: Contract) -> DataFrame:
    """Revalidate rows checked under ``old`` against ``new``, returning ``reason``, ``column_name`` and ``old_reason``.

    Duplicates violate the same row-level rules, so rows already deduplicated under ``old`` keep the same surviving
    copy, and only rows never checked for duplicates are shuffled. For those, ``validated_df`` must contain either
    all copies or none.
    """
    data_df = validated_df.drop(*VALIDATION_COLUMNS)
    previous_df = validated_df.select(
        *map(named, data_df.columns), F.col("reason").alias("old_reason")
    )
    checked_df = previous_df.withColumns(first_violation(build_row_rules(data_df, new)))
    if not new.check_duplicates:
        return checked_df
    was_deduped = F.lit(old.check_duplicates) & (
        F.col("old_reason").isNull() | (F.col("old_reason") == "duplicate")
    )
    needs_dedup = F.col("reason").isNull() & ~was_deduped
    dedup_df = screen_rows(
        checked_df.filter(needs_dedup).drop(*VALIDATION_COLUMNS),
        Contract(check_missing=False),
    )
    return (
        checked_df.filter(~needs_dedup)
        .withColumn("reason", F.coalesce("reason", "old_reason"))
        .unionByName(dedup_df)
    )


def diff_verdicts(df: DataFrame, old: Contract, new: Contract) -> DataFrame:
    """Return the distinct rows whose ``old_verdict`` and ``new_verdict`` differ, with the affected ``COPY_COUNT``.

    Duplicates violate the same row-level rules, so only rows on which the two contracts may disagree are shuffled.
    """
    rows = replace_nan_with_null(check_schema(check_schema(df, old), new))
    old_reason, new_reason = (
        first_violation(build_row_rules(rows, contract))["reason"]
        for contract in (old, new)
    )
    may_differ = ~old_reason.eqNullSafe(new_reason) | (
        old_reason.isNull() & (old.check_duplicates != new.check_duplicates)
    )

    def verdict_columns(copy_count: Column, is_duplicate: bool) -> dict[str, Column]:
        old_verdict, new_verdict = (
            F.coalesce(
                reason,
                F.lit(
                    "duplicate"
                    if is_duplicate and contract.check_duplicates
                    else ACCEPTED
                ),
            )
            for reason, contract in ((old_reason, old), (new_reason, new))
        )
        return {
            "old_verdict": old_verdict,
            "new_verdict": new_verdict,
            COPY_COUNT: copy_count.cast("bigint"),
        }

    verdicts = explode_rows(
        verdict_columns(F.lit(1), is_duplicate=False),
        verdict_columns(F.col(COPY_COUNT) - 1, is_duplicate=True),
    )
    verdicts_df = count_duplicates(rows.filter(may_differ)).select(
        *map(named, df.columns), verdicts
    )
    return verdicts_df.filter(
        (F.col("old_verdict") != F.col("new_verdict")) & (F.col(COPY_COUNT) > 0)
    )


def revise_contract(
    spark: SparkSession,
    output: str,
    contract: Contract,
    max_withdrawn: int | None = None,
) -> DataFrame:
    """Update the sales in ``output`` to match a full validation under ``contract``, and return the changed verdicts.

    A missing column or type mismatch raises before anything is written. Reapplying the active contract is a no-op.
    ``max_withdrawn`` guards against a mistyped bound: if more accepted rows would be quarantined, nothing changes
    and ``BadValueError`` is raised, with a ``report`` that counts them by rule and column.
    """
    table = validated_sales_table(spark, output)
    changes_table = verdict_changes_table(spark, output)
    accepted_df = table.read([ACCEPTED])
    old = get_active_contract(table)
    sales = check_schema(accepted_df.drop(*VALIDATION_COLUMNS), contract)
    if contract == old:
        return _filter_changed_verdicts(revalidate_rows(table.read([]), old, contract))

    stricter = contract.beyond(old)
    needs_recheck = reduce(
        or_,
        (violated for *_, violated in build_row_rules(sales, stricter)),
        F.lit(stricter.check_duplicates),
    )
    candidates_df = table.read([QUARANTINE]).union(accepted_df.filter(needs_recheck))
    was_accepted = F.col("old_reason").isNull()
    is_released = ~was_accepted & F.col("reason").isNull()
    is_withdrawn = was_accepted & F.col("reason").isNotNull()
    metrics = F.count_if(is_released), F.count_if(is_withdrawn)
    revalidated_df, (released, withdrawn) = materialize_with_metrics(
        revalidate_rows(candidates_df, old, contract), *metrics
    )
    if max_withdrawn is not None and withdrawn > max_withdrawn:
        violation_counts = (
            revalidated_df.filter(is_withdrawn).groupBy("reason", "column_name").count()
        )
        message = f"the revision would withdraw {withdrawn} accepted rows, but only {max_withdrawn} may go"
        raise BadValueError(
            message,
            "withdrawn",
            "*",
            violation_counts.toDF("rule", "column_name", "violations"),
        )

    # Write the change log first. If the run fails before the data commit, a retry overwrites the same revision number.
    revision = Progress(REVISION, (table.position(REVISION) or 0) + 1)
    changes_table.replace(
        [revision.position],
        _filter_changed_verdicts(revalidated_df).withColumn(
            REVISION, F.lit(revision.position)
        ),
    )
    entry = [
        revision.position,
        released,
        withdrawn,
        json.dumps(asdict(old)),
        json.dumps(asdict(contract)),
    ]
    history = [*(table.fact("history") or ()), entry]
    metadata = {
        "contract": asdict(contract),
        REVISION: revision.position,
        "history": history,
    }
    affected_files = table.files_with(needs_recheck, [ACCEPTED]) if withdrawn else []
    unaffected_df = table.read_files(affected_files).filter(
        ~needs_recheck.eqNullSafe(True)
    )
    updates_df = revalidated_df if withdrawn else revalidated_df.filter(~was_accepted)
    output_df = with_outcome(updates_df.drop("old_reason")).unionByName(unaffected_df)
    table.replace(
        [QUARANTINE],
        output_df,
        revision,
        facts=metadata,
        extending=[ACCEPTED],
        retiring=affected_files,
    )
    return changes_table.read([revision.position]).drop(REVISION)


def revision_history(spark: SparkSession, output: str) -> DataFrame:
    """Return each committed ``revision`` with its ``released`` and ``withdrawn`` row counts and both contracts."""
    return literal_table(
        spark,
        validated_sales_table(spark, output).fact("history") or [],
        _HISTORY_SCHEMA,
    )


def revert_revision(spark: SparkSession, output: str, revision: int) -> DataFrame:
    """Restore the contract that was active before ``revision``, as a new revision. Idempotent."""
    entry = revision_history(spark, output).filter(F.col(REVISION) == revision).first()
    if entry is None:
        raise ValueError(f"the sales in {output} have had no revision {revision}")
    return revise_contract(
        spark, output, Contract.from_json(json.loads(entry.previous_contract))
    )


def contract_revision_impact(
    spark: SparkSession,
    tables: str,
    contract: Contract | None = None,
    previous_contract: Contract | None = None,
) -> DataFrame:
    """Count, per month, the sales rows and units whose verdict a revised contract would change. Writes nothing.

    This is a dry run of ``contract_revision_rollout`` with the same defaults, showing which months of totals and
    panels would become stale. Null months form their own group, and ``units`` is null if all its inputs are null.
    """
    changes_df = diff_verdicts(
        read_sales(spark, tables),
        *_resolve_contracts(spark, tables, previous_contract, contract),
    )
    aggs = F.sum(COPY_COUNT).alias("row_count"), F.sum(
        F.col(COPY_COUNT) * F.col(UNITS).cast("double")
    ).alias("units")
    return changes_df.groupBy(MONTH, "old_verdict", "new_verdict").agg(*aggs)


def contract_revision_rollout(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    contract: Contract | None = None,
    previous_contract: Contract | None = None,
    max_withdrawn: int | None = None,
) -> DataFrame:
    """Apply a revised contract to the stored sales and return the rows whose verdict changed.

    If ``output`` has no validated sales yet, they are first validated under ``previous_contract``, which defaults to
    the declared ranges with item ids up to the catalog's maximum. ``contract`` defaults to that contract updated with
    ``REVISED_RANGES``. Reruns return the same rows, even after a failure. If ``previous_contract`` is given and the
    active contract matches neither, another writer has revised it and ``ValueError`` is raised. See
    ``revise_contract`` for ``max_withdrawn``.
    """
    output = resolve_output_folder(spark, output)
    table = validated_sales_table(spark, output)
    old, new = _resolve_contracts(spark, tables, previous_contract, contract)

    if not table.exists():
        write_validated_sales(
            table, check_schema(check_schema(read_sales(spark, tables), old), new), old
        )
    active_contract = get_active_contract(table)
    if previous_contract and active_contract.without("type") not in (
        old.without("type"),
        new.without("type"),
    ):
        raise ValueError(
            f"the sales at {table.path} are stored under another contract: {active_contract}"
        )
    if active_contract == new != previous_contract and (
        revision := table.fact(REVISION)
    ):
        return verdict_changes_table(spark, output).read([revision]).drop(REVISION)
    return revise_contract(spark, output, new, max_withdrawn)


def _resolve_contracts(
    spark: SparkSession, tables: str, old: Contract | None, new: Contract | None
) -> tuple[Contract, Contract]:
    old = old or replace(
        adapt_contract_to_catalog(read_table(spark, tables, "item_catalog")),
        types=STORED_SALES_TYPES,
    )
    return old, new or replace(old, ranges={**old.ranges, **REVISED_RANGES})


def _filter_changed_verdicts(revalidated_df: DataFrame) -> DataFrame:
    old, new = (
        F.coalesce(reason, F.lit(ACCEPTED)) for reason in ("old_reason", "reason")
    )
    changed_df = revalidated_df.filter(old != new).withColumns(
        {"old_verdict": old, "new_verdict": new}
    )
    return changed_df.drop("old_reason", *VALIDATION_COLUMNS)
