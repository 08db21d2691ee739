"""Data quality validation for the daily sales."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.functions.dates import arrival_month, received_before
from tillgrid.model import RECEIVED, SALE_COLUMNS, SALES_FIELDS
from tillgrid.operators.contract import (
    SALES_CONTRACT,
    Contract,
    adapt_contract_to_catalog,
    infer_contract,
)
from tillgrid.operators.narrowing import choose_types, type_report
from tillgrid.operators.profiling import column_types, profile_against_ranges
from tillgrid.operators.validation import check_schema, count_violations, screen_rows
from tillgrid.sources import files
from tillgrid.sources.store import StoredTable
from tillgrid.sources.tables import read_sales, read_table
from tillgrid.sources.workspace import literal_table, resolve_output_folder

# Raw sales still have their wide storage types, so only their values are validated.
RAW_SALES_CONTRACT = SALES_CONTRACT.without("type")

ACCEPTED, QUARANTINE = "accepted", "quarantine"
VALIDATION_COLUMNS = ["outcome", "reason", "column_name"]


def validation_report(
    spark: SparkSession, tables: str, contract: Contract = RAW_SALES_CONTRACT
) -> DataFrame:
    """Count the violations of each contract rule in the raw sales."""
    return count_violations(read_sales(spark, tables), contract)


def sales_schema_check(
    spark: SparkSession, tables: str, contract: Contract = SALES_CONTRACT
) -> DataFrame:
    """Check that each declared column exists in the raw sales and downcasts to its declared type."""
    sales = read_sales(spark, tables)
    stored_types = column_types(sales)
    declared_columns = [
        (name, dtype, stored_types.get(name)) for name, dtype in contract.types.items()
    ]
    actual_type = F.coalesce("narrow_type", "stored_type")
    status = (
        F.when(actual_type.isNull(), "absent")
        .when(actual_type == F.col("declared_type"), "ok")
        .otherwise("mistyped")
    )
    return (
        literal_table(
            spark,
            declared_columns,
            "column_name string, declared_type string, stored_type string",
        )
        .join(type_report(choose_types(sales)), "column_name", "left")
        .select(
            "column_name",
            "declared_type",
            actual_type.alias("found_type"),
            status.alias("verdict"),
        )
    )


def duplicate_rows(spark: SparkSession, tables: str) -> DataFrame:
    """List the sales that occur more than once. Several ``arrivals`` mean that a sale was sent again."""
    counts = F.count("*").alias("copies"), F.count_distinct(RECEIVED).alias("arrivals")
    return (
        read_sales(spark, tables)
        .groupBy(SALE_COLUMNS)
        .agg(*counts)
        .filter(F.col("copies") > 1)
    )


def validated_sales_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table written by ``sales_quarantine``, partitioned into 'accepted' and 'quarantine'."""
    return StoredTable(spark, f"{output}/screened_sales", "outcome")


def read_accepted_sales(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows that ``sales_quarantine`` accepted."""
    return (
        validated_sales_table(spark, output).read([ACCEPTED]).drop(*VALIDATION_COLUMNS)
    )


def get_active_contract(table: StoredTable) -> Contract:
    """Return the contract that the sales in ``table`` were validated against."""
    if (contract_json := table.fact("contract")) is None:
        raise FileNotFoundError(
            f"no contract is recorded at {table.path}; split the sales first"
        )
    return Contract.from_json(contract_json)


def with_outcome(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumn(
        "outcome", F.when(F.col("reason").isNull(), ACCEPTED).otherwise(QUARANTINE)
    )


def write_validated_sales(
    table: StoredTable, sales: DataFrame, contract: Contract
) -> None:
    """Overwrite ``table`` with ``sales``, split by the value rules of ``contract``, and record the contract."""
    metadata = {"contract": asdict(contract), "revision": None}
    table.overwrite(with_outcome(screen_rows(sales, contract)), facts=metadata)


def sales_quarantine(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    contract: Contract | None = None,
) -> DataFrame:
    """Split the raw sales into accepted and quarantined rows, and return the latter with their rejection reasons.

    Both partitions are written in one pass and committed atomically, so their union always equals the input.
    Defaults to the declared sales contract, with item ids bounded by the catalog's maximum id.
    """
    contract = contract or adapt_contract_to_catalog(
        read_table(spark, tables, "item_catalog")
    )
    table = validated_sales_table(spark, resolve_output_folder(spark, output))
    write_validated_sales(table, read_sales(spark, tables), contract.without("type"))
    return table.read([QUARANTINE]).drop("outcome")


def check_ranges_by_arrival_month(sales: DataFrame, contract: Contract) -> DataFrame:
    """Count the values below and above the contract's range, per arrival month and range-constrained column.

    Raises if a contract column is missing from ``sales`` or has a mismatched type.
    """
    batches = check_schema(sales, contract).withColumn("batch_month", arrival_month())
    expected_ranges = literal_table(
        sales.sparkSession,
        [
            (
                name,
                contract.types.get(name),
                *(None if bound is None else float(bound) for bound in bounds),
            )
            for name, bounds in contract.ranges.items()
        ],
        "column_name string, learned_type string, learned_min double, learned_max double",
    )
    return (
        profile_against_ranges(batches, contract.ranges, "batch_month")
        .join(expected_ranges, "column_name")
        .withColumn("checked", F.col("row_count") - F.col("missing"))
        .select("batch_month", *expected_ranges.columns, "checked", "below", "above")
    )


def inferred_contract_check(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Infer a contract from the sales received before ``cutoff`` and validate each later month against it.

    The contract is saved in ``output``. Later runs with the same folder reuse it instead of inferring a new one.
    """
    sales = read_sales(spark, tables)
    path = f"{resolve_output_folder(spark, output)}/sales_contract.json"
    if not files.exists(spark, path):
        infer_contract(sales.filter(received_before(cutoff)).select(SALES_FIELDS)).save(
            spark, path
        )
    return check_ranges_by_arrival_month(
        sales.filter(~received_before(cutoff)), Contract.load(spark, path)
    )
