"""Parsing, type inference and validation for CSV files delivered to a landing folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.errors import ContractError
from tillgrid.functions.columns import require_columns
from tillgrid.model import SALES_FIELDS
from tillgrid.operators.contract import SALES_CONTRACT, Contract
from tillgrid.operators.narrowing import (
    cast_numeric_columns,
    narrowest_float,
    narrowest_integer,
    type_choices,
)
from tillgrid.operators.validation import (
    WHOLE_ROW,
    count_violations,
    raise_on_failure,
    build_validation_report,
    build_row_rules,
    find_type_violations,
)
from tillgrid.session import log
from tillgrid.sources.csv import MISSING_MARKERS
from tillgrid.sources.deliveries import (
    BAD_LINE,
    FILE_ID,
    INTEGER_PATTERN,
    ITEM_LAYOUT,
    LINE,
    LINE_NO,
    DECIMAL_PATTERN,
    SALES_LAYOUT,
    load_deliveries,
    read_deliveries,
)
from tillgrid.sources.store import StoredTable
from tillgrid.sources.tables import read_table
from tillgrid.sources.workspace import literal_table, resolve_output_folder


def sales_csv_scan(spark: SparkSession, landing: str) -> DataFrame:
    """Read the delivered sales files into typed rows. Malformed lines are preserved in ``bad_line``."""
    return read_deliveries(spark, landing, SALES_LAYOUT).drop(LINE)


def item_csv_scan(spark: SparkSession, landing: str) -> DataFrame:
    """Read the delivered catalog files into typed rows, preserving item names verbatim."""
    return read_deliveries(spark, landing, ITEM_LAYOUT).drop(LINE)


def csv_type_inference(
    spark: SparkSession, tables: str, contract: Contract = SALES_CONTRACT
) -> DataFrame:
    """Infer the narrowest type of each column in each delivered sales file and compare it with the declared type.

    Lines with the wrong number of fields are ignored. Any missing value promotes a column to float, and any
    non-numeric value promotes it to string.
    """
    lines = read_table(spark, tables, "sales_csv_lines").filter(F.col(LINE_NO) > 1)
    records = lines.select(FILE_ID, F.split(LINE, ",").alias("fields")).filter(
        F.size("fields") == len(SALES_FIELDS)
    )
    fields = records.select(
        FILE_ID,
        *(
            F.get("fields", index).alias(name)
            for index, name in enumerate(SALES_FIELDS)
        ),
    )

    def check_column_type(name: str) -> Column:
        inferred = _inferred_type(F.col(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            inferred.alias("inferred_type"),
            (inferred == contract.types[name]).alias("as_declared"),
        )

    per_file = fields.groupBy(FILE_ID).agg(
        F.array(*map(check_column_type, SALES_FIELDS)).alias("columns")
    )
    return per_file.select(FILE_ID, F.inline("columns"))


def _inferred_type(field: Column) -> Column:
    integer = F.when(field.rlike(rf"\A{INTEGER_PATTERN}\z"), field.try_cast("bigint"))
    decimal = F.when(field.rlike(rf"\A{DECIMAL_PATTERN}\z"), field.try_cast("double"))
    all_integers = F.count(integer) == F.count("*")
    all_floats = F.count(decimal) + F.count_if(field.isin(MISSING_MARKERS)) == F.count(
        "*"
    )
    return (
        F.when(all_integers, narrowest_integer(F.min(integer), F.max(integer)))
        .when(all_floats, narrowest_float(F.min(decimal), F.max(decimal)))
        .otherwise("string")
    )


@dataclass(frozen=True)
class SalesValidationResult:
    """Result of ``load_and_validate_sales``. The report is always available; the table only if validation passed."""

    report: DataFrame
    _narrowed: DataFrame

    def table(self) -> DataFrame:
        """Return the downcast sales, or raise for the first violated rule."""
        raise_on_failure(self.report)
        return self._narrowed


def load_and_validate_sales(
    spark: SparkSession, landing: str, contract: Contract = SALES_CONTRACT
) -> SalesValidationResult:
    """Load all sales files in ``landing`` as one table, downcast its types and validate it against ``contract``.

    Min/max values and row-level violation counts are computed during the load. Only duplicates need a second pass.
    """
    empty_sales = require_columns(
        literal_table(spark, [], SALES_LAYOUT.schema), contract.types
    )
    rules = build_row_rules(empty_sales, contract)
    is_well_formed = F.col(BAD_LINE).isNull()
    metrics = type_choices(empty_sales), *(
        F.count_if(is_well_formed & is_violated) for _, _, is_violated in rules
    )
    lines, malformed_count, (choices, *counts) = load_deliveries(
        spark, landing, SALES_LAYOUT, *metrics
    )

    sales = lines.filter(is_well_formed).select(SALES_FIELDS)
    types = {choice.column_name: choice.narrow_type for choice in choices}
    violations = [
        ("malformed", WHOLE_ROW, malformed_count),
        *find_type_violations(sales, contract, types),
        *(
            (rule, name, count)
            for (rule, name, _), count in zip(rules, counts, strict=True)
        ),
    ]
    if contract.check_duplicates:
        violations += count_violations(sales, Contract(check_missing=False)).collect()
    return SalesValidationResult(
        build_validation_report(spark, violations), cast_numeric_columns(sales, types)
    )


def checked_ingest(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    contract: Contract = SALES_CONTRACT,
) -> DataFrame:
    """Validate all delivered sales, write them to the ``sales`` table if they pass, and return the report."""
    result = load_and_validate_sales(spark, landing, contract)
    try:
        sales = result.table()
    except ContractError as error:
        log.warning("the delivered sales were refused: %s", error)
    else:
        StoredTable(spark, f"{resolve_output_folder(spark, output)}/sales").overwrite(
            sales
        )
    return result.report
