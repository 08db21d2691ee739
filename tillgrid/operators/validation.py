"""Validate a table against a contract by building a report, raising on failure, or flagging individual rows.

Rules apply in the order type, range, negative, missing, duplicate. Null and NaN both count as missing, and a
missing value violates no other rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillgrid.errors import BadValueError, MissingColumnError, WrongTypeError
from tillgrid.functions.columns import (
    explode_rows,
    first_matching_label,
    named,
    require_columns,
)
from tillgrid.functions.numeric import replace_nan_with_null, total
from tillgrid.operators.contract import Contract
from tillgrid.operators.duplicates import (
    COPY_COUNT,
    count_duplicates,
    expand_duplicates,
)
from tillgrid.operators.profiling import column_types, range_violations
from tillgrid.sources.workspace import literal_table

WHOLE_ROW = "*"

RowRule = tuple[str, str, Column]
Finding = tuple[str, str, int]

_FINDINGS_SCHEMA = "array<struct<rule:string,column_name:string,violations:bigint>>"
_VALIDATION_REPORT_SCHEMA = (
    "rule string, column_name string, violations bigint, first_failure boolean"
)


def build_row_rules(
    df: DataFrame, contract: Contract, columns: Sequence[str] | None = None
) -> list[RowRule]:
    """Return ``(rule, column, is_violated)`` for every row-level rule, in the order they apply.

    The conditions assume NaN has been replaced with null. ``columns`` limits the negative and missing checks.
    """
    require_columns(df, contract.ranges)
    columns = df.columns if columns is None else columns
    rules = []
    for name, bounds in contract.ranges.items():
        is_below, is_above = range_violations(df, name, bounds)
        rules.append(("range", name, is_below | is_above))
    if contract.forbids_negatives:
        numeric_names = (
            name
            for name in columns
            if isinstance(df.schema[name].dataType, NumericType)
        )
        rules += [("negative", name, named(name) < 0) for name in numeric_names]
    if contract.check_missing:
        rules += [("missing", name, named(name).isNull()) for name in columns]
    return rules


def _matches_declared_type(actual: str, declared: str, narrowed: str | None) -> bool:
    """Compare the declared type with the narrowed type if given, else the actual type, where float32 satisfies float16."""
    return (
        declared == narrowed
        if narrowed
        else declared == actual or (declared, actual) == ("float16", "float32")
    )


def check_schema(
    df: DataFrame, contract: Contract, narrowed_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``df`` if it has every declared column with its declared type, else raise. Reads no rows."""
    actual_types = column_types(df)
    narrowed_types = narrowed_types or {}
    for name, declared in contract.types.items():
        if name not in actual_types:
            raise MissingColumnError(name)
        if not _matches_declared_type(
            actual_types[name], declared, narrowed_types.get(name)
        ):
            actual = narrowed_types.get(name, actual_types[name])
            raise WrongTypeError(
                f"column '{name}' is {actual} but is declared {declared}", "type", name
            )
    return require_columns(df, contract.ranges)


def find_type_violations(
    df: DataFrame, contract: Contract, narrowed_types: Mapping[str, str] | None = None
) -> list[Finding]:
    """Return one finding per declared column, with 1 violation for a type mismatch. Raise if a column is missing."""
    actual_types, narrowed_types = (
        column_types(require_columns(df, contract.types)),
        narrowed_types or {},
    )
    return [
        (
            "type",
            name,
            int(
                not _matches_declared_type(
                    actual_types[name], declared, narrowed_types.get(name)
                )
            ),
        )
        for name, declared in contract.types.items()
    ]


def count_violations(
    df: DataFrame, contract: Contract, narrowed_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``(rule, column_name, violations)`` for every contract rule, including zero counts, in rule order.

    All rules share one scan. Rows are deduplicated first, and the other rules weight each row by its copy count.
    ``narrowed_types`` gives the types chosen by narrowing, so that the type rule can check those while the
    value rules still check the original values.
    """
    counts = [
        (rule, name, F.lit(count))
        for rule, name, count in find_type_violations(df, contract, narrowed_types)
    ]
    counts += [
        (rule, name, total(COPY_COUNT, is_violated))
        for rule, name, is_violated in build_row_rules(df, contract)
    ]
    if contract.check_duplicates:
        counted_df = count_duplicates(df)
        counts.append(("duplicate", WHOLE_ROW, total(F.col(COPY_COUNT) - 1)))
    else:
        counted_df = replace_nan_with_null(df).withColumn(COPY_COUNT, F.lit(1))
    findings = F.array(
        *(
            F.struct(F.lit(rule), F.lit(name), count.cast("bigint"))
            for rule, name, count in counts
        )
    )
    return counted_df.agg(findings.cast(_FINDINGS_SCHEMA).alias("findings")).select(
        F.inline("findings")
    )


def build_validation_report(
    spark: SparkSession, findings: Sequence[Finding]
) -> DataFrame:
    """Convert the findings to a DataFrame in which ``first_failure`` flags the first one with violations."""
    failure_index = next(
        (index for index, (_, _, violations) in enumerate(findings) if violations), None
    )
    return literal_table(
        spark,
        [(*finding, index == failure_index) for index, finding in enumerate(findings)],
        _VALIDATION_REPORT_SCHEMA,
    )


def raise_on_failure(report_df: DataFrame) -> None:
    """Raise for the first failure from ``build_validation_report``, listing every column that violates the same rule."""
    failures = report_df.filter(F.col("violations") > 0).collect()
    for failure in failures:
        if failure.first_failure:
            detail = ", ".join(
                f"{row.column_name} ({row.violations})"
                for row in failures
                if row.rule == failure.rule
            )
            error_class = WrongTypeError if failure.rule == "type" else BadValueError
            raise error_class(
                f"rule '{failure.rule}' is broken in: {detail}",
                failure.rule,
                failure.column_name,
                report_df,
            )


def validate(
    df: DataFrame, contract: Contract, narrowed_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``df`` if it satisfies the contract, else raise for the first violated rule.

    A schema mismatch raises before any row is read.
    """
    findings = count_violations(
        check_schema(df, contract, narrowed_types), contract, narrowed_types
    ).collect()
    raise_on_failure(build_validation_report(df.sparkSession, findings))
    return df


def first_violation(rules: Sequence[RowRule]) -> dict[str, Column]:
    """Build the ``reason`` and ``column_name`` columns for the first of ``rules`` that a row violates."""
    return {
        "reason": first_matching_label(
            (rule, is_violated) for rule, _, is_violated in rules
        ),
        "column_name": first_matching_label(
            (name, is_violated) for _, name, is_violated in rules
        ),
    }


def screen_rows(df: DataFrame, contract: Contract) -> DataFrame:
    """Annotate every row of ``df`` with its first violated rule as ``reason``, and that rule's ``column_name``.

    Among identical rows that are otherwise valid, one passes and the rest are flagged 'duplicate'. Rows with a
    null reason therefore satisfy all value rules of the contract.
    """
    violation_columns = first_violation(build_row_rules(df, contract))
    if not contract.check_duplicates:
        return replace_nan_with_null(df).withColumns(violation_columns)
    first_and_duplicates = explode_rows(
        {"reason": F.col("reason"), COPY_COUNT: F.lit(1).cast("bigint")},
        {
            "reason": F.coalesce("reason", F.lit("duplicate")),
            COPY_COUNT: F.col(COPY_COUNT) - 1,
        },
    )
    flagged_df = count_duplicates(df).withColumns(violation_columns)
    return expand_duplicates(
        flagged_df.select(*map(named, df.columns), first_and_duplicates, "column_name")
    )
