"""Exceptions raised when a table fails schema or data validation."""

from __future__ import annotations

from pyspark.sql import DataFrame


class ContractError(Exception):
    """A table violated ``rule`` in ``column_name``. ``report`` holds the results of all rules, if evaluated."""

    def __init__(
        self, message: str, rule: str, column_name: str, report: DataFrame | None = None
    ):
        super().__init__(message)
        self.rule = rule
        self.column_name = column_name
        self.report = report


class MissingColumnError(ContractError, ValueError):
    """A required column is missing."""

    def __init__(self, column_name: str, table_name: str = "the table"):
        super().__init__(
            f"{table_name} lacks the column '{column_name}'", "absent", column_name
        )


class WrongTypeError(ContractError, TypeError):
    """A column's data type does not match the declared type."""


class BadValueError(ContractError, ValueError):
    """Rows are malformed or duplicated, or contain out-of-range, negative or missing values."""
