"""Helpers for quoting, validating and renaming DataFrame columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.errors import MissingColumnError


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with the literal name ``name``, even if it contains dots or backticks."""
    return F.col(quoted(name))


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "the table"
) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnError`` for the first of ``names`` that is missing."""
    existing_cols = set(df.columns)
    for name in names:
        if name not in existing_cols:
            raise MissingColumnError(name, table_name)
    return df


def with_positional_names(df: DataFrame) -> tuple[DataFrame, Callable[[str], str]]:
    """Rename columns by position to avoid collisions with temporary columns.

    Return the renamed DataFrame and a case-insensitive lookup function from original to positional names.
    """
    positional_names = [f"column_{position}" for position in range(len(df.columns))]
    name_mapping = dict(zip(map(str.lower, df.columns), positional_names, strict=True))

    def get_positional_name(name: str) -> str:
        if name.lower() not in name_mapping:
            raise MissingColumnError(name)
        return name_mapping[name.lower()]

    return df.toDF(*positional_names), get_positional_name


def restore_column_names(
    positional_df: DataFrame, original_df: DataFrame, added_cols: Mapping[str, str]
) -> DataFrame:
    """Undo ``with_positional_names``.

    ``added_cols`` maps output names to temporary columns. Each replaces any original column of the same name.
    """
    columns = {
        name.lower(): F.col(f"column_{position}").alias(name)
        for position, name in enumerate(original_df.columns)
    }
    columns |= {
        name.lower(): F.col(temp_col).alias(name)
        for name, temp_col in added_cols.items()
    }
    return positional_df.select(*columns.values())


def first_matching_label(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return the label of the first ``(label, condition)`` whose condition is true, or null if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions),
        F.lit(None).cast("string"),
    )


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Explode one input row into several, each given as a mapping from column name to value."""
    return F.inline(
        F.array(
            *(
                F.struct(*(value.alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )
