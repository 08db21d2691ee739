"""Numeric helpers. Both null and NaN represent missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tillgrid.functions.columns import named
from tillgrid.model import PRICE, UNITS, PanelSpec

# IEEE 754 binary16 and binary32: largest finite values, and the layout of binary16.
FLOAT16_MAX = 65504.0
FLOAT32_MAX = 3.4028234663852886e38
FLOAT16_FRACTION_BITS = 10
FLOAT16_MIN_EXPONENT = -14


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column.

    Spark treats NaN as greater than any number and propagates it through sums, whereas aggregates ignore null.
    """
    return df.select(
        *(
            (
                F.nanvl(named(field.name), F.lit(None).cast(field.dataType)).alias(
                    field.name, metadata=field.metadata
                )
                if isinstance(field.dataType, (FloatType, DoubleType))
                else named(field.name)
            )
            for field in df.schema
        )
    )


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally only over rows matching ``where``. Return 0 if there are no non-null values."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``, preserving null and NaN."""
    return (
        F.when(~F.isnan(value) & (value > high), high)
        .when(value < low, low)
        .otherwise(value)
    )


def clip_target(value: Column | str, spec: PanelSpec) -> Column:
    """Clip ``value`` to the target bounds in ``spec``."""
    return clip(
        F.col(value) if isinstance(value, str) else value,
        float(spec.clip_low),
        float(spec.clip_high),
    )


def revenue() -> Column:
    """Compute price times units in double precision, regardless of the input column types."""
    return F.col(PRICE).cast("double") * F.col(UNITS).cast("double")


def to_float16(value: Column) -> Column:
    """Round a double of magnitude up to ``FLOAT16_MAX`` to half precision, with ties to even."""
    exponent = F.greatest(F.floor(F.log2(F.abs(value))), F.lit(FLOAT16_MIN_EXPONENT))
    spacing = F.pow(2.0, exponent - FLOAT16_FRACTION_BITS)
    return F.rint(value / spacing) * spacing


def to_float32(value: Column) -> Column:
    """Round to single precision, with ties to even, and return the result as a double."""
    return value.cast("float").cast("double")
