"""Data contracts: the expected schema and data quality rules for a table."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.functions.columns import require_columns
from tillgrid.model import ITEM, MONTH, PRICE, SHOP, UNITS
from tillgrid.operators.narrowing import INTEGER_TYPES
from tillgrid.operators.profiling import ValueRange, column_types, value_ranges
from tillgrid.sources import files


@dataclass(frozen=True)
class Contract:
    """Validation rules for a table. Columns not listed in the contract are allowed.

    ``types`` maps columns to type names (int8 to float64, or a Spark type such as string) and ``ranges``
    to inclusive bounds; an empty mapping disables the rule. The other three rules apply to all columns.
    By default, ``check_negative`` is enabled only when ``ranges`` is non-empty.
    """

    types: Mapping[str, str] = field(default_factory=dict)
    ranges: Mapping[str, ValueRange] = field(default_factory=dict)
    check_negative: bool | None = None
    check_missing: bool = True
    check_duplicates: bool = True

    @property
    def forbids_negatives(self) -> bool:
        return bool(self.ranges) if self.check_negative is None else self.check_negative

    def without(self, *rules: str) -> Contract:
        """Return a copy with the given rules disabled: 'type', 'range', 'negative', 'missing' or 'duplicate'."""
        overrides = {
            "type": ("types", {}),
            "range": ("ranges", {}),
            "negative": ("check_negative", False),
            "missing": ("check_missing", False),
            "duplicate": ("check_duplicates", False),
        }
        if unknown := set(rules) - set(overrides):
            raise ValueError(f"unknown rules: {sorted(unknown)}")
        return replace(
            self,
            **{
                "check_negative": self.forbids_negatives,
                **dict(overrides[rule] for rule in rules),
            },
        )

    def beyond(self, other: Contract) -> Contract:
        """Return a contract containing only the value rules that are stricter than those of ``other``."""

        def is_stricter(name: str, bounds: ValueRange) -> bool:
            (low, high), (other_low, other_high) = bounds, other.ranges.get(
                name, (None, None)
            )
            is_low_stricter = low is not None and (other_low is None or low > other_low)
            return is_low_stricter or (
                high is not None and (other_high is None or high < other_high)
            )

        return Contract(
            ranges={
                name: bounds
                for name, bounds in self.ranges.items()
                if is_stricter(name, bounds)
            },
            check_negative=self.forbids_negatives and not other.forbids_negatives,
            check_missing=self.check_missing and not other.check_missing,
            check_duplicates=self.check_duplicates and not other.check_duplicates,
        )

    def with_id_limit(self, column: str, max_id: int | None) -> Contract:
        """Return a copy with ``column`` ranging from 0 to ``max_id``, using the narrowest integer type that fits."""
        candidate_types = (
            name
            for name, int_type in INTEGER_TYPES.items()
            if max_id is not None and max_id < int_type.high
        )
        types = (
            {**self.types, column: next(candidate_types, "int64")} if self.types else {}
        )
        return replace(self, types=types, ranges={**self.ranges, column: (0, max_id)})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the contract to a new JSON file at ``path``."""
        files.write_new_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Contract:
        """Load a contract from a saved or hand-written JSON file. Missing fields use their defaults."""
        return cls.from_json(json.loads(files.read_text(spark, path)))

    @classmethod
    def from_json(cls, data: Mapping) -> Contract:
        return cls(
            **{
                **data,
                "ranges": {
                    name: tuple(bounds)
                    for name, bounds in data.get("ranges", {}).items()
                },
            }
        )


# The declared types and inclusive value ranges of the five sales fields.
SALES_CONTRACT = Contract(
    types={
        MONTH: "int8",
        SHOP: "int8",
        ITEM: "int16",
        PRICE: "float16",
        UNITS: "float16",
    },
    ranges={
        MONTH: (0, 33),
        SHOP: (0, 59),
        ITEM: (0, 22169),
        PRICE: (0.07, 42980.0),
        UNITS: (0, 669),
    },
)


def infer_contract(
    df: DataFrame,
    types: Mapping[str, str] | None = None,
    ranges: Mapping[str, ValueRange] | None = None,
    **rule_flags,
) -> Contract:
    """Build a contract from ``df``, inferring ``types`` and ``ranges`` unless they are provided."""
    return Contract(
        types=column_types(df) if types is None else types,
        ranges=value_ranges(df) if ranges is None else ranges,
        **rule_flags,
    )


def adapt_contract_to_catalog(
    catalog: DataFrame, contract: Contract = SALES_CONTRACT
) -> Contract:
    """Return ``contract`` with the item id range and type set to cover 0 through the maximum id in ``catalog``."""
    max_id = (
        require_columns(catalog, [ITEM], "item_catalog").agg(F.max(ITEM)).first()[0]
    )
    return contract.with_id_limit(ITEM, max_id)
