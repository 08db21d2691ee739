"""Sets of history months encoded as bitsets over a few integers.

A fixed-width buffer lets Spark use its fast hash aggregation, which a list per group would prevent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillgrid.model import MONTH, PanelSpec

MONTHS_PER_WORD = 62


def _word_offsets(spec: PanelSpec) -> range:
    return range(0, spec.scoring_month, MONTHS_PER_WORD)


def _low_bits_mask(num_bits: Column) -> Column:
    clamped_bits = F.least(F.greatest(num_bits, F.lit(0)), F.lit(MONTHS_PER_WORD))
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), clamped_bits) - 1


@dataclass(frozen=True)
class MonthSet:
    """A bitset expression for a set of months. Supports intersection (``&``) and difference (``-``)."""

    words: list[Column]

    @classmethod
    def between(
        cls, first_month: Column, last_month: Column, spec: PanelSpec
    ) -> MonthSet:
        """Build the set of months from ``first_month`` to ``last_month``, inclusive."""
        return cls(
            [
                _low_bits_mask(last_month + 1 - offset)
                - _low_bits_mask(first_month - offset)
                for offset in _word_offsets(spec)
            ]
        )

    @classmethod
    def of(cls, column: str, spec: PanelSpec) -> MonthSet:
        """Read a set from an array column created by ``stored_as``."""
        return cls([F.get(column, index) for index in range(len(_word_offsets(spec)))])

    def stored_as(self, column: str) -> Column:
        return F.array(*self.words).alias(column)

    def __and__(self, other: MonthSet) -> MonthSet:
        return MonthSet(
            [
                left.bitwiseAND(right)
                for left, right in zip(self.words, other.words, strict=True)
            ]
        )

    def __sub__(self, other: MonthSet) -> MonthSet:
        return self & MonthSet([F.bitwise_not(word) for word in other.words])

    def size(self) -> Column:
        return sum(F.bit_count(word) for word in self.words)

    def longest_run(self) -> Column:
        """Return the length of the longest run of consecutive months, or 0 for the empty set."""
        bits = F.concat(
            *(
                F.lpad(F.bin(word), MONTHS_PER_WORD, "0")
                for word in reversed(self.words)
            )
        )
        return F.length(F.array_max(F.split(bits, "0+")))


def collect_month_set(spec: PanelSpec) -> MonthSet:
    """Aggregate each group into the set of history months in which it has rows."""
    return MonthSet(
        [
            F.bit_or(word)
            for word in MonthSet.between(F.col(MONTH), F.col(MONTH), spec).words
        ]
    )
