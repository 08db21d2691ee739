"""Helpers for building small test corpora for the text operators. All words are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.sources.workspace import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "aa": "ka lo mi ra tu ne ko sa".split(),
    "bb": "sch ber ung ein ach tz ö ver".split(),
    "cc": "eau oi é que ment ier aux ç".split(),
    "dd": "ка ло ми ра ту не жи щу".split(),
    "ee": "ka lo mi ra zy wp gh fu".split(),
}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """doc row key hash count size line lines number score kept rule verdict host path bucket root leader matches
license terms coverage decoded piece_ids lang_pred ambiguous predicted n_words removed segment tokens windows""".split()
# The Thue-Morse word and its complement, which have the same polynomial hash modulo 2 ** 64 for every odd base.
HASH_COLLISION_WORDS = [
    "".join(letters[i.bit_count() % 2] for i in range(2048)) for letters in ("ab", "ba")
]


def words(seed, count: int, language: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def prose(seed, count: int, language: str = "aa") -> str:
    return " ".join(words(seed, count, language))


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns named to collide with the operators' own."""
    df = literal_table(spark, rows, schema).repartition(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
            if name not in df.columns
        }
    )


def create_documents_df(spark, texts) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def collect_sorted_by_id(df: DataFrame, column: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[column] is None, row[column]))
