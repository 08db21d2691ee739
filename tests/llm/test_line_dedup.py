import random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    create_documents_df,
    collect_sorted_by_id,
    reference_split_words,
    prose,
    table,
)
from tillgrid.llm.line_dedup import RunThreshold, remove_repeated_runs
from tillgrid.llm.queries import deduplicated_lines
from tillgrid.llm.words import WHITESPACE


def brute_force_dedup(texts, threshold: RunThreshold) -> list[tuple]:
    """Deduplicate lines by comparing every run of non-blank lines, of any length, with all earlier runs."""
    seen, result = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [
            i for i, line in enumerate(lines) if reference_split_words(line)
        ]
        for start in range(len(non_blank_indices)):
            run, n_words = (), 0
            for i in non_blank_indices[start:]:
                run = (*run, lines[i].strip(WHITESPACE))
                n_words = n_words + len(reference_split_words(lines[i]))
                if run in seen and (
                    len(run) >= threshold.min_lines or n_words >= threshold.min_words
                ):
                    removed.update(range(non_blank_indices[start], i + 1))
                seen.add(run)
        deduplicated = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        result.append(
            (deduplicated if removed else text, sorted(removed), len(removed))
        )
    return result


def collect_dedup_results(df) -> list[tuple]:
    return [
        (row.text, row.removed_lines, row.n_removed_lines)
        for row in collect_sorted_by_id(df)
    ]


@pytest.mark.parametrize(
    "length", [RunThreshold(3, 50), RunThreshold(4, 6), RunThreshold(1, 1)], ids=str
)
def test_matches_brute_force_on_frequently_repeated_lines(spark, as_if_huge, length):
    rng = random.Random(0)
    lines = [
        "",
        "  ",
        "menu",
        " menu\r",
        *(prose(count, count) for count in (1, 2, 3, 4, 5, 24, 26, 49, 50)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(150)]
    assert collect_dedup_results(
        remove_repeated_runs(create_documents_df(spark, texts), length)
    ) == brute_force_dedup(texts, length)


def test_hand_computed_cases(spark):
    passage = prose(1, 51)
    cases = [
        (f"a\nb\nc\nd\n{passage}", f"a\nb\nc\nd\n{passage}"),
        ("x\na\n\nb\nc\nd\n\ny", "x\n\ny"),
        ("a\nb\nz", "a\nb\nz"),
        (f"p\n{passage}\nq", "p\nq"),
        ("a\nb\nc", ""),
        ("\n".join(["echo"] * 50_000), "echo"),
        ("", ""),
        (None, None),
    ]
    result = remove_repeated_runs(
        create_documents_df(spark, [text for text, _ in cases])
    )
    assert [row.text for row in collect_sorted_by_id(result)] == [
        expected for _, expected in cases
    ]


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = table(
        spark,
        [
            (1, "a\nb\nc"),
            (1, "a\nb\nc"),
            (None, "a\nb\nc\nd"),
            (2, "x\na\nb\nc"),
            (2, "e\nf\ng\nh"),
        ],
    )
    result = remove_repeated_runs(docs.withColumn("removed_lines", docs.score))
    assert result.columns == [*docs.columns, "removed_lines", "n_removed_lines"]
    rows = result.collect()
    expected = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "e\nf\ng\nh"),
        (2, "x"),
        (None, "d"),
    ]
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == expected
    assert {(row.lines, row.removed, row["odd.name"]) for row in rows} == {
        ("extra",) * 3
    }
    assert remove_repeated_runs(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_tables):
    texts = (
        pq.read_table(f"{medium_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert collect_dedup_results(
        deduplicated_lines(spark, medium_tables)
    ) == brute_force_dedup(texts, RunThreshold())
