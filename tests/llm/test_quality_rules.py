import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    HASH_COLLISION_WORDS,
    collect_sorted_by_id,
    reference_split_words,
    prose,
    table,
)
from tillgrid.llm import quantiles
from tillgrid.llm.quality_rules import (
    BASE_COUNT_COLUMNS,
    drop_low_quality,
    evaluate_quality,
)
from tillgrid.llm.queries import quality_verdicts

GROUPED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def base_by_brute_force(text: str | None) -> tuple:
    words = reference_split_words(text)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def brute_force_keep_flags(docs: list[dict]) -> list[bool]:
    """Return each document's keep flag, using exact per-group quartiles rounded to their sketch bucket midpoint."""
    rule_limits = [
        (0.3, "<>"),
        (0.03, "<"),
        (0.03, ">"),
        (0.01, ">"),
        (0.06, ">"),
        (0.12, ">"),
    ]

    def compute_metrics(text: str) -> list[float | None]:
        n_words, n_chars, n_symbols, _, n_repeated, _ = base_by_brute_force(text)
        n_letters = sum(map(str.isalpha, text))
        lines = [line for line in text.split("\n") if reference_split_words(line)]
        n_line_chars = sum(map(len, lines))
        ratios = [
            (n_chars, n_words),
            (n_letters, n_chars),
            (sum(map(str.isupper, text)), n_letters),
        ]
        ratios += [
            (n_symbols, n_chars),
            (n_line_chars - sum(map(len, set(lines))), n_line_chars),
            (n_repeated, n_words),
        ]
        return [
            numerator / denominator if denominator else None
            for numerator, denominator in ratios
        ]

    def bucketed_quantile(values: list[float], q: float) -> float:
        value = values[math.ceil(q * len(values)) - 1]
        gamma = 1.005 / 0.995
        return value and gamma ** math.ceil(math.log(value, gamma)) * 2 / (gamma + 1)

    doc_metrics = [
        (
            [(doc["lang"], doc["source"]), (doc["lang"],), ()],
            compute_metrics(doc["text"]),
        )
        for doc in docs
    ]
    samples = defaultdict(list)
    for groups, values in doc_metrics:
        for group, (rule, value) in product(groups, enumerate(values)):
            samples[group, rule] += [value] * (value is not None)

    def is_outlier(groups: list[tuple], rule: int, value: float | None) -> bool:
        values = sorted(
            next(
                samples[group, rule]
                for group in groups
                if len(samples[group, rule]) >= 50 or not group
            )
        )
        (min_iqr, tails), q1, q3 = (
            rule_limits[rule],
            bucketed_quantile(values, 0.25),
            bucketed_quantile(values, 0.75),
        )
        margin = 3 * max(q3 - q1, min_iqr)
        return value is not None and (
            ("<" in tails and value < q1 - margin)
            or (">" in tails and value > q3 + margin)
        )

    return [
        not base_by_brute_force(doc["text"])[-1]
        and not any(is_outlier(groups, *metric) for metric in enumerate(values))
        for doc, (groups, values) in zip(docs, doc_metrics, strict=True)
    ]


def base_of(row) -> tuple:
    return *(row[name] for name in BASE_COUNT_COLUMNS), row.base_failed


def make_symbol_heavy_text(seed) -> str:
    return prose(seed, 100).replace(" ", "&& ")


def test_merged_sketches_approximate_overall_quantiles(spark):
    values = [0.0] * 200 + np.random.default_rng(0).lognormal(size=800).tolist()
    rows = [(0, i % 7, value) for i, value in enumerate([*values, None])]
    df = table(spark, rows, "whole int, part int, value double")
    merged = quantiles.merge(
        quantiles.sketch(df, ["whole", "part"], "value"), ["whole"]
    )
    estimated = quantiles.estimate_quantiles(
        merged, ["whole"], {"low": 0.1, "middle": 0.5, "top": 1.0}
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 1.0], method="inverted_cdf")
    assert list(estimated) == pytest.approx(
        [0, 1000, *exact], rel=quantiles.RELATIVE_ERROR
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\n \n ",
        "a a a a",
        "x\r\nx\nx",
        prose(1, 49),
        prose(1, 50),
        prose(2, 200_000),
    ]
    texts += [
        f"{prose(1, 50)} {prose(2, 25)} {prose(2, 25)}",
        f"{prose(1, 49)} {prose(2, 25)} {prose(2, 25)}",
    ]
    texts.append("x y {} x y {}".format(*HASH_COLLISION_WORDS))
    texts += ["".join(rng.choices("aA😀#< \n\t\xa0\0", k=200)) for _ in range(40)]
    docs = table(
        spark,
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
        GROUPED_DOCUMENTS_SCHEMA,
    )
    result = collect_sorted_by_id(evaluate_quality(docs))
    assert list(map(base_of, result)) == list(map(base_by_brute_force, texts))
    assert not any(row.kept for row in result if row.base_failed)


def test_thresholds_are_computed_per_group(spark, as_if_huge):
    rows = [(prose(i, 100), "aa", "news") for i in range(300)]
    rows += [(make_symbol_heavy_text(i), "aa", "code") for i in range(60)]
    rows += [(make_symbol_heavy_text(i), None, None) for i in range(60)]
    probe_groups = [
        ("aa", "news"),
        ("aa", "code"),
        ("aa", "tiny"),
        (None, None),
        (None, "tiny"),
    ]
    rows += [(make_symbol_heavy_text("probe"), *group) for group in probe_groups]
    result = collect_sorted_by_id(
        evaluate_quality(
            table(
                spark,
                [(i, *row) for i, row in enumerate(rows)],
                GROUPED_DOCUMENTS_SCHEMA,
            )
        )
    )
    assert all(row.kept for row in result[:-5])
    assert [row.kept for row in result[-5:]] == [False, True, False, True, True]
    assert "symbols" in result[-5].failed_rules


def test_drop_low_quality_preserves_columns_and_duplicate_rows(spark):
    valid_text = prose(1, 80)
    docs = table(
        spark,
        [(1, valid_text, "aa", "x")] * 2
        + [(1, "short", "aa", "x"), (None, valid_text, "aa", None)],
        GROUPED_DOCUMENTS_SCHEMA,
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.text) for row in collect_sorted_by_id(filtered_df)] == [
        (1, valid_text),
        (1, valid_text),
        (None, valid_text),
    ]
    assert evaluate_quality(table(spark, [], GROUPED_DOCUMENTS_SCHEMA)).collect() == []


def test_query_matches_brute_force_and_agrees_with_labels(spark, medium_tables):
    docs = (
        pq.read_table(f"{medium_tables}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    result = collect_sorted_by_id(quality_verdicts(spark, medium_tables))
    assert list(map(base_of, result)) == [
        base_by_brute_force(doc["text"]) for doc in docs
    ]
    assert [row.kept for row in result] == brute_force_keep_flags(docs)
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_tables}/labels.parquet").to_pylist()
    }
    for label in 0, 1:
        keep_flags = [
            row.kept
            for row in result
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        assert np.mean([flag == label for flag in keep_flags]) > 0.97
