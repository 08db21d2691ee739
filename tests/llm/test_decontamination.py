import random
from collections import Counter

import pyarrow.parquet as pq

from tests.llm.corpus import (
    create_documents_df,
    collect_sorted_by_id,
    prose,
    table,
    words,
)
from tillgrid.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    search_benchmark,
)
from tillgrid.llm.queries import benchmark_contamination
from tillgrid.llm.templates import Canonicaliser

BENCHMARK_SCHEMA = "item_id long, text string"
# Synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{a} walks {n} {u} to the market while {b} cycles {m} {u} along the river. If {c} keeps {p} pace all morning, "
    "how many {v} will {d} still have to cover before they meet?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Ann", b="Bob", c="Ann", d="Bob", n=3, m=12, u="km", v="km", p="her"
)
CONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    a="Joe Lee",
    b="Zoë",
    c="Joe Lee",
    d="Zoë",
    n="2.5",
    m="twenty five",
    u="miles",
    v="mile",
    p="his",
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    a="Joe", b="Zoë", c="Kim", d="Joe", n=4, m=9, u="miles", v="hours", p="his"
)
PASSAGE = words("item", 40)
UNITS = ["km", "hours"]
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (2, " ".join(PASSAGE)),
    (3, "which river runs through the capital"),
]
BENCHMARK += [(1, ORIGINAL_QUESTION), (4, None), (5, "")]


def within(text: str) -> str:
    return f"{prose(1, 60)}. {text} {prose(2, 60)}"


def test_templates_have_typed_placeholders():
    def to_template(text):
        return Canonicaliser()(text)[1].tokens.tolist()

    assert to_template("Ann walks 3 km") == to_template(
        "Joe Bloggs walks 1,002.5 miles"
    )
    assert to_template("Ann walks 3 km") not in (
        to_template("3 walks Ann km"),
        to_template("Ann runs 3 km"),
    )


def test_detects_copies_and_consistent_variants(spark, as_if_huge):
    cases = [
        (within(ORIGINAL_QUESTION), [1], False),
        (within(ORIGINAL_QUESTION.upper().replace(" ", "!! ")), [1], False),
        (within(ORIGINAL_QUESTION.title()), [1], False),
        (within(CONSISTENT_VARIANT), [1], True),
        (within(INCONSISTENT_VARIANT), [], False),
        (within(" ".join(PASSAGE[5:18])), [2], False),
        (within(" ".join(PASSAGE[5:17])), [], False),
        (within(" ".join([*PASSAGE[:10], "aside", *PASSAGE[10:20]])), [2], False),
        (
            within(f"Which river runs through the capital? {' '.join(PASSAGE)}"),
            [2, 3],
            False,
        ),
        (f"{prose(3, 300_000)} {CONSISTENT_VARIANT}", [1], True),
        (prose(4, 500), [], False),
        ("", [], False),
        (None, [], False),
    ]
    result_df = find_contamination(
        create_documents_df(spark, [case[0] for case in cases]),
        table(spark, BENCHMARK, BENCHMARK_SCHEMA),
    )
    result = collect_sorted_by_id(result_df)
    assert [(row.item_ids, row.reparameterised) for row in result] == [
        case[1:] for case in cases
    ]
    assert [row.contaminated for row in result] == [bool(case[1]) for case in cases]
    assert [result[i].coverage for i in (0, 3, 5, 6)] == [1.0, 1.0, 13 / 40, 0.0]


def test_shared_passage_reports_shortest_item_and_counts_all_items(spark, as_if_huge):
    preamble = words("preamble", 20)
    suffixes = [
        words(item_id, 10 if item_id == 7 else 20, "bb") for item_id in range(300)
    ]
    items = [
        (item_id, " ".join([*preamble, f"q{item_id}", *suffixes[item_id]]))
        for item_id in range(300)
    ]
    texts = [
        " ".join(preamble),
        items[42][1],
        " ".join([*preamble[-9:], "q5", *suffixes[5][:3]]),
        " ".join(preamble[:12]),
    ]
    result = collect_sorted_by_id(
        find_contamination(
            create_documents_df(spark, map(within, texts)),
            table(spark, items, BENCHMARK_SCHEMA),
        )
    )
    assert [(row.item_ids, row.coverage) for row in result] == [
        ([7], 20 / 31),
        ([7, 42], 1.0),
        ([5], 13 / 41),
        ([], 0),
    ]
    assert [row.n_items for row in result] == [300, 300, 1, 0]


def test_items_sharing_a_template_are_matched_once(spark):
    names = [name.title() for name in sorted(set(words("names", 200, "bb")))]
    variants = [
        QUESTION_TEMPLATE.format(
            a=name, b="Bob", c=name, d="Bob", n=3, m=4, u="km", v="km", p="her"
        )
        for name in names
    ]
    docs = create_documents_df(
        spark, [CONSISTENT_VARIANT, INCONSISTENT_VARIANT, variants[9]]
    )
    result = collect_sorted_by_id(
        find_contamination(
            docs, table(spark, list(enumerate(variants)), BENCHMARK_SCHEMA)
        )
    )
    assert [(row.item_ids, row.coverage) for row in result] == [
        ([0], 1.0),
        ([], 0.0),
        ([0, 9], 1.0),
    ]
    assert [row.n_items for row in result] == [len(variants), 0, len(variants)]


def test_coverage_of_overlapping_items_matches_brute_force(spark):
    rng = random.Random(1)
    phrases = [words(seed, rng.randint(4, 12)) for seed in range(14)]
    items, texts = (
        [sum(rng.sample(phrases, rng.randint(2, 4)), []) for _ in range(60)]
        for _ in range(2)
    )

    def compute_coverage(item: list[str], text: list[str]) -> float:
        match_starts = [
            i
            for i in range(len(item) - 7)
            if f" {' '.join(item[i : i + 8])} " in f" {' '.join(text)} "
        ]
        num_covered = len({i + j for i in match_starts for j in range(8)})
        return (
            num_covered / len(item)
            if num_covered >= 13 or num_covered / len(item) >= 0.8
            else 0.0
        )

    expected = [max(compute_coverage(item, text) for item in items) for text in texts]
    benchmark = table(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA)
    result = collect_sorted_by_id(
        find_contamination(create_documents_df(spark, map(" ".join, texts)), benchmark)
    )
    assert [row.coverage for row in result] == expected
    assert 0 < expected.count(0.0) < 30


def reference_coverage(item: list[str], text: list[str]) -> float:
    """Compute coverage by trying every offset, both verbatim and as a template. Assumes no adjacent placeholders."""

    def canonicalise(word: str) -> str:
        return (
            "<name>"
            if word.istitle()
            else "<number>" if word.isdigit() else "<unit>" if word in UNITS else word
        )

    covered = set()
    for item_tokens, doc_tokens in (item, text), (
        list(map(canonicalise, item)),
        list(map(canonicalise, text)),
    ):
        ngram_size = (
            min(8, len(item)) if item_tokens is item else max(5, min(8, len(item)))
        )
        for offset in range(-len(item), len(text)):
            starts = range(max(0, -offset), len(item) - ngram_size + 1)
            match_starts = [
                i
                for i in starts
                if item_tokens[i : i + ngram_size]
                == doc_tokens[i + offset : i + offset + ngram_size]
            ]
            valid_starts = [
                i
                for i in match_starts
                if sum("<" not in word for word in item_tokens[i : i + ngram_size]) >= 3
            ]
            positions = {i + j for i in valid_starts for j in range(ngram_size)}
            bindings = {
                (item[i], text[i + offset])
                for i in positions
                if item_tokens[i] in ("<name>", "<unit>")
            }
            if (
                len(bindings)
                == len({item_value for item_value, _ in bindings})
                == len({doc_value for _, doc_value in bindings})
            ):
                covered |= positions
    return (
        len(covered) / len(item)
        if len(covered) >= 13 or len(covered) / len(item) >= 0.8
        else 0.0
    )


def test_links_and_counts_match_brute_force(spark):
    rng = random.Random(2)
    slot_values = [["Ann", "Bob", "Cy"], ["3", "40"], UNITS]
    phrases = [
        [(word, rng.choice([*slot_values, None])) for word in words(seed, 3 + seed % 5)]
        for seed in range(7)
    ]

    def generate_tokens(num_phrases: int) -> list[str]:
        parts = sum(rng.sample(phrases, num_phrases), [])
        return [
            token
            for word, slot in parts
            for token in ([word, rng.choice(slot)] if slot else [word])
        ]

    items, texts = [generate_tokens(rng.randint(1, 3)) for _ in range(70)], [
        generate_tokens(4) for _ in range(50)
    ]
    items, texts = [*items, *items[:9], words("nowhere", 20)], texts + items[:20]
    pair_coverages = (
        (doc_id, item_id, reference_coverage(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    )
    expected = [link for link in pair_coverages if link[2]]

    benchmark = table(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA)
    matches = search_benchmark(
        create_documents_df(spark, map(" ".join, texts)), benchmark
    )
    assert sorted(matches.links().collect()) == expected
    result = matches.by_document().filter("contaminated").collect()
    assert {row.doc_id: row.n_items for row in result} == Counter(
        doc_id for doc_id, _, _ in expected
    )
    assert any(row.n_items > len(row.item_ids) for row in result) and any(
        row.reparameterised for row in result
    )
    leaked_by_item = dict(matches.by_item().collect())
    assert (
        len(leaked_by_item) == len(items)
        and all(leaked_by_item[item_id] for _, item_id, _ in expected)
        and not leaked_by_item[len(items) - 1]
    )


def test_detects_short_and_cjk_items_and_checks_number_consistency(spark):
    # Synthetic benchmark questions.
    numeric_template = (
        "Ann buys {} apples at the market and then gives all {} of them to a friend."
    )
    items = [
        "Who wrote Moby Dick?",
        "《红楼梦》的作者是谁？",
        "Define entropy.",
        numeric_template.format(5, "five"),
    ]
    cases = [
        (within("who wrote MOBY DICK"), [0], True),
        (within("Who wrote Jane Eyre?"), [], None),
        ("老师问我们《红楼梦》的作者是谁？没有人回答。", [1], True),
        ("老师问我们这本书的作者是谁", [], None),
        (within("\nDefine entropy.\n"), [2], True),
        (within("we define entropy as"), [], None),
        (within(numeric_template.format("four", 4)), [3], True),
        (within(numeric_template.format(4, 9)), [3], False),
    ]
    result_df = find_contamination(
        create_documents_df(spark, [case[0] for case in cases]),
        table(spark, enumerate(items), BENCHMARK_SCHEMA),
    )
    assert [
        (row.item_ids, row.numbers_consistent)
        for row in collect_sorted_by_id(result_df)
    ] == [case[1:] for case in cases]


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    rows = [
        (1, CONSISTENT_VARIANT),
        (1, "clean"),
        (1, "clean"),
        (None, ORIGINAL_QUESTION),
        (None, "fine"),
    ]
    docs = table(spark, rows)
    benchmark = table(spark, [(None, ORIGINAL_QUESTION)], BENCHMARK_SCHEMA)
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert [(row.doc_id, row.text) for row in collect_sorted_by_id(clean_df)] == [
        (1, "clean"),
        (1, "clean"),
        (None, "fine"),
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            create_documents_df(spark, [ORIGINAL_QUESTION]),
            table(spark, [], BENCHMARK_SCHEMA),
        )
        .first()
        .contaminated
    )


def test_query_matches_brute_force_substring_search(spark, medium_tables):
    items = pq.read_table(f"{medium_tables}/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    expected = {
        doc["doc_id"]: any(item.upper() in doc["text"].upper() for item in items)
        for doc in docs
    }
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, medium_tables).collect()
    } == expected
