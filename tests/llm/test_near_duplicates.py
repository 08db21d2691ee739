import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    HASH_COLLISION_WORDS,
    create_documents_df,
    collect_sorted_by_id,
    reference_split_words,
    prose,
    table,
    words,
)
from tillgrid.llm import verification
from tillgrid.llm.components import connected_components
from tillgrid.llm.minhash import MinHash
from tillgrid.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillgrid.llm.queries import near_duplicate_components
from tillgrid.sources.workspace import literal_table

TRIGRAM_MINHASH = MinHash(shingle_words=3, percent=85)


def reference_component_roots(n_nodes: int, edges) -> list[int]:
    roots = np.arange(n_nodes)
    for a, b in edges:
        roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
    return roots.tolist()


def brute_force_groups(texts, minhash: MinHash) -> list[tuple]:
    shingles = []
    for text in texts:
        tokens = reference_split_words(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        width = min(minhash.shingle_words, len(tokens))
        shingles.append(
            {
                " ".join(tokens[i : i + width])
                for i in range(len(tokens) - width + 1)
                if tokens
            }
        )
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap
        >= minhash.percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return [
        (i, len(shingles[i]), root, i == root)
        for i, root in enumerate(reference_component_roots(len(shingles), edges))
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts by editing earlier ones, so many pairs are near the similarity threshold and matches chain."""
    rng = random.Random(seed)
    texts = [words(f"{seed} {i}", 120) for i in range(4)]
    for variant in range(300):
        edited = list(rng.choice(texts[:1] if variant % 3 == 0 else texts))
        for _ in range(rng.randint(0, 4)):
            edited[rng.randrange(len(edited))] = rng.choice(
                ["the", "The", f"edit{variant}"]
            )
        texts.append(edited[: -rng.randint(1, 8)] if rng.random() < 0.2 else edited)
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def test_signatures_estimate_jaccard_similarity():
    errors = []
    for seed in range(50):
        a, b = (TRIGRAM_MINHASH.shingles(prose(seed, count)) for count in (2000, 1700))
        errors.append(
            np.mean(TRIGRAM_MINHASH.signature(a) == TRIGRAM_MINHASH.signature(b))
            - len(b) / len(a)
        )
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.04
    assert (
        1 - 0.85**TRIGRAM_MINHASH.band_rows
    ) ** TRIGRAM_MINHASH.bands <= TRIGRAM_MINHASH.miss_rate


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((99, leaf) for leaf in range(40, 99)),
        (150, 150),
    ]
    edges += [tuple(rng.sample(range(100, 200), 2)) for _ in range(60)] * 2
    result = connected_components(
        literal_table(spark, [*edges, (3, None)], "a long, b long")
    ).collect()
    assert sorted(result) == [
        (node, root)
        for node, root in enumerate(reference_component_roots(200, edges))
        if node != root
    ]


@pytest.mark.parametrize(
    ("minhash", "block"),
    [(TRIGRAM_MINHASH, 4000), (MinHash(), verification.BLOCK_SHINGLES)],
)
def test_groups_match_brute_force_for_any_block_size(
    spark, as_if_huge, monkeypatch, minhash, block
):
    monkeypatch.setattr(verification, "BLOCK_SHINGLES", block)
    texts = generate_near_duplicates(block)
    assert collect_sorted_by_id(
        find_near_duplicate_groups(create_documents_df(spark, texts), minhash)
    ) == brute_force_groups(texts, minhash)


def test_splitting_every_candidate_group_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(verification, "CROWDED_BLOCKS", 0)
    monkeypatch.setattr(verification, "GROUPS_PER_LIST", 2)
    texts = generate_near_duplicates(1)
    result = collect_sorted_by_id(
        find_near_duplicate_groups(create_documents_df(spark, texts), TRIGRAM_MINHASH)
    )
    assert result == brute_force_groups(texts, TRIGRAM_MINHASH)


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    boilerplate = prose("site", 150)
    tiles = []
    original_tiles = verification._tiles
    texts = [
        f"{boilerplate} {prose(page, length)}"
        for page in range(150)
        for length in (60, 57)
    ]
    monkeypatch.setattr(verification, "BLOCK_SHINGLES", 1500)
    monkeypatch.setattr(verification, "CROWDED_BLOCKS", 1)
    monkeypatch.setattr(
        verification,
        "_tiles",
        lambda *args: tiles.append(original_tiles(*args)) or tiles[-1],
    )
    result = collect_sorted_by_id(
        find_near_duplicate_groups(create_documents_df(spark, texts), TRIGRAM_MINHASH)
    )
    assert (
        result == brute_force_groups(texts, TRIGRAM_MINHASH)
        and sum(row.kept for row in result) == 150
    )
    assert tiles[0].count() < 10 * len(texts)


def test_rare_shingles_link_a_pair_exactly_at_the_threshold(spark):
    shingle_sets = [range(20), range(3, 20), range(100, 120), range(104, 120)]
    rows = [
        (doc_id, len(shingles), list(shingles))
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    shingles_df = literal_table(
        spark, rows, "doc long, size long, shingles array<long>"
    )
    assert verification._link_by_rare_shingles(shingles_df, TRIGRAM_MINHASH).filter(
        "doc != first"
    ).collect() == [(1, 0)]


def test_edge_case_texts_and_threshold_boundary(spark):
    long_text = prose("long", 100_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one",
        "É",
        "é",
        long_text,
        f"{long_text} end",
    ]
    texts += [
        prose(1, 22),
        prose(1, 19),
        prose(2, 22),
        prose(2, 18),
        f"{long_text[:300_000]} {prose(3, 50_000)}",
    ]
    texts += HASH_COLLISION_WORDS
    result = collect_sorted_by_id(
        find_near_duplicate_groups(create_documents_df(spark, texts), TRIGRAM_MINHASH)
    )
    assert result == brute_force_groups(texts, TRIGRAM_MINHASH)
    assert [row.doc_id for row in result if not row.kept] == [5, 10, 12]


@pytest.mark.parametrize(
    "ending", ["", " more"], ids=["equal hashes", "similar hashes"]
)
def test_hash_collisions_cause_no_false_positives_or_negatives(spark, ending):
    class CollidingMinHash(MinHash):
        def shingles(self, text: str) -> np.ndarray:
            return MinHash.shingles(self, text if self.seed else text.replace("x", "a"))

    original = prose(1, 60)
    colliding = original.replace("a", "x") + ending
    texts = [original, colliding, colliding.upper(), f"{colliding}{ending}"]
    result = collect_sorted_by_id(
        find_near_duplicate_groups(
            create_documents_df(spark, texts), CollidingMinHash(3, 85)
        )
    )
    assert result == brute_force_groups(texts, TRIGRAM_MINHASH) and [
        row.component_id for row in result
    ] == [0, 1, 1, 1]


def test_different_seeds_give_disjoint_hashes_for_the_same_shingles():
    text = "One\x0btwo\x1cthree\xa0É é\x85 ONE\ttwo\x1cthree\xa0É é\x85"
    first, second = (MinHash(3, 85, seed=seed).shingles(text) for seed in (0, 1))
    assert len(first) == len(second) == len(
        TRIGRAM_MINHASH._written_shingles(text)
    ) == 3 and not set(first) & set(second)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    first, second, third = (prose(seed, 80) for seed in range(3))
    rows = [(1, first), (1, first), (1, second), (2, f"{second} more")]
    rows += [(None, f"{first} more"), (None, third), (3, None)]
    docs = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(1, first), (1, second), (3, None), (None, third)]
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str
    ) == sorted(expected, key=str)


def test_documents_are_also_matched_on_their_original_text(spark):
    first = prose(1, 200)
    second = prose(2, 200)
    suffix = prose(3, 10)
    versions = [
        (1, first, first),
        (2, f"{first}\n{suffix}", suffix),
        (3, f"{second}\n{suffix}", suffix),
        (4, f"{second}\nonly this stays", "only this stays"),
        (5, first, "some other document with that id"),
        (6, f"{first}\nthe id is ambiguous", "the id is ambiguous"),
        (None, f"{first}\nno id", "no id"),
    ]
    original_df = table(
        spark, [(0, first), (6, second), *(version[:2] for version in versions * 2)]
    )
    deduplicated_df = drop_near_duplicates(
        table(spark, [version[::2] for version in versions + versions[:2]]),
        uncut=original_df,
    )
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        1,
        5,
        6,
        None,
    ]


def test_empty_table(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_and_sql(spark, medium_tables):
    texts = (
        pq.read_table(f"{medium_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    result = near_duplicate_components(spark, medium_tables)
    assert collect_sorted_by_id(result) == brute_force_groups(texts, TRIGRAM_MINHASH)
    assert_matches_sql(result.toArrow(), near_duplicate_components, medium_tables)
