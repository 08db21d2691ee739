import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import collect_sorted_by_id, table
from tests.samples import get_final_plan
from tillgrid.llm.queries import url_verdicts
from tillgrid.llm.urls import (
    ALLOW,
    BLOCK,
    MinedRule,
    apply_url_list,
    classify_urls,
    mine_rules,
    evaluate_rules,
)
from tillgrid.sources.workspace import literal_table

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
# All URLs in this module are synthetic test data.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
CASES = [
    (
        "https://WWW.Example.org/es/1?x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/123",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://win.example.org/prize", "win.example.org", "/prize", "org/", "allow"),
    ("http://example.org?a=/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://É.com/de/\nz#http://a.org/", "É.com", "/de/\nz", "com/de/", "block"),
    ("http://win.example.net/a/PRIZE7", "win.example.net", "/a/PRIZE7", None, "block"),
    ("http://win.example.net/a/PRIZE7", "win.example.net", "/a/PRIZE7", None, "block"),
    ("http://prize.example.net/win", "prize.example.net", "/win", None, "allow"),
    (
        f"http://win.net/{'a/' * 100_000}prize",
        "win.net",
        f"/{'a/' * 100_000}prize",
        None,
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_listed_rule_takes_precedence_with_mined_rules_as_fallback(spark):
    pages = table(
        spark, [(page_id, case[0]) for page_id, case in enumerate(CASES)], PAGES
    )
    rows = collect_sorted_by_id(
        classify_urls(
            pages, URL_RULES, [MinedRule(("host:win", "path:prize"), 0.95, 9)]
        ),
        "page_id",
    )
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ] == CASES
    assert (rows[4].mined_rule, rows[4].confidence, rows[4].tokens) == (
        "host:win & path:prize",
        0.95,
        "extra",
    )


def test_joined_rule_table_gives_same_verdicts_as_inline_rules(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr("tillgrid.llm.urls.INLINE_RULES", 0)
    rules_df = table(
        spark,
        [*URL_RULES.items(), ("com/de/", ALLOW), (None, BLOCK)] * 2,
        "rule string, verdict string",
    )
    pages = table(
        spark, [(page_id, case[0]) for page_id, case in enumerate(CASES)], PAGES
    )
    classified_df = classify_urls(
        pages, rules_df, [MinedRule(("host:win", "path:prize"), 0.95, 9)]
    )
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict)
        for row in collect_sorted_by_id(classified_df, "page_id")
    ] == CASES
    assert classified_df.columns == [*pages.columns, "mined_rule", "confidence"]
    for verdict in "maybe", None:
        with pytest.raises(ValueError, match="unknown verdict"):
            apply_url_list(pages, {"org/": verdict})


def test_small_rule_list_and_mined_rules_need_no_python_udf_or_shuffle(spark, tmp_path):
    literal_table(spark, [(0, "http://b.a.org/c")], PAGES).write.parquet(
        f"{tmp_path}/pages"
    )
    rules = [
        MinedRule(("host:a", "path:x"), 1.0, 9),
        MinedRule(("path:c",), 0.95, 9),
        MinedRule(("host:b",), 0.9, 9),
    ]
    classified_df = classify_urls(
        spark.read.parquet(f"{tmp_path}/pages"), URL_RULES, rules
    )
    assert not re.search("Python|Exchange", get_final_plan(classified_df))
    assert classified_df.select("mined_rule", "confidence", "verdict").collect() == [
        ("path:c", 0.95, ALLOW)
    ]


def test_block_wins_tie_between_equal_length_rules(spark):
    pages = table(spark, [(0, "http://a.net/ab")], PAGES)
    assert (
        classify_urls(pages, {"a.net/": "allow", "net/ab": "block"}, []).first().verdict
        == "block"
    )


def test_large_rule_list_matches_brute_force(spark):
    rng = random.Random(2)

    def generate_url_parts() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randint(1, 4)))
        return host, "".join(["/", *rng.choices("xy/", k=4)][: rng.randint(0, 5)])

    entries = {generate_url_parts(): rng.choice(["allow", "block"]) for _ in range(60)}
    url_parts = [generate_url_parts() for _ in range(500)] + [
        ("a." * 100_000 + "b", "/x")
    ]

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (h + p, v)
            for (h, p), v in entries.items()
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return min(
            matches,
            key=lambda entry: (-len(entry[0]), entry[1] == "allow", entry[0]),
            default=(None, None),
        )

    rules = {"".join(entry): verdict for entry, verdict in entries.items()}
    rules |= {f"site{i}.example/": "block" for i in range(100_000)}
    pages = table(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
        PAGES,
    )
    rows = collect_sorted_by_id(apply_url_list(pages, rules), "page_id")
    assert [(row.rule, row.verdict) for row in rows] == [
        find_longest_match(*parts) for parts in url_parts
    ]


@pytest.mark.parametrize(
    "basket_tokens", [0, 4, 8], ids=["all long", "some long", "none long"]
)
def test_mined_rules_match_brute_force(spark, basket_tokens):
    rng, rows, baskets = random.Random(1), [], []
    for i in range(400):
        host, path = rng.sample("abcde", 2), rng.sample("pqrs", 2)
        blocked = (
            ("a" in host and "p" in path) or "e" in host
            if rng.random() > 0.03
            else False
        )
        path += ["t", "u"] * (i % 3 == 0)
        rows.append((f"http://{'.'.join(host)}/{'/'.join(path)}/{i}", blocked))
        baskets.append(
            (
                sorted(
                    [f"host:{word}" for word in host]
                    + [f"path:{word}" for word in path]
                ),
                blocked,
            )
        )
    itemsets = [
        (itemset, label)
        for tokens, label in baskets
        for size in (1, 2, 3)
        for itemset in combinations(tokens, size)
    ]
    total_counts = Counter(itemset for itemset, _ in itemsets)
    blocked_counts = Counter(itemset for itemset, blocked in itemsets if blocked)
    strong_rules = {
        itemset
        for itemset in blocked_counts
        if blocked_counts[itemset] >= 20
        and blocked_counts[itemset] >= 0.9 * total_counts[itemset]
    }
    minimal_rules = {
        itemset
        for itemset in strong_rules
        if not any(set(other) < set(itemset) for other in strong_rules)
    }

    edge_case_rows = [rows[0]] * 200 + [("http://e/", None)] * 5
    rules = mine_rules(
        table(spark, rows + edge_case_rows, LABELLED),
        min_support=0.05,
        basket_tokens=basket_tokens,
    )
    assert (
        {rule.tokens for rule in rules}
        == minimal_rules
        >= {("host:e",), ("host:a", "path:p")}
    )
    for tokens, confidence, support in rules:
        assert (support, confidence) == (
            blocked_counts[tokens],
            pytest.approx(blocked_counts[tokens] / total_counts[tokens]),
        )


def test_many_shared_tokens_do_not_cause_itemset_explosion(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rows = [
        (f"http://{host}.net/{path}/{i}", host == "bad")
        for host in ("bad", "good")
        for i in range(10)
    ]
    assert mine_rules(table(spark, rows, LABELLED)) == [
        MinedRule(("host:bad",), 1.0, 10)
    ]


def test_finds_rule_among_many_tokens_with_higher_individual_confidence(spark):
    filler = "/".join("cdefghijklmn")
    rows = [(f"http://a.b/{filler}/{i}", True) for i in range(5)]
    rows += [(f"http://{host}/{filler}", False) for host in "ab"]
    rows += [(f"http://{host}/{i}", False) for host in "ab" for i in range(9)]
    assert mine_rules(table(spark, rows, LABELLED)) == [
        MinedRule(("host:a", "host:b"), 1.0, 5)
    ]


def test_long_allowed_urls_lower_rule_confidence(spark):
    filler = "/".join("cdefghijklmn")
    rows = [(f"http://a/{i}", True) for i in range(5)]
    rows += [(f"http://a/{filler}/{i}", False) for i in range(5)]
    rows += [(f"http://b/{filler}/{i}", True) for i in range(9)]
    assert mine_rules(table(spark, rows, LABELLED)) == [MinedRule(("host:b",), 1.0, 9)]


def test_empty_or_unusable_input_returns_empty_results(spark):
    assert mine_rules(table(spark, [], LABELLED)) == []
    assert (
        mine_rules(table(spark, [(None, True), ("http://a/", False)], LABELLED)) == []
    )
    assert classify_urls(table(spark, [], PAGES), {}, []).collect() == []


def test_query_matches_brute_force_and_rules_generalize_to_holdout_urls(
    spark, large_tables, tmp_path
):
    def split_url(url: str) -> tuple[str, ...]:
        return re.search(r"://([^/?#]*)([^?#]*)([^#]*)", url).groups()

    def get_itemsets(url: str) -> set[tuple]:
        tokens = {
            (part_index, word)
            for part_index, part in enumerate(split_url(url.lower()))
            for word in re.findall("[a-z]+", part)
        }
        return {
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(sorted(tokens), size)
        }

    urls = pq.read_table(f"{large_tables}/pages.parquet")["url"].to_pylist()
    # Synthetic labels: hosts containing a hyphen are blocked.
    labels = sorted({(url, "-" in split_url(url)[0]) for url in urls})
    train, holdout = labels[::2], labels[1::2]
    total_counts, blocked_counts = (
        Counter(
            s
            for url, blocked in train
            if blocked or include_all
            for s in get_itemsets(url)
        )
        for include_all in (1, 0)
    )
    strong_rules = {
        itemset
        for itemset, count in blocked_counts.items()
        if count >= 3 and count >= 0.9 * total_counts[itemset]
    }

    def get_expected_verdict(url: str) -> tuple:
        host = split_url(url)[0].lower()
        path = split_url(url)[1]
        matches = [
            rule
            for rule in URL_RULES
            if re.match(rf"[^/]*\.{re.escape(rule)}", f".{host}{path}")
        ]
        rule = max(matches, key=len, default=None)
        return (
            host,
            path,
            rule,
            URL_RULES.get(rule, BLOCK if get_itemsets(url) & strong_rules else ALLOW),
        )

    table(spark, list(enumerate(urls)), PAGES).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    table(spark, train, LABELLED).write.parquet(f"{tmp_path}/url_labels.parquet")
    assert [
        row[1:5]
        for row in collect_sorted_by_id(url_verdicts(spark, str(tmp_path)), "page_id")
    ] == list(map(get_expected_verdict, urls))
    metrics = evaluate_rules(
        table(spark, holdout, LABELLED), mine_rules(table(spark, train, LABELLED))
    ).first()
    assert metrics.urls == len(holdout) and min(metrics.precision, metrics.recall) > 0.9
