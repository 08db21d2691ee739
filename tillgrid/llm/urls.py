"""Filter URLs using a manually maintained allow/block list and association rules mined from labelled URLs.

Each URL is treated as a basket of tokens such as ``host:casino`` or ``path:login``. FP-growth finds itemsets that
co-occur with the "blocked" label, and those with enough support and confidence become rules. Mining and matching
use only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.functions.columns import named
from tillgrid.llm.frames import constant, store, sanitize_text, with_findings
from tillgrid.sizing import max_tasks
from tillgrid.sources.workspace import literal_table

ALLOW, BLOCK = "allow", "block"
# Lists of up to this many rules are inlined into the query plan; longer ones are joined. Results are the same.
INLINE_RULES = 64

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_URL_PART_NAMES = ("host", "path", "query")


class MinedRule(NamedTuple):
    """An association rule that blocks URLs containing all of ``tokens``.

    ``support`` is the number of matching URLs labelled as blocked, and ``confidence`` is their fraction of all
    matching labelled URLs.
    """

    tokens: tuple[str, ...]
    confidence: float
    support: int


def tokenize_url(url: Column) -> Column:
    """Return the distinct lowercased alphabetic tokens in a URL's host, path and query, prefixed with the part name."""

    def tokenize_part(group_index: int, part: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index)),
            F.lit(r"\p{L}+"),
            0,
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(
        F.concat(
            *(
                tokenize_part(group_index, part)
                for group_index, part in enumerate(_URL_PART_NAMES, 1)
            )
        )
    )


def apply_url_list(
    pages: DataFrame, listed: Mapping[str, str] | DataFrame, url_column: str = "url"
) -> DataFrame:
    """Add the URL's ``host`` and ``path``, the longest matching ``rule`` in the list, and its ``verdict``.

    ``listed`` maps rules like ``example.org/es/`` to ``allow`` or ``block``, or is a DataFrame of any size with
    ``rule`` and ``verdict`` columns, in which null rules are ignored. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. ``block`` takes precedence among rules of equal length, and both columns
    are null if no rule matches. A null URL, or one without ``://``, has an empty host and path. A short list
    requires no shuffle.
    """
    url = sanitize_text(url_column)
    host = F.translate(
        F.regexp_extract(url, _URL_PARTS_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    parsed_df = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _URL_PARTS_PATTERN, 2)}
    )
    entries = _parse_list_entries(pages, listed)
    if len(head_rows := entries.take(INLINE_RULES + 1)) <= INLINE_RULES:
        inlined = constant(
            [row.asDict(recursive=True) for row in head_rows],
            f"array<{entries.schema.simpleString()}>",
        )
        matched_df = parsed_df.withColumn(
            "rule", F.array_min(F.filter(inlined, _matches_list_entry)["entry"])
        )
    else:
        matched_df = _join_list_entries(parsed_df, store(entries))
    return matched_df.withColumns(
        {name: F.col("rule")[name] for name in ("rule", "verdict")}
    )


def mine_rules(
    labelled: DataFrame,
    url_column: str = "url",
    blocked_column: str = "blocked",
    min_support: float = 0.001,
    min_urls: int = 3,
    min_confidence: float = 0.9,
    max_rule_tokens: int = 3,
    basket_tokens: int = 8,
) -> list[MinedRule]:
    """Mine rules of up to ``max_rule_tokens`` tokens that predict the boolean ``blocked_column``, strongest first.

    A rule must reach ``min_confidence`` and be supported by at least ``min_urls`` URLs and a ``min_support`` fraction
    of all labelled URLs. Supersets of another rule are pruned. Rows are deduplicated, unlabelled rows are ignored,
    and no rules are returned if no URL is blocked. A null or empty URL counts as one example with no tokens.

    Support and confidence are exact over all tokens of all URLs. FP-growth has no depth limit, and its itemset count
    doubles with each token, so itemsets in URLs with more than ``basket_tokens`` frequent tokens are counted
    separately. That setting does not affect the result. The number of rules does not grow with the number of URLs:
    it is at most the mean number of itemsets per URL divided by ``min_support``.
    """
    examples = labelled.select(
        sanitize_text(url_column).alias("url"),
        named(blocked_column).cast("boolean").alias("blocked"),
    )
    examples = store(
        examples.dropna().distinct().withColumn("tokens", tokenize_url(F.col("url")))
    )
    min_count = max(min_urls, math.ceil(min_support * examples.count()))
    baskets = store(
        _build_baskets(examples, min_count).withColumn(
            "is_long", F.size("tokens") > basket_tokens
        )
    )
    candidates = _mine_fp_growth_rules(
        baskets.filter(~F.col("is_long")), min_count, min_confidence
    )
    for itemsets in _mine_long_basket_itemsets(
        baskets, min_count, min_confidence, max_rule_tokens
    ):
        candidates = candidates.join(itemsets, "tokens", "left_anti").unionByName(
            itemsets
        )
    rules_df = candidates.filter(
        (F.col("confidence") >= min_confidence) & (F.size("tokens") <= max_rule_tokens)
    )
    rules = [
        MinedRule(tuple(row.tokens), row.confidence, row.support)
        for row in rules_df.collect()
    ]
    antecedents = {rule.tokens for rule in rules}

    def is_minimal(rule: MinedRule) -> bool:
        return not any(
            subset in antecedents
            for size in range(len(rule.tokens))
            for subset in combinations(rule.tokens, size)
        )

    return sorted(
        filter(is_minimal, rules),
        key=lambda rule: (-rule.confidence, -rule.support, rule.tokens),
    )


def classify_urls(
    pages: DataFrame,
    listed: Mapping[str, str] | DataFrame,
    rules: Sequence[MinedRule],
    url_column: str = "url",
) -> DataFrame:
    """Like ``apply_url_list``, but block an unlisted URL if a mined rule matches and allow it otherwise.

    ``mined_rule`` and ``confidence`` describe the first match in ``rules``, even when the list determines the verdict.
    Each row is classified independently and in full, so duplicates are preserved and empty input gives empty output.
    Other columns pass through, except those with the same name as an output column, which are overwritten.
    """
    matched_df = (
        pages.withColumn("mined_rule", tokenize_url(sanitize_text(url_column)))
        .withColumn("mined_rule", _first_matching_rule(F.col("mined_rule"), rules))
        .withColumns(
            {
                "mined_rule": F.array_join("mined_rule.tokens", " & "),
                "confidence": F.col("mined_rule.share"),
            }
        )
    )
    mined_verdict = F.when(F.col("mined_rule").isNotNull(), BLOCK).otherwise(ALLOW)
    return apply_url_list(matched_df, listed, url_column).withColumn(
        "verdict", F.coalesce("verdict", mined_verdict)
    )


def evaluate_rules(
    labelled: DataFrame,
    rules: Sequence[MinedRule],
    url_column: str = "url",
    blocked_column: str = "blocked",
) -> DataFrame:
    """Return the ``urls`` count, ``precision`` and ``recall`` of ``rules`` on labelled data, such as a holdout set.

    Unlabelled rows are ignored, and a metric with a zero denominator is null.
    """
    examples = labelled.select(
        named(url_column).alias("url"),
        named(blocked_column).cast("boolean").alias("blocked"),
    )
    is_flagged = F.col("verdict") == BLOCK
    true_positives = F.count_if(is_flagged & F.col("blocked"))
    return classify_urls(examples.dropna(subset="blocked"), {}, rules).agg(
        F.count("*").alias("urls"),
        F.try_divide(true_positives, F.count_if(is_flagged)).alias("precision"),
        F.try_divide(true_positives, F.count_if("blocked")).alias("recall"),
    )


def _build_baskets(examples: DataFrame, min_count: int) -> DataFrame:
    """Return each URL's label and sorted frequent ``tokens``. A token in too few blocked URLs cannot be in any rule."""
    occurrences = examples.select(
        F.md5("url").alias("url"), "blocked", F.explode("tokens").alias("token")
    )
    frequent_tokens = store(
        occurrences.filter("blocked")
        .groupBy("token")
        .count()
        .filter(F.col("count") >= min_count)
    )
    by_url = occurrences.join(frequent_tokens, "token", "left_semi").groupBy(
        "url", "blocked"
    )
    return by_url.agg(F.sort_array(F.collect_list("token")).alias("tokens")).drop("url")


def _mine_fp_growth_rules(
    baskets: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Run FP-growth on ``baskets`` and return the ``tokens``, ``confidence`` and ``support`` of each blocking rule."""
    items = F.when(F.col("blocked"), F.array_append("tokens", BLOCK)).otherwise(
        F.col("tokens")
    )
    basket_count = max(baskets.count(), min_count)
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count,
        minConfidence=min_confidence,
        numPartitions=max_tasks(baskets.sparkSession),
    )
    rules = fp_growth.fit(baskets.select(items.alias("items"))).associationRules
    return rules.filter(F.col("consequent")[0] == BLOCK).select(
        F.sort_array("antecedent").alias("tokens"),
        "confidence",
        F.round(F.col("support") * basket_count).cast("long").alias("support"),
    )


def _mine_long_basket_itemsets(
    baskets: DataFrame, min_count: int, min_confidence: float, max_rule_tokens: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets that occur in any long basket, by increasing size, with counts over all baskets.

    An itemset is extended only while it is frequent and not yet a rule. Identical baskets are expanded only once.
    """
    distinct_baskets = baskets.groupBy("tokens", "is_long").agg(
        F.count_if("blocked").alias("hits"), F.count("*").alias("urls")
    )
    keyed_baskets = distinct_baskets.withColumn(
        "basket", F.unhex(F.md5(F.array_join("tokens", " ")))
    )
    basket_items = (
        store(keyed_baskets).withColumn("token", F.explode("tokens")).drop("tokens")
    )
    basket_itemsets = basket_items.withColumn("tokens", F.array("token"))
    for _ in range(max_rule_tokens):
        counts = basket_itemsets.groupBy("tokens").agg(
            (F.sum("hits") / F.sum("urls")).alias("confidence"),
            F.sum("hits").alias("support"),
            F.bool_or("is_long").alias("is_long"),
        )
        frequent_itemsets = store(
            counts.filter(F.col("is_long") & (F.col("support") >= min_count)).drop(
                "is_long"
            )
        )
        if frequent_itemsets.isEmpty():
            return
        yield frequent_itemsets
        basket_itemsets = (
            basket_itemsets.drop("token")
            .join(
                frequent_itemsets.filter(F.col("confidence") < min_confidence),
                "tokens",
                "left_semi",
            )
            .join(basket_items.select("basket", "token"), "basket")
            .filter(F.col("token") > F.element_at("tokens", -1))
            .withColumn("tokens", F.array_append("tokens", F.col("token")))
        )


def _parse_list_entries(
    pages: DataFrame, listed: Mapping[str, str] | DataFrame
) -> DataFrame:
    """Parse each rule into a ``domain``, a path ``prefix`` and an ``entry`` struct that sorts highest precedence first."""
    if isinstance(listed, Mapping):
        listed = literal_table(
            pages.sparkSession, listed.items(), "rule string, verdict string"
        )
    rule, verdict = F.col("rule"), F.col("verdict")
    listed = listed.filter(rule.isNotNull())
    for invalid_row in listed.filter(~verdict.isin(ALLOW, BLOCK).eqNullSafe(True)).take(
        1
    ):
        raise ValueError(
            f"the rule {invalid_row.rule!r} has the unknown verdict {invalid_row.verdict!r}"
        )
    domain = F.substring_index(rule, "/", 1)
    entry = F.struct(
        (-F.length(rule)).alias("shortness"),
        (verdict == ALLOW).alias("allows"),
        rule,
        verdict,
    )
    return listed.select(domain, F.substr(rule, F.length(domain) + 1), entry).toDF(
        "domain", "prefix", "entry"
    )


def _matches_list_entry(listed: Column) -> Column:
    host, domain = (
        F.concat(F.lit("."), name) for name in (F.col("host"), listed["domain"])
    )
    return F.col("path").startswith(listed["prefix"]) & host.endswith(domain)


def _join_list_entries(parsed_df: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each row's best match in the materialized ``entries`` as ``rule``. Most unmatched rows bypass the shuffle.

    Each URL is joined on its host and parent domains, combined with its path prefixes of the lengths listed for each
    domain. The work per URL therefore does not grow with the number of rules, even if one domain has very many.
    """
    max_labels = (
        entries.agg(F.max(F.regexp_count("domain", F.lit(r"\.")))).first()[0] + 1
    )
    label_counts = F.sequence(
        F.lit(1), F.least(F.regexp_count("host", F.lit(r"\.")) + 1, F.lit(max_labels))
    )
    domains = F.transform(
        label_counts,
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    prefix_lengths = store(
        entries.select("domain", F.length("prefix").alias("length")).distinct()
    )
    keyed_df = parsed_df.select(
        F.unhex(F.sha2(F.concat("host", "path"), 256)).alias("doc"),
        F.struct("*").alias("row"),
    )
    matches = (
        keyed_df.select("doc", "row.host", "row.path")
        .withColumn("domain", F.explode(domains))
        .join(prefix_lengths, "domain")
        .withColumn("prefix", F.left("path", "length"))
        .join(entries, ["domain", "prefix"])
    )
    best_matches = store(matches.groupBy("doc").agg(F.min("entry").alias("entry")))
    joined_df = with_findings(keyed_df, best_matches, "left")
    return joined_df.select(
        F.col("row").withField("rule", F.col("entry")).alias("row")
    ).select("row.*")


def _first_matching_rule(tokens: Column, rules: Sequence[MinedRule]) -> Column:
    """Return the first rule matching ``tokens``, testing only candidates from an inverted index on each rule's rarest token."""
    token_counts = Counter(token for rule in rules for token in rule.tokens)
    postings = defaultdict(list)
    for rank, rule in enumerate(rules):
        posting = {"rank": rank, "tokens": rule.tokens, "share": rule.confidence}
        postings[min(rule.tokens, key=token_counts.get)].append(posting)
    index = constant(
        postings,
        "map<string, array<struct<rank int, tokens array<string>, share double>>>",
    )
    # Spark scans map keys linearly but uses a hash set for a long IN list, so filter tokens before the map lookup.
    indexed_tokens = F.filter(tokens, lambda token: token.isin(list(postings)))
    candidates = F.flatten(F.transform(indexed_tokens, lambda token: index[token]))
    return F.array_min(
        F.filter(
            candidates, lambda rule: F.size(F.array_except(rule["tokens"], tokens)) == 0
        )
    )
