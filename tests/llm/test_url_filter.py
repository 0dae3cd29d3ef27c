"""Test URL verdicts against a reference list lookup and brute-force association rule mining. All URLs are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.queries import URL_LIST, url_verdicts
from tallyloom.llm.url_filter import URL_LIST_SCHEMA, classify_urls, learn_url_rules
from tallyloom.llm.url_rules import PruningConfig
from tests.llm.corpus import row_multiset, lower_ascii
from tests.support import get_sample_dir

PAGE_SCHEMA = "page_id long, url string"
LABELLED_URL_SCHEMA = "url string, verdict string"
RESULT_COLS = ["page_id", "host", "path", "rule", "verdict"]


def parts(url: str | None) -> tuple[str, str, str]:
    rest = (url or "").partition("://")[2].partition("#")[0]
    host_and_path, _, query = rest.partition("?")
    host, slash, path = host_and_path.partition("/")
    return lower_ascii(host), slash + path, query


def tokens(url: str | None) -> set[str]:
    named_parts = zip(("host", "path", "query"), parts(url))
    return {
        f"{name}:{word}"
        for name, text in named_parts
        for word in re.findall(r"[^\W_]+", lower_ascii(text))
    }


def reference_list_match(
    url: str | None, entries: list[tuple]
) -> tuple[str | None, str | None]:
    host, path, _ = parts(url)
    matches = [
        (d + p, d, verdict)
        for d, p, verdict in entries
        if f".{host}".endswith(f".{d}") and path.startswith(p)
    ]
    return (
        max(matches, key=lambda match: (len(match[0]), len(match[1]), match[2]))[::2]
        if matches
        else (None, None)
    )


def reference_rules(labelled: list[tuple], pruning: PruningConfig) -> list[tuple]:
    """Mine rules by brute force and return (tokens, verdict, support, confidence) tuples in rank order."""
    examples = {(url, verdict) for url, verdict in labelled if verdict}
    counts = Counter()
    for url, verdict in examples:
        for size in range(1, pruning.max_tokens + 1):
            counts.update(
                (itemset, verdict)
                for itemset in combinations(sorted(tokens(url)), size)
            )
    confidence = {
        (itemset, v): n / (counts[itemset, "allow"] + counts[itemset, "block"])
        for (itemset, v), n in counts.items()
    }
    rules = [
        (itemset, verdict, support, confidence[itemset, verdict])
        for (itemset, verdict), support in counts.items()
        if support
        >= max(pruning.min_examples, math.ceil(pruning.min_support * len(examples)))
        and confidence[itemset, verdict] >= pruning.min_confidence
        and all(
            confidence[subset, verdict] < confidence[itemset, verdict]
            for size in range(1, len(itemset))
            for subset in combinations(itemset, size)
        )
    ]
    return sorted(rules, key=lambda rule: (-rule[3], -rule[2], len(rule[0]), rule[0]))


def reference_outcomes(
    pages: list[tuple], entries: list[tuple], rules: list[tuple]
) -> Counter:
    def classify_page(page_id: int, url: str) -> tuple:
        (rule, verdict), url_tokens = reference_list_match(url, entries), tokens(url)
        mined_verdict = next(
            (
                verdict
                for itemset, verdict, *_ in rules
                if url_tokens.issuperset(itemset)
            ),
            "allow",
        )
        return page_id, *parts(url)[:2], rule, verdict or mined_verdict

    return Counter(classify_page(*page) for page in pages)


def rules_to_tuples(rules_df) -> list[tuple]:
    ranked = rules_df.orderBy("rank").collect()
    return [
        (tuple(sorted(rule.tokens)), rule.verdict, rule.support, rule.confidence)
        for rule in ranked
    ]


def generate_labelled_urls(seed: int, n_urls: int) -> list[tuple[str, str]]:
    """Generate labelled URLs where no single token determines the label.

    A URL is blocked if it has 'free' on the betting site, or both 'cheap' and 'pills' on a non-news site.
    """
    rng, labelled = random.Random(seed), []
    for i in range(n_urls):
        site = rng.choice(["bets", "news", "shop", "wiki"])
        words = rng.sample(["free", "cheap", "pills", "maps", "help", "blog"], 3)
        is_blocked = (site == "bets" and "free" in words) or (
            {"cheap", "pills"} <= set(words) and site != "news"
        )
        labelled.append(
            (
                f"https://{site}.test/{'/'.join(words)}?id={seed}x{i}",
                "block" if is_blocked else "allow",
            )
        )
    return labelled


@pytest.fixture(scope="module")
def shop_rules(table):
    return learn_url_rules(
        table(generate_labelled_urls(0, 600), LABELLED_URL_SCHEMA),
        PruningConfig(min_confidence=0.97),
    )


def test_rules_match_brute_force_and_classify_held_out_urls(table, shop_rules):
    assert rules_to_tuples(shop_rules) == reference_rules(
        generate_labelled_urls(0, 600), PruningConfig(min_confidence=0.97)
    )
    assert (("host:bets", "path:free"), "block") in {
        rule[:2] for rule in rules_to_tuples(shop_rules)
    }
    urls, verdicts = zip(*generate_labelled_urls(1, 300))
    classified_df = classify_urls(
        table(enumerate(urls), PAGE_SCHEMA), table([], URL_LIST_SCHEMA), shop_rules
    )
    assert row_multiset(classified_df, "page_id", "verdict") == Counter(
        enumerate(verdicts)
    )


def test_many_shared_tokens_yield_all_rules_without_combinatorial_explosion(table):
    rng = random.Random(0)
    template = "/".join(f"w{i}" for i in range(36))
    param_lists = [rng.sample("abcdxyz", 4) for _ in range(60)]
    labelled = [
        (
            f"http://long.test/{template}?{'&'.join(params)}#{i}",
            "block" if {"a", "c", "z"} <= set(params) else "allow",
        )
        for i, params in enumerate(param_lists)
    ]
    labelled += [
        labelled[0],
        (None, "block"),
        ("http://unlabelled.test/", None),
        (labelled[1][0], "block"),
    ]
    actual = rules_to_tuples(learn_url_rules(table(labelled, LABELLED_URL_SCHEMA)))
    assert actual == reference_rules(labelled, PruningConfig())
    assert (("query:a", "query:c", "query:z"), "block") in {rule[:2] for rule in actual}


def test_long_template_collapses_to_one_token_and_cooccurring_tokens_share_rules(table):
    def build_labelled_urls(n_words: int) -> list[tuple[str, str]]:
        template = "&".join(f"w{i}" for i in range(n_words))
        expanded = [
            (url.replace("free", "free-of-charge"), verdict)
            for url, verdict in generate_labelled_urls(0, 60)
        ]
        return [
            (f"{url.replace('bets', 'big.bets')}&{template}", verdict)
            for url, verdict in expanded
        ]

    actual = rules_to_tuples(
        learn_url_rules(table(build_labelled_urls(5000), LABELLED_URL_SCHEMA))
    )
    assert actual == reference_rules(build_labelled_urls(2), PruningConfig())
    assert (("host:big", "path:of"), "block") in {rule[:2] for rule in actual}


def test_many_independent_tokens_yield_all_rules(table):
    rng = random.Random(0)
    paths = [rng.sample("abcdefghijklmnopqrst", 13) for _ in range(60)]
    labelled = [
        (
            f"http://a.test/{'/'.join(segments)}",
            "block" if set("ajt") <= set(segments) else "allow",
        )
        for segments in paths
    ]
    assert rules_to_tuples(
        learn_url_rules(table(labelled, LABELLED_URL_SCHEMA))
    ) == reference_rules(labelled, PruningConfig())


def test_edge_case_urls_and_list_entries(table, shop_rules):
    entries = [
        *URL_LIST,
        ("a.tie.test", "/", "allow"),
        ("tie.test", "/bc", "block"),
        *[("twice.test", "", verdict) for verdict in ("allow", "block")],
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "http://",
        "http://example.com",
        "http://example.com?x=/en/",
        "HTTP://WWW.Example.COM/en/",
        "http://sub.www.example.com/en/x#://other.net/fr/",
        "http://example.com/EN/",
        "http://notexample.com/en/",
        "http://example.com:80/en/",
        "http://example.com./en/",
        "://.net/fr/\n?",
        "x://ÉCOLE.İ.net/es/",
        "http://a.tie.test/bc",
        "http://twice.test",
        "https://bets.test/" + "/".join(f"w{i}" for i in range(30_000)) + "/FREE",
        "https://" + "a." * 30_000 + "net/es/",
    ]
    pages = [*enumerate(urls), (None, urls[6]), *[(6, urls[6])] * 2, (6, urls[7])]
    conflicting_cols = "host path query rule verdict n_rows domain prefix length basket tokens rank best run copy".split()
    pages_df = table(pages, PAGE_SCHEMA).withColumns(
        {name: F.lit(name) for name in conflicting_cols}
    )
    classified_df = classify_urls(pages_df, table(entries, URL_LIST_SCHEMA), shop_rules)
    assert row_multiset(classified_df, *RESULT_COLS) == reference_outcomes(
        pages, entries, rules_to_tuples(shop_rules)
    )


def test_empty_tables(table):
    empty_rules_df = learn_url_rules(table([], LABELLED_URL_SCHEMA))
    url_list_df = table(URL_LIST, URL_LIST_SCHEMA)
    assert (
        empty_rules_df.isEmpty()
        and classify_urls(table([], PAGE_SCHEMA), url_list_df, empty_rules_df).isEmpty()
    )
    assert (
        classify_urls(
            table([(1, "http://a.test/")], PAGE_SCHEMA),
            url_list_df,
            empty_rules_df,
            "block",
        )
        .first()
        .verdict
        == "block"
    )


def test_sample_page_verdicts_match_reference(spark):
    sample = pq.read_table(f"{get_sample_dir('sf0.01')}/pages.parquet")
    pages = list(zip(sample["page_id"].to_pylist(), sample["url"].to_pylist()))
    rules = reference_rules(
        [(url, reference_list_match(url, URL_LIST)[1]) for _, url in pages],
        PruningConfig(),
    )
    classified_df = url_verdicts(spark, get_sample_dir("sf0.01"))
    assert row_multiset(classified_df, *RESULT_COLS) == reference_outcomes(
        pages, URL_LIST, rules
    )
    assert {
        row.verdict
        for row in classified_df.filter("mined_tokens IS NOT NULL").collect()
    } == {"allow", "block"}
