"""Tests for URL rules and host reputation. All hosts and labels are synthetic."""

import random

from pyspark.sql import functions as F

from kerbside.llm import urls
from kerbside.llm.jobs import URL_RULES
from kerbside.llm.reputation import (
    DEFAULT_PRIOR,
    compute_host_reputation,
    classify_urls,
    looks_like_spam,
)
from tests.llm.corpus import (
    index_by_id,
    get_physical_plan,
    table,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, is_bad boolean"


def pages(spark, host_labels: dict[str, list]):
    rows = [
        (f"https://{host}/", is_bad)
        for host, labels in host_labels.items()
        for is_bad in labels
    ]
    return table(spark, ((n, *row) for n, row in enumerate(rows)), PAGES_SCHEMA)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "HTTP://M.Example.NET/en/1?a=/#b": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?to=http://a.org/fr/": ("example.net", "", None, "allow"),
        "://example.com/de/\nx#top": (
            "example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        "ftp://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    unlabelled = table(
        spark, ((n, url, None) for n, url in enumerate(cases)), PAGES_SCHEMA
    )
    result = classify_urls(unlabelled, URL_RULES)
    expected = [(n, *parts) for n, parts in enumerate(cases.values())]
    assert_rows_equal(result.drop("bad_share", "bad_share_bound"), expected)


def test_extracts_registered_domain_and_suffix_from_host(spark):
    hosts = [
        "me@a.b.shop.co.uk.:8080",
        "www.example.com",
        "localhost",
        "192.0.2.1:80",
        "[::1]",
    ]
    result = compute_host_reputation(pages(spark, dict.fromkeys(hosts, [None])))
    assert_rows_equal(
        result.select("site", "domain", "suffix"),
        [
            ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
            ("www.example.com", "example.com", "com"),
            ("localhost", "localhost", "localhost"),
            ("192.0.2.1", "192.0.2.1", ""),
            ("[::1]", "[::1]", ""),
        ],
    )


def test_single_host_posterior_matches_manual_calculation(spark):
    counts = [20.0]
    for _ in range(3):
        counts.append(counts[-1] * (DEFAULT_PRIOR + 1) / (DEFAULT_PRIOR + counts[-1]))
    rate = (counts[3] / 4 + 1) / (counts[3] + 2)
    for count in reversed(counts[:3]):
        rate = (count / 4 + DEFAULT_PRIOR * rate) / (count + DEFAULT_PRIOR)
    lower_bound = rate - 1.645 * (rate * (1 - rate) / (20 + DEFAULT_PRIOR + 1)) ** 0.5
    result = compute_host_reputation(
        pages(spark, {"a.test": [True] * 5 + [False] * 15 + [None]})
    )
    assert_rows_equal(result, [("a.test", "a.test", "test", 20, 5, rate, lower_bound)])


def test_domain_prior_dominates_only_for_hosts_with_few_labels(spark):
    base_labels = {
        f"h{n}.good{n % 5}.test": [False] * 38 + [True] * 2 for n in range(30)
    }
    base_labels |= {f"h{n}.farm.test": [True] * 40 for n in range(30)}
    base_labels |= {
        "new.farm.test": [None],
        "unlucky.good0.test": [True],
        "new.test": [None],
    }
    hacked = {"hacked.good1.test": [True] * 2000}
    for host_labels in base_labels, base_labels | hacked:
        result = index_by_id(
            classify_urls(pages(spark, host_labels)).select("host", "verdict")
        )
        blocked = {host for host, row in result.items() if row.verdict == urls.BLOCK}
        assert blocked == {
            host for host in host_labels if "farm" in host or host in hacked
        }


def test_posteriors_have_lower_error_than_raw_rates(spark):
    rng, true_rates = random.Random(1), {}
    for domain in range(60):
        mean = rng.betavariate(2, 4)
        for host in range(10):
            true_rates[f"h{host}.d{domain}.test"] = rng.betavariate(
                20 * mean, 20 * (1 - mean)
            )
    host_labels = {
        host: [rng.random() < rate for _ in range(6)]
        for host, rate in true_rates.items()
    }
    result = compute_host_reputation(pages(spark, host_labels)).collect()
    raw_error = sum(
        (row.bad / row.labelled - true_rates[row.site]) ** 2 for row in result
    )
    assert (
        sum((row.bad_share - true_rates[row.site]) ** 2 for row in result)
        < 0.4 * raw_error
    )
    assert sum(
        row.bad_share_bound <= true_rates[row.site] for row in result
    ) > 0.9 * len(true_rates)


def test_flags_spam_by_whole_words_and_symbol_runs(spark):
    cases = {
        "<b>CASINO</b>": True,
        "win$$$": True,
        "alphabets": False,
        "": False,
        None: None,
    }
    result = table(spark, zip(cases), "html string").select(
        "*", looks_like_spam(F.col("html"))
    )
    assert_rows_equal(result, cases.items())


def test_classifies_every_edge_case_row_without_python_udfs(spark):
    rows = [
        (None, None, None),
        (1, "", True),
        (2, f"a://{'x.' * 50_000}net/", False),
    ] * 2
    result = classify_urls(
        with_clashing_columns(table(spark, rows, PAGES_SCHEMA)), URL_RULES
    )
    expected = [(None, "allow"), (1, "allow"), (2, "block")] * 2
    assert_rows_equal(result.select("page_id", "verdict"), expected)
    assert not any(
        name in get_physical_plan(result) for name in ("Python", "Arrow", "NestedLoop")
    )
    assert classify_urls(table(spark, [], PAGES_SCHEMA)).isEmpty()


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [urls.UrlRule(urls.ALLOW, "a.test"), urls.UrlRule(urls.BLOCK, "a.test")]
    assert (
        classify_urls(pages(spark, {"a.test": [False]}), rules).first().verdict
        == urls.BLOCK
    )
