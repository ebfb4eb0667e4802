"""Tests for URL filtering rules and host reputation, using synthetic hosts."""

from __future__ import annotations

import numpy as np
import pytest

from martflow.llm import jobs, url_filter
from tests.helpers import assert_rows
from tests.llm.corpus import create_df, with_conflicting_columns

OUTCOMES_SCHEMA = "url string, bad boolean"


def _make_pages(host: str, good: int, bad: int, unlabelled: int = 0) -> list[tuple]:
    return [
        (f"https://{host}/x", label)
        for label in [False] * good + [True] * bad + [None] * unlabelled
    ]


@pytest.fixture(scope="module")
def outcomes(spark):
    rows = [(None, None), ("no scheme", False)]
    for n in range(12):
        rows += _make_pages(f"h{n}.spam.co.uk", 2, 28) + _make_pages(
            f"h{n}.fine.co.uk", 28, 2
        )
        rows += _make_pages(f"www.site{n}.test", 19, 1)
    rows += _make_pages("new.spam.co.uk", 0, 0, 1) + _make_pages(
        "new.fine.co.uk", 0, 0, 1
    )
    rows += _make_pages("twice.fine.co.uk", 0, 2) + _make_pages(
        "twice.spam.co.uk", 0, 2
    )
    rows += _make_pages("rotten.fine.co.uk", 20, 400)
    rows += _make_pages("me@a.b.pages.test:80", 1, 0) + _make_pages("10.0.0.1", 1, 0)
    return create_df(spark, rows, OUTCOMES_SCHEMA)


@pytest.fixture(scope="module")
def reputation(outcomes):
    return url_filter.host_reputation(
        with_conflicting_columns(outcomes), suffixes=["pages.test"]
    )


def test_hosts_with_few_labels_shrink_toward_domain_prior(outcomes, reputation):
    verdicts_df = url_filter.with_url_verdicts(outcomes, reputation)
    blocked_hosts = [f"h{n}.spam.co.uk" for n in range(12)] + [
        "twice.spam.co.uk",
        "rotten.fine.co.uk",
    ]
    bad_shares = dict(reputation.select("host", "bad_share").collect())
    assert bad_shares["new.fine.co.uk"] < 0.25 and bad_shares["new.spam.co.uk"] > 0.85
    assert_rows(
        verdicts_df.where("verdict = 'block'").select("host").distinct(),
        zip(blocked_hosts),
    )
    assert verdicts_df.count() == outcomes.count()


def test_extracts_domain_and_suffix_from_host(reputation):
    parts_by_host = {row.host: (row.domain, row.suffix) for row in reputation.collect()}
    assert parts_by_host["h1.spam.co.uk"] == ("spam.co.uk", "co.uk")
    assert parts_by_host["www.site1.test"] == ("site1.test", "test")
    assert parts_by_host["me@a.b.pages.test:80"] == ("b.pages.test", "pages.test")
    assert parts_by_host["10.0.0.1"] == ("10.0.0.1", "")
    assert parts_by_host[""] == ("", "")


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(3)
    true_share_by_host = {}
    rows = []
    for domain, mean in enumerate(rng.beta(4, 8, 40)):
        for host, share in enumerate(rng.beta(20 * mean, 20 * (1 - mean), 15)):
            true_share_by_host[hostname := f"h{host}.d{domain}.test"] = share
            bad_count = rng.binomial(page_count := rng.integers(2, 25), share)
            rows += _make_pages(hostname, page_count - bad_count, bad_count)
    hosts = url_filter.host_reputation(
        create_df(spark, rows, OUTCOMES_SCHEMA)
    ).toPandas()
    true_shares = hosts.host.map(true_share_by_host)
    raw_mse = ((hosts.bad / hosts.pages - true_shares) ** 2).mean()
    assert ((hosts.bad_share - true_shares) ** 2).mean() < raw_mse / 2
    assert 0.9 < (hosts.bad_share_bound < true_shares).mean() < 0.99
    assert 12 < (hosts.alpha + hosts.beta - hosts.pages).mean() < 35


def test_applies_longest_matching_rule_and_handles_malformed_urls(spark, reputation):
    cases = [
        (
            "http://A.Example.ORG/es/1?x",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#/es/",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://É.com/de/\n://y", "É.com", "/de/\n://y", "com/de/", "block"),
        ("http://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        ("http://a.com/DE/", "a.com", "/DE/", None, "allow"),
        ("http://a.com:8/de/", "a.com:8", "/de/", None, "allow"),
        *[("http://h1.spam.co.uk/", "h1.spam.co.uk", "/", None, "block")] * 2,
        *[(url, "", "", None, "allow") for url in (None, "", "example.org/es/", "://")],
        ("h://a/" + "b" * 500_000, "a", "/" + "b" * 500_000, None, "allow"),
    ]
    rows = [(None, case[0]) for case in cases]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id long, url string")
    )
    verdicts_df = url_filter.with_url_verdicts(pages_df, reputation, jobs.URL_RULES)
    assert_rows(verdicts_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert verdicts_df.columns == [*pages_df.columns, "bad_share_bound"]


def test_pages_inherit_document_labels(spark):
    urls = ["h://a/en/1", "h://a/en/2.html?7", "h://a/3/", "h://a/4", "h://a/x", None]
    labels = [(1, 1, 0), (2, 0, None), (3, None, None), (None, 0, 1), (1, 1, 0)]
    labels = create_df(spark, labels, "doc_id long, quality int, toxic int")
    labelled_df = jobs.label_pages(create_df(spark, zip(urls), "url string"), labels)
    assert_rows(labelled_df, zip(urls, [False, True, None, None, None, None]))


def test_empty_input_returns_no_verdicts(spark):
    empty_df = create_df(spark, [], OUTCOMES_SCHEMA)
    assert url_filter.with_url_verdicts(
        empty_df, url_filter.host_reputation(empty_df)
    ).isEmpty()
