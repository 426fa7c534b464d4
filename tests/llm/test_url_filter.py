"""Test URL parsing, rule precedence and host reputation shrinkage. All URLs are synthetic."""

import numpy as np
import pytest

from groveworks.llm.queries import URL_RULES
from groveworks.llm.url_filter import compute_host_reputation, classify_urls
from groveworks.operators import joins
from tests.comparing import assert_rows_equal
from tests.llm.corpora import table

LONG_PATH = "/fr/" + "x" * 99_999
URL_PARSE_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.org/es/1", "", "", None, "allow"),
    ("http://WWW.Éxample.ORG/Es?x=/y", "www.Éxample.org", "/Es", "org/", "allow"),
    (
        "http://a.example.org/es/1#z",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://a.example.org/es/1#z",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
    ("http://example.org?next=/es/", "example.org", "", None, "allow"),
    ("http://example.com:80/de/1", "example.com:80", "/de/1", None, "allow"),
    (
        "x://com/de/\nhttp://example.net/",
        "com",
        "/de/\nhttp://example.net/",
        "com/de/",
        "block",
    ),
    (f"http://example.com{LONG_PATH}", "example.com", LONG_PATH, "com/fr/", "allow"),
]


def pages(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


def create_outcomes_df(spark, host_counts):
    rows = [
        (f"http://{host}/{i}", i < n_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for i in range(n_pages)
    ]
    rows += [(None, True), ("http://ok.good.test/", None)]
    return table(spark, rows, "url string, bad boolean")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    classified_df = classify_urls(
        pages(spark, [row[0] for row in URL_PARSE_CASES]),
        create_outcomes_df(spark, {}),
        URL_RULES,
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), URL_PARSE_CASES
    )
    assert_rows_equal(
        classified_df.select("doc", "bad_rate").distinct(), [("extra", 0.5)]
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_domain_prior_dominates_until_host_has_enough_labels(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    host_counts = {f"h{n}.good.test": (1, 20) for n in range(30)}
    host_counts |= {f"h{n}.spam.co.uk": (19, 20) for n in range(30)}
    host_counts |= {f"h{n}.fine.co.uk": (1, 20) for n in range(30)}
    host_counts |= {"unlucky.good.test": (1, 1), "rotten.good.test": (58, 60)}
    expected = {
        "unlucky.good.test": ("good.test", "allow"),
        "rotten.good.test": ("good.test", "block"),
        "me@rotten.good.test.:8080": ("good.test", "block"),
        "new.spam.co.uk": ("spam.co.uk", "block"),
        "new.fine.co.uk": ("fine.co.uk", "allow"),
        "unheard.invalid": ("unheard.invalid", "allow"),
        "192.0.2.7": ("192.0.2.7", "allow"),
    }
    urls_df = pages(spark, [f"http://{host}/" for host in expected])
    classified_df = classify_urls(
        urls_df, create_outcomes_df(spark, host_counts), confidence=0.8
    )
    assert_rows_equal(
        classified_df.select("host", "domain", "verdict"),
        [(h, *v) for h, v in expected.items()],
    )


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(1)
    true_rates = {
        f"h{n}.example.test": rate for n, rate in enumerate(rng.beta(3, 7, 500))
    }
    host_counts = {
        host: (int(rng.binomial(8, rate)), 8) for host, rate in true_rates.items()
    }
    reputation_df = compute_host_reputation(
        pages(spark, []), create_outcomes_df(spark, host_counts)
    ).filter("n_labelled > 0")
    rows = reputation_df.collect()
    shrinkage_mse = np.mean(
        [(row.bad_rate - true_rates[row.host]) ** 2 for row in rows]
    )
    oracle_mse = np.mean(
        [((row.n_bad + 3) / 18 - true_rates[row.host]) ** 2 for row in rows]
    )
    raw_mse = np.mean([(row.n_bad / 8 - true_rates[row.host]) ** 2 for row in rows])
    assert shrinkage_mse < 1.05 * oracle_mse < 0.6 * raw_mse
    assert (
        0.9 < np.mean([row.bad_rate_low < true_rates[row.host] for row in rows]) < 0.99
    )


def test_handles_empty_input(spark):
    assert (
        classify_urls(
            pages(spark, []), create_outcomes_df(spark, {}).limit(0)
        ).collect()
        == []
    )
