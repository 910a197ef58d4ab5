"""Tests for URL rule precedence and hierarchical shrinkage of host reputations."""

import numpy as np
import pytest

from tests.llm.support import read_fixture_rows, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    fixture_data_dir,
)
from tillhouse.llm.queries import URL_RULES, url_verdicts
from tillhouse.llm.url_filter import filter_urls, estimate_host_reputations

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"


def test_longest_matching_rule_takes_precedence(skewed):
    cases = [
        ("https://Shop.COM/", "shop.com", "/", "com/", "allow"),
        ("https://shop.com", "shop.com", "", None, "allow"),
        (
            "http://example.com/en/1?x=/",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        (
            "x://a.www.example.com/en/#",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://net/es/a://b", "net", "/es/a://b", "net/es/", "block"),
        ("http://É.net:80/fr/\n", "É.net:80", "/fr/\n", None, "allow"),
        ("http://a.net?/fr/", "a.net", "", None, "allow"),
        ("http://a.net/FR/", "a.net", "/FR/", None, "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "example.com/en/", "://")),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[2])]
    pages = with_conflicting_columns(
        create_df(skewed, [(page_id, case[0]) for page_id, case in rows], PAGES)
    )
    result = filter_urls(pages, create_df(skewed, [(None, None)], OUTCOMES), URL_RULES)
    assert_rows_equal(
        result.select(result.columns[:5]),
        [(page_id, *case[1:]) for page_id, case in rows],
    )


@pytest.mark.parametrize(
    ("further_labels", "blocked", "allowed"),
    [
        (
            {"unlucky.site0.co.uk": (1, 1)},
            ["h0.spam.co.uk", "user@new.spam.co.uk.:8080"],
            ["unlucky.site0.co.uk", "new.site2.co.uk", "unheard-of.co.uk", "10.0.0.1"],
        ),
        ({"hacked.site1.co.uk": (30, 28)}, ["hacked.site1.co.uk"], ["h0.site1.co.uk"]),
    ],
)
def test_verdict_follows_domain_prior_until_host_labels_outweigh_it(
    skewed, further_labels, blocked, allowed
):
    labels = {
        f"h{n}.site{site}.co.uk": (20, site % 2) for site in range(8) for n in range(3)
    }
    labels |= {f"h{n}.spam.co.uk": (20, 19) for n in range(4)} | further_labels
    outcomes = [
        (f"http://{host}/", i < bad)
        for host, (n, bad) in labels.items()
        for i in range(n)
    ]
    expected = dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")
    pages = create_df(
        skewed, [(i, f"http://{host}/") for i, host in enumerate(expected)], PAGES
    )
    result = filter_urls(pages, create_df(skewed, outcomes, OUTCOMES))
    assert dict(collect_sorted_rows(result, "host", "verdict")) == expected


def test_shrinkage_reduces_mse_and_lower_bound_has_expected_coverage(spark):
    rng = np.random.default_rng(1)
    domain_rates = rng.beta(2, 5, 150).repeat(8)
    true_rates = rng.beta(20 * domain_rates, 20 * (1 - domain_rates))
    label_counts = rng.integers(1, 9, len(true_rates))
    bad_counts = rng.binomial(label_counts, true_rates)
    hostnames = [f"h{i:04d}.site{i // 8}.org" for i in range(len(true_rates))]
    hosts = create_df(
        spark,
        list(zip(hostnames, label_counts, bad_counts)),
        "host string, labelled long, bad long",
    )
    result = estimate_host_reputations(hosts).toPandas().sort_values("host")
    assert ((result.bad_share - true_rates) ** 2).mean() < 0.3 * (
        (bad_counts / label_counts - true_rates) ** 2
    ).mean()
    assert 0.88 < (result.bad_share_bound <= true_rates).mean() < 0.99


def test_url_verdicts_classifies_fixture_pages_without_python_udfs(spark, capsys):
    result = url_verdicts(spark, fixture_data_dir("sf0.001"))
    assert_rows_equal(result.select("page_id"), read_fixture_rows("pages", "page_id"))
    assert set(collect_sorted_rows(result, "verdict")) == {("allow",), ("block",)}
    assert len(set(collect_sorted_rows(result, "bad_share"))) > 5
    result.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_tables(spark):
    assert filter_urls(
        create_df(spark, [], PAGES), create_df(spark, [], OUTCOMES), URL_RULES
    ).isEmpty()
