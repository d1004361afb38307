"""Test URL rules on hand-written cases, and the model on held-out hosts. All URLs are synthetic."""

import re

import pytest

from quakelight.llm.urls import UrlModel, fit_url_model, classify_urls
from tests.llm.corpus import make_random_text
from tests.support.plans import get_physical_plan
from tests.support.rows import to_pandas

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
ZERO_WEIGHT_MODEL = UrlModel((0.0,) * 9)


def make_labelled_urls(seeds: range) -> list[tuple[str, bool]]:
    rows = []
    for seed in seeds:
        subdomain, path_segment = make_random_text(seed, 2).split()
        host = f"{subdomain}-casino" if seed % 10 == 0 else subdomain
        path = "cheap-pills" if seed % 10 == 1 else path_segment
        rows.append((f"https://{host}.example.com/{path}/{seed}", seed % 10 < 2))
    return rows


def test_model_blocks_unseen_urls_by_host_or_path(table):
    training_rows = make_labelled_urls(range(600))
    model = fit_url_model(
        table(
            [*training_rows, *training_rows[:9], (None, True), ("http://a.b/", None)],
            LABELLED_SCHEMA,
        ),
        400,
    )
    classified_df = classify_urls(
        table(make_labelled_urls(range(600, 1100)), LABELLED_SCHEMA), model
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(classified_df)
    )
    predictions = to_pandas(classified_df)
    assert ((predictions.verdict == "block") == predictions.blocked).mean() > 0.98


def test_parses_host_and_path_and_applies_longest_matching_rule(table):
    long_path = "/en/" + "x" * 200_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/A?b=/c#d": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?next=http://example.com/de/": (
            "example.net",
            "",
            None,
            "allow",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "://Ü.example.com/de/\n#/x": (
            "Ü.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://internet/": ("internet", "/", None, "allow"),
        f"http://net{long_path}": ("net", long_path, "net/", "block"),
    }
    pages_df = table(
        [(url, "stale", 3) for url in expected] * 2,
        "url string, host string, verdict int",
    )
    rows = classify_urls(pages_df, ZERO_WEIGHT_MODEL, RULES).collect()
    assert len(rows) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_rules_override_model_and_first_rule_wins_ties(table):
    pages_df = table([("http://a.org/fr/",), ("http://b.org/",)], "url string")
    classified_df = classify_urls(
        pages_df, UrlModel((5.0,) * 9), {"org/fr": "allow", "a.org/": "block"}
    )
    assert [(row.rule, row.verdict) for row in classified_df.collect()] == [
        ("org/fr", "allow"),
        (None, "block"),
    ]


def test_handles_empty_inputs_and_rejects_invalid_verdict(table):
    model = fit_url_model(table([], LABELLED_SCHEMA), steps=2, features=8)
    assert model == ZERO_WEIGHT_MODEL
    assert classify_urls(table([], "url string"), model, RULES).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(table([], "url string"), model, {"net/": "maybe"})
