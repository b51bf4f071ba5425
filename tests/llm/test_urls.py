"""Tests for rule-based URL filtering with a tree classifier fallback. All URLs are synthetic."""

import random

from pytest import approx

from roadstead.frames import with_columns
from roadstead.llm.urls import (
    LEXICAL_FEATURES,
    RULES_SCHEMA,
    UrlClassifier,
    filter_urls,
    parse_urls,
)
from tests.builders import records
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text, table

PAGE_SCHEMA = "page_id long, url string, blocked boolean"
RULE_LIST = [
    ("net", "/", "block"),
    ("Example.net", "/en/", "allow"),
    ("tie.org", "/", "allow"),
    ("tie.org", "/", "block"),
    (None, "/", "block"),
]
EXPECTED_VERDICTS = {
    "https://WWW.Example.NET/en/a?x=1#y": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "x://net/": ("net", "/", "net/", "block"),
    "http://a.net?to=http://b.net/": ("a.net", "", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://É.planet/a\nb": ("É.planet", "/a\nb", None, "allow"),
    "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
    f"http://{'a.' * 20_000}net/": ("a." * 20_000 + "net", "/", "net/", "block"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(spark):
    pages = table(spark, PAGE_SCHEMA, enumerate(EXPECTED_VERDICTS))
    unlabeled_classifier = UrlClassifier.fit(pages, pages)
    results = records(
        filter_urls(pages, table(spark, RULES_SCHEMA, RULE_LIST), unlabeled_classifier),
        "page_id",
    )
    assert [tuple(row.values())[1:5] for row in results] == list(
        EXPECTED_VERDICTS.values()
    )
    assert (
        filter_urls(
            pages.limit(0), table(spark, RULES_SCHEMA, []), unlabeled_classifier
        ).count()
        == 0
    )


def test_lexical_features(spark):
    pages = parse_urls(
        table(spark, PAGE_SCHEMA, [(0, "s://a-1.bc/d/e.f?g=2&h"), (1, "aabc")])
    )
    url_row, letters_row = records(with_columns(pages, **LEXICAL_FEATURES), "page_id")
    feature_names = (
        "length",
        "host_depth",
        "path_depth",
        "n_parameters",
        "digit_ratio",
    )
    assert [url_row[name] for name in feature_names] == approx([22, 2, 2, 2, 2 / 22])
    assert letters_row["entropy"] == approx(1.5)


def test_classifier_detects_unseen_machine_generated_urls(spark):
    rng = random.Random(0)

    def make_url(page_id):
        name = generate_text(page_id, 1)
        tld = rng.choice(["com", "org"])
        if page_id % 3:
            return f"https://{name}.{tld}/{generate_text(page_id, 2).replace(' ', '/')}"
        return (
            f"http://{name}{rng.getrandbits(24):x}.{tld}/{name}?id={rng.getrandbits(9)}"
        )

    rows = [(i, make_url(i), i % 3 == 0) for i in range(600)]
    edge_cases = [(600 + i, url) for i, url in enumerate(EXPECTED_VERDICTS)] * 2
    pages = with_columns(
        table(spark, PAGE_SCHEMA, rows + edge_cases),
        **dict.fromkeys(CONFLICTING_COLUMNS, "'mine'"),
    )
    classifier = UrlClassifier.fit(pages.filter("page_id < 400"), pages, n_trees=5)
    results = records(
        filter_urls(pages, table(spark, RULES_SCHEMA, []), classifier), "page_id"
    )
    is_correct = [
        (row["verdict"] == "block") == (row["page_id"] % 3 == 0)
        for row in results[400:600]
    ]
    assert sum(is_correct) > 195
    assert len(results) == len(rows + edge_cases) and all(
        0 <= row["score"] <= 1 for row in results
    )
