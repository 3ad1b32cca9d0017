"""Tests for URL filtering. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import avg, expr

from shelfledger.llm import queries
from shelfledger.llm.url_filter import (
    Rule,
    UrlModel,
    classify_urls,
    lexical_features,
    with_host_and_path,
)
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import rows

PAGE_SCHEMA = "page_id long, url string"

MATCHED_URL_CASES = [
    ("https://Shop.COM/A?x=/en/", "shop.com", "/A", "com/", "allow"),
    ("http://example.com/en/1#top", "example.com", "/en/1", "example.com/en/", "block"),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/x",
        "a.www.example.com",
        "/en/x",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", "block"),
]
UNMATCHED_URL_CASES = [
    ("http://example.com", "example.com", ""),
    ("http://example.com?to=http://x.net/es/", "example.com", ""),
    ("http://example.com:80/en/", "example.com:80", "/en/"),
    ("http://Ä.net/es", "Ä.net", "/es"),
    ("http://x.org/" + "a/" * 20_000, "x.org", "/" + "a/" * 20_000),
    ("example.com/en/", "", ""),
    ("", "", ""),
    (None, "", ""),
]


def test_longest_matching_rule_applies_and_unmatched_urls_are_scored(large_spark):
    urls = [
        (page_id, url)
        for page_id, (url, *_) in enumerate(MATCHED_URL_CASES + UNMATCHED_URL_CASES)
    ]
    pages_df = with_conflicting_columns(
        table(large_spark, PAGE_SCHEMA, [*urls, *[(None, MATCHED_URL_CASES[1][0])] * 2])
    )
    actual = [row[1:] for row in rows(classify_urls(pages_df, queries.URL_RULES))]
    assert [row[:4] for row in actual[: len(MATCHED_URL_CASES) + 2]] == [
        row[1:]
        for row in [MATCHED_URL_CASES[1], MATCHED_URL_CASES[1], *MATCHED_URL_CASES]
    ]
    for (host, path, rule, verdict, score), expected in zip(
        actual[len(MATCHED_URL_CASES) + 2 :], UNMATCHED_URL_CASES, strict=True
    ):
        assert (host, path, rule) == (*expected[1:], None) and verdict == (
            "block" if score > 0.5 else "allow"
        )


def test_extracts_lexical_features(spark):
    parsed_df = with_host_and_path(
        table(spark, PAGE_SCHEMA, [(1, "h://a-1.aa.b/x/%20/?p=1&q=&r#s=2")])
    )
    features = parsed_df.withColumns(lexical_features()).first()
    assert (
        features.length,
        features.host_depth,
        features.path_depth,
        features.host_hyphens,
        features.escapes,
    ) == (32, 3, 2, 1, 1)
    assert (features.parameters, features.valued_parameters, features.digit_ratio) == (
        3,
        1,
        5 / 32,
    )
    assert features.host_entropy == pytest.approx(2.155639, abs=1e-6)


def test_model_generalizes_lexical_and_suffix_patterns_to_unseen_hosts(spark):
    rng = random.Random(1)

    def make_example(page_id: int) -> tuple:
        name = generate_text(page_id, 2).replace(" ", "")
        host_type = page_id % 4
        host = {0: f"{rng.randbytes(7).hex()}.example", 1: f"{name}.invalid"}.get(
            host_type, f"{name}.example"
        )
        return page_id, f"https://{host}/{generate_text(-page_id, 1)}", host_type < 2

    labelled_df = table(
        spark, f"{PAGE_SCHEMA}, blocked boolean", map(make_example, range(1600))
    )
    model = UrlModel.fit(labelled_df.filter("page_id < 1200"), max_rows=800, n_trees=4)
    predictions_df = classify_urls(
        labelled_df.filter("page_id >= 1200"), [], model
    ).join(labelled_df, "page_id")
    assert (
        predictions_df.agg(avg(expr("int(blocked = (verdict = 'block'))"))).first()[0]
        > 0.97
    )


def test_allows_all_urls_without_training_data(spark):
    pages_df = table(spark, PAGE_SCHEMA, [(1, "http://x.org/"), (2, None)])
    assert (
        rows(classify_urls(pages_df, queries.URL_RULES), "verdict") == [("allow",)] * 2
    )
    assert classify_urls(pages_df.limit(0), queries.URL_RULES).count() == 0
    with pytest.raises(ValueError, match="verdict"):
        Rule("maybe", "org/")


def test_classifies_with_single_labelled_url(spark):
    pages_df = table(spark, PAGE_SCHEMA, [(1, "http://x.com/"), (2, "http://y.org/")])
    assert rows(
        classify_urls(pages_df, queries.URL_RULES), "page_id", "rule", "verdict"
    ) == [(1, "com/", "allow"), (2, None, "allow")]
