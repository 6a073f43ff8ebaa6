"""Tests for URL filtering rules and the URL classifier. All URLs are synthetic."""

import random

import pytest

from patronage.llm.urls import UrlRule, fit_url_model, classify_urls
from tests.comparing import assert_rows
from tests.llm.corpora import (
    assert_no_shuffle_or_python_udf,
    create_documents_df,
    generate_sentence,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
)


def generate_labelled_rows(seed, count):
    rng, rows = random.Random(seed), []
    for i in range(count):
        keyword = rng.choice(
            ("casino", "pills", "jackpot") if i % 2 else ("library", "garden", "news")
        )
        noise = generate_sentence(rng.random(), 1)[:-1]
        host, path = rng.choice(
            ((keyword + noise, noise), (f"{noise}-{keyword}", ""), (noise, keyword))
        )
        rows.append((f"https://{host}.example.org/{path}/{i}", i % 2 == 1))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        create_documents_df(
            spark,
            [
                *generate_labelled_rows(0, 300),
                (None, True),
                ("https://a.example", None),
            ],
            LABELLED_SCHEMA,
        )
    )


def test_model_generalizes_to_unseen_hosts(spark, model):
    classified_df = classify_urls(
        create_documents_df(spark, generate_labelled_rows(1, 300), LABELLED_SCHEMA),
        model,
    )
    assert_no_shuffle_or_python_udf(classified_df)
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 0.97 * 300


def test_long_path_does_not_mask_blocked_host(spark, model):
    path = generate_sentence(0, 400).replace(" ", "/")
    cases = [
        (f"https://big-casino.example.org/{path}", "block"),
        (f"https://big-garden.example.org/{path}", "allow"),
    ]
    classified_df = classify_urls(
        create_documents_df(spark, [case[:1] for case in cases], "url string"), model
    )
    assert_rows(classified_df.select("url", "verdict"), cases)


def test_separators_and_page_numbers_do_not_affect_block_probability(spark, model):
    urls = [
        ("https://my-casino.example.org/a/1",),
        ("https://my.casino.example.org/A_90210/",),
    ]
    first_row, second_row = classify_urls(
        create_documents_df(spark, urls, "url string"), model
    ).collect()
    assert first_row.block_probability == second_row.block_probability


def test_rule_overrides_model_prediction(spark, model):
    row = classify_urls(
        create_documents_df(
            spark, [("http://casino-pills.com/jackpot",)], "url string"
        ),
        model,
        RULES,
    ).first()
    assert row.block_probability > 0.5 and row.verdict == "allow"


def test_url_parsing_and_longest_rule_match_on_edge_cases(spark):
    long_path = "/en/" + "x" * 200_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "HTTP://A.Example.COM/en/X?q=://b/#c",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("://É.com:80/a\nb", "É.com:80", "/a\nb", None, "allow"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
    ] * 2
    pages_df = with_conflicting_columns(
        create_documents_df(spark, [case[:1] for case in cases], "url string"),
        "host",
        "verdict",
        "fields",
    )
    untrained_model = fit_url_model(create_documents_df(spark, [], LABELLED_SCHEMA))
    assert_rows(
        classify_urls(pages_df, untrained_model, RULES).select(
            "url", "host", "path", "rule", "verdict"
        ),
        cases,
    )


def test_empty_input(spark, model):
    assert (
        classify_urls(create_documents_df(spark, [], "url string"), model).collect()
        == []
    )
