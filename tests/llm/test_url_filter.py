"""Tests for URL rules, word segmentation and naive Bayes classification. All URLs are synthetic."""

import math
from collections import Counter
from itertools import combinations, islice, pairwise, product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerline.llm import queries, url_filter
from ledgerline.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    fit_url_model,
    classify_urls,
    segment_words,
)
from tests.llm.support import TABLE_SCHEMAS, corpus, collect_in_order, write_corpus
from tests.support import LARGE_DATA_CONFIG, collect_dicts, get_physical_plan, settings

WORD_LOG_PROBS = dict.fromkeys(
    "cheap pills on line online garden tools news shop test a".split(), math.log(0.01)
)
EDGE_CASE_URLS = (
    *["http://CheapPillsOnline.test/shop/gardentools/shop"] * 20,
    "http://news-shop.test/caf%C3%A9news?cheap",
    "http://qzx/漢字",
    "http://" + "gardentools" * 300,
    "http://10.0.0.1/",
    "",
    None,
)


def make_pages_df(spark, urls, html=None):
    return corpus(
        spark,
        [{"page_id": 1, "url": url, "html": html} for url in urls],
        TABLE_SCHEMAS["pages"],
    )


def generate_distinct_words(count):
    return [
        "".join(letters) for letters in islice(product("bfghjkqvz", repeat=6), count)
    ]


@pytest.mark.parametrize(
    "letters", ["", "cheappillsonline", "qzgardenshop", "aaaaaa", "newsqzxtest"]
)
def test_segmentation_maximizes_log_probability(letters):
    def score(words):
        return sum(
            url_filter._log_probability(word, WORD_LOG_PROBS) for word in words if word
        )

    split_points = range(1, len(letters))
    candidates = (
        (0, *points, len(letters))
        for count in range(6)
        for points in combinations(split_points, count)
    )
    best_score = max(
        score(letters[start:end] for start, end in pairwise(boundaries))
        for boundaries in candidates
    )
    actual = segment_words(letters, WORD_LOG_PROBS)
    assert "".join(actual) == letters and score(actual) == pytest.approx(best_score)


def test_parses_urls_and_applies_rules(spark):
    expected = {
        "http://Shop.Example.NET/en/A?x=/y#z": (
            "shop.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "https://net/": ("net", "/", "net/", BLOCK),
        "https://example.net": ("example.net", "", None, ALLOW),
        "https://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "https://internet/": ("internet", "/", None, ALLOW),
        "ftp://a.b.example.com/de/x://y": (
            "a.b.example.com",
            "/de/x://y",
            "example.com/de/",
            BLOCK,
        ),
        "https://example.com/de": ("example.com", "/de", None, ALLOW),
        "://É.org/fr/\nx": ("É.org", "/fr/\nx", "org/fr/", ALLOW),
        "http://a.net?/": ("a.net", "", None, ALLOW),
        "http://" + "x" * 30_000: ("x" * 30_000, "", None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = classify_urls(
        make_pages_df(spark, [*expected] * 2),
        queries.URL_RULES,
        UrlModel(WORD_LOG_PROBS, 0.0, {}),
    )
    actual = [
        (row["host"], row["path"], row["rule"], row["verdict"])
        for row in collect_in_order(classified_df)
    ]
    assert actual == [*expected.values()] * 2
    assert "Exchange" not in get_physical_plan(classified_df)


def test_block_rule_takes_precedence_over_equal_length_allow_rule(spark):
    rules = [Rule(ALLOW, "a.test", "/"), Rule(BLOCK, "test", "/ab")]
    [row] = collect_in_order(
        classify_urls(
            make_pages_df(spark, ["http://a.test/abc"]), rules, UrlModel({}, 0.0, {})
        )
    )
    assert (row["rule"], row["verdict"]) == ("test/ab", BLOCK)


def test_naive_bayes_matches_manual_calculation_and_classifies_unseen_hosts(spark):
    urls = [
        "http://cheappills.test/shop",
        "http://gardentools.test/news",
        "http://news.test/",
        None,
    ]
    model = fit_url_model(
        make_pages_df(spark, urls), col("serial") == 0, WORD_LOG_PROBS
    )
    blocked = Counter(["cheap", "pills", "test", "/shop"])
    allowed = Counter(["garden", "tools", "test", "/news", "news", "test"])
    vocab_size = len(blocked | allowed)
    odds = {
        t: (blocked[t] + 1)
        / (blocked.total() + vocab_size)
        / ((allowed[t] + 1) / (allowed.total() + vocab_size))
        for t in blocked | allowed
    }
    assert model.prior == pytest.approx(math.log(1 / 2))
    assert model.weights == pytest.approx(
        {token: math.log(value) for token, value in odds.items()}
    )

    predictions = collect_in_order(
        classify_urls(
            make_pages_df(spark, ["x://PillsCheapOnline.test", "x://toolsnews.test"]),
            [],
            model,
        )
    )
    assert predictions[0]["tokens"] == ["pills", "cheap", "online", "test"]
    assert [row["verdict"] for row in predictions] == [BLOCK, ALLOW]


def test_builds_vocabulary_from_page_text_and_hyphenated_url_words(spark):
    word_scores_df = url_filter.fit_word_scores(
        make_pages_df(spark, ["http://red-car.test/gluedname"], "<div>Blue sky</div>"),
        ["xxx"],
    )
    assert dict(word_scores_df.collect()).keys() == {"red", "car", "blue", "sky", "xxx"}


def test_query_blocks_only_spam_hosts(spark, large_export):
    unmatched_rows = collect_dicts(
        queries.url_verdicts(spark, large_export).filter(col("rule").isNull())
    )
    assert {row["verdict"] for row in unmatched_rows} == {ALLOW, BLOCK}
    assert all(
        (row["verdict"] == BLOCK) == ("-" in row["host"]) for row in unmatched_rows
    )


def test_rarest_word_in_large_vocabulary_is_not_split(spark, tmp_path):
    rows = [
        {"page_id": 0, "url": "http://sussex.test/", "html": "<p>Sussex</p>"},
        {
            "page_id": 1,
            "url": "http://sex.test/",
            "html": " ".join([*generate_distinct_words(100_000), "sus", "test"] * 2),
        },
        {"page_id": 2, "url": "http://news.test/", "html": "sus news news news test"},
    ]
    classified_df = queries.url_verdicts(spark, write_corpus(tmp_path, pages=rows))
    results_by_host = {
        row["host"]: (row["tokens"], row["verdict"])
        for row in collect_dicts(classified_df)
    }
    assert classified_df.columns == [
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "tokens",
        "block_log_odds",
    ]
    assert results_by_host["sussex.test"] == (["sussex", "test"], ALLOW)
    assert results_by_host["sex.test"] == (["sex", "test"], BLOCK)


@pytest.mark.parametrize(
    "session", [{}, LARGE_DATA_CONFIG], ids=["broadcast", "joined"]
)
def test_dataframe_and_in_memory_vocabularies_segment_identically(spark, session):
    pages_df = make_pages_df(spark, EDGE_CASE_URLS)
    word_scores_df = spark.createDataFrame(list(WORD_LOG_PROBS.items()))
    with settings(spark, session):
        assert collect_in_order(
            url_filter.segment_urls(pages_df, word_scores_df)
        ) == collect_in_order(url_filter.segment_urls(pages_df, WORD_LOG_PROBS))


def test_rarest_token_in_large_vocabulary_contributes_to_log_odds(spark):
    common_words = generate_distinct_words(200_000)
    urls = [
        "http://" + ".".join(common_words[start : start + 100] * 2)
        for start in range(0, len(common_words), 100)
    ]
    model = fit_url_model(
        make_pages_df(spark, ["http://rare", *urls]).select("url", "serial"),
        col("serial") == 0,
        {},
    )
    [row] = collect_in_order(
        classify_urls(make_pages_df(spark, ["http://rare"]), [], model)
    )
    vocab_size = len(common_words) + 1
    odds = (2 / (1 + vocab_size)) / (1 / (2 * len(common_words) + vocab_size))
    assert row["block_log_odds"] == pytest.approx(math.log(odds / len(urls)))


def test_weights_too_large_to_broadcast_give_the_same_verdicts(spark):
    train_df = make_pages_df(spark, EDGE_CASE_URLS)
    test_df = make_pages_df(
        spark, [*EDGE_CASE_URLS, "http://unheard/shop", "http://unheard"]
    )
    expected = collect_in_order(
        classify_urls(
            test_df,
            [],
            fit_url_model(train_df, url_filter.host_contains_any(), WORD_LOG_PROBS),
        )
    )
    with settings(spark, LARGE_DATA_CONFIG):
        model = fit_url_model(
            train_df,
            url_filter.host_contains_any(),
            spark.createDataFrame(list(WORD_LOG_PROBS.items())),
        )
        assert isinstance(model.weights, DataFrame)
        assert collect_in_order(classify_urls(test_df, [], model)) == expected
    assert {row["verdict"] for row in expected} == {ALLOW, BLOCK}
