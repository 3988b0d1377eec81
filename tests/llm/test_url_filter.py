"""Tests for URL rules, word segmentation and the URL classifier. All hosts are synthetic."""

import math
from collections import Counter
from itertools import combinations, pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwarden.llm import url_filter
from fleetwarden.llm.queries import URL_RULES, url_filter_results
from fleetwarden.llm.statements import URL_RULE_MATCHES_SQL
from fleetwarden.llm.tables import WORD_VOCABULARY, tokenizer_path
from fleetwarden.llm.url_filter import Lexicon
from tests.llm.support import assert_agrees_with_sql, pages, table
from tests.support import collect_sorted_rows

RULES_SCHEMA = "host string, path string, verdict string"
COSTS = {"a": 3.0, "ab": 4.5, "bab": 5.25, "abc": 9.0, "cc": 16.0}


def cost_of(words):
    return sum(min(COSTS.get(word, math.inf), 10 + 2.5 * len(word)) for word in words)


@settings(deadline=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=9))
def test_segmentation_has_minimum_cost(name):
    split_points = (
        offsets
        for n in range(len(name))
        for offsets in combinations(range(1, len(name)), n)
    )
    segmentations = (
        [name[a:b] for a, b in pairwise([0, *offsets, len(name)])]
        for offsets in split_points
    )
    actual = Lexicon(COSTS).segment(name)
    assert "".join(actual) == name and cost_of(actual) == min(
        map(cost_of, segmentations)
    )


@pytest.mark.parametrize("least_share", [0, 1])
def test_learns_words_of_any_length(spark, monkeypatch, least_share):
    monkeypatch.setattr(url_filter, "LEAST_WORD_SHARE", least_share)
    word = "rindfleischetikettierungsgesetz"
    pages_df = pages(
        spark, [(1, f"http://das{word}/", f"<title>das {word} {'z' * 9000}</title>")]
    )
    segmented_df = url_filter.segment_urls(pages_df, url_filter.fit_lexicon(pages_df))
    assert collect_sorted_rows(segmented_df, "host_words") == [(["das", word],)]


def run_url_filter(spark, rows, rules):
    pages_df = pages(spark, rows)
    known_words = url_filter.load_bpe_words(tokenizer_path(WORD_VOCABULARY))
    segmented_df = url_filter.segment_urls(
        pages_df, url_filter.fit_lexicon(pages_df, known_words)
    )
    classifier = url_filter.fit_url_classifier(
        url_filter.label_by_keywords(segmented_df)
    )
    return url_filter.classify_urls(
        segmented_df, table(spark, RULES_SCHEMA, rules), classifier
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.NET/en/a?b/c#d": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://Ä.org/fr/http://b.net/": (
            "Ä.org",
            "/fr/http://b.net/",
            "org/fr/",
            "allow",
        ),
        "http://tie.example/": ("tie.example", "/", "tie.example/", "block"),
        "http://" + "ab." * 3000: ("ab." * 3000, "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [
        ("tie.example", "/", "block"),
        ("tie.example", "/", "allow"),
        (None, "/", "block"),
    ]
    rows = [(n, url, None) for n, url in enumerate(cases)]
    result_df = run_url_filter(
        spark, [*rows, rows[0], (None, *rows[0][1:])], URL_RULES + edge_case_rules
    )
    null_id_row, duplicate_row, *actual = collect_sorted_rows(
        result_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == list(cases.values())
    assert null_id_row[1:] == duplicate_row[1:] == actual[0][1:]


def test_classifier_generalizes_beyond_seed_keywords(spark):
    topics = (
        "garden kitchen music history travel science school weather river chess".split()
    )
    spam_names = list(
        map("".join, product(("casino", "poker"), ("bonus", "lucky"), ("spins", "win")))
    )
    benign_names = [f"{first}{second}" for first, second in combinations(topics, 2)] + [
        "roadside",
        "zorblaxnews",
    ]
    names = [*spam_names, "luckybonusspins", *benign_names, *benign_names[:1] * 200]
    rows = [
        (n, f"http://{name}.example/", "<TITLE>Zorblax</TITLE>")
        for n, name in enumerate(names)
    ]
    actual = collect_sorted_rows(
        run_url_filter(spark, rows, []), "host", "verdict", "host_words"
    )
    assert {host[:-8] for host, verdict, _ in actual if verdict == "block"} == {
        *spam_names,
        "luckybonusspins",
    }
    words_by_name = {host[:-8]: words[:-1] for host, _, words in actual}
    assert words_by_name["casinobonusspins"] == ["casino", "bonus", "spins"]
    assert words_by_name["zorblaxnews"] == ["zorblax", "news"]


@pytest.mark.usefixtures("like_a_cluster")
def test_segments_urls_using_words_too_rare_for_lexicon_costs(spark):
    rows = [
        (
            0,
            "http://ZorblaxQuuxly.example/quuxlynews",
            "<title>Zorblax quuxly example</title>",
        )
    ]
    rows += [(1, None, None)]
    rows += [
        (n, "http://news.example/", f"<title>{'news ' * 1000}") for n in range(2, 1100)
    ]
    pages_df = pages(spark, rows)
    lexicon = url_filter.fit_lexicon(pages_df, ["example"])
    assert set(lexicon.costs) == {"news", "example"} and lexicon.costs[
        "example"
    ] < math.log(2)
    actual = collect_sorted_rows(
        url_filter.segment_urls(pages_df, lexicon),
        "page_id",
        "host_words",
        "path_words",
    )
    assert actual[0] == (0, ["zorblax", "quuxly", "example"], ["quuxly", "news"])
    assert actual[1:] == [
        (1, [], []),
        *((n, ["news", "example"], []) for n in range(2, 1100)),
    ]


def test_scores_match_reference_naive_bayes(spark):
    rows = [
        ("a", ["win", "big"], ["now"], True),
        ("a", ["win", "big"], ["win", "more"], True),
    ]
    rows += [("b", ["big", "news"], [], False), ("c", ["news"], ["now"], False)]
    schema = "host string, host_words array<string>, path_words array<string>, blocked boolean"
    training_df = table(spark, schema, [*rows, ("d", ["x"], [], None)])
    classifier = url_filter.fit_url_classifier(training_df)
    observations = {
        (host, blocked, word)
        for host, host_words, path_words, blocked in rows
        for word in host_words + path_words
    }
    counts = Counter(row[1:] for row in observations)
    vocabulary = {row[2] for row in observations}

    def unnormalized_posterior(text, blocked):
        total = sum(counts[blocked, word] + 0.1 for word in vocabulary)
        known_words = [word for word in text.split() if word in vocabulary]
        return (2 - blocked) * math.prod(
            (counts[blocked, word] + 0.1) / total for word in known_words
        )

    texts = ["win", "big news now", "more more unknown", "x"]
    expected = [
        unnormalized_posterior(text, True)
        / (unnormalized_posterior(text, True) + unnormalized_posterior(text, False))
        for text in texts
    ]
    assert classifier.block_scores(pa.array(texts))[0] == pytest.approx(
        expected, rel=1e-5
    )


def test_empty_input(spark):
    assert run_url_filter(spark, [], URL_RULES).collect() == []


def test_query_matches_sql_and_blocks_few_unmatched_urls(spark, sample_dir):
    result_df = url_filter_results(spark, sample_dir)
    assert_agrees_with_sql(result_df, URL_RULE_MATCHES_SQL, sample_dir)
    unmatched_pdf = result_df.where("rule IS NULL").toPandas()
    assert 0 < (unmatched_pdf.verdict == "block").mean() < 0.2
