"""Tests for URL filtering. All hostnames are fictitious."""

import math
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairday.llm import plans, url_filter
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

HTML = "<p class='x'>Cheap garden tools, best online news and free recipes to win.</p>"


def make_pages_df(spark, urls):
    rows = [
        (page_id, url, HTML if page_id else None) for page_id, url in enumerate(urls)
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def run_url_filter(spark, tmp_path, pages_df):
    with_conflicting_columns(pages_df).write.parquet(f"{tmp_path}/pages.parquet")
    return plans.url_verdicts(spark, str(tmp_path))


@settings(deadline=None, derandomize=True)
@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.floats(0.1, 9)),
)
def test_segment_returns_minimum_cost_split(name, costs):
    def compute_cost(words):
        return sum(costs.get(word, 5 + math.log(10) * len(word)) for word in words)

    boundary_sets = (
        c for size in range(len(name)) for c in combinations(range(1, len(name)), size)
    )
    splits = (
        [name[a:b] for a, b in pairwise([0, *bounds, len(name)])]
        for bounds in boundary_sets
    )
    actual = url_filter.segment(name, costs, 5)
    assert "".join(actual) == name and compute_cost(actual) == pytest.approx(
        min(map(compute_cost, splits))
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    cases = {
        "HTTP://A.Example.NET/en/X?q=/y#z": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://example.com/de/a\nb": (
            "example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://a.net?u=http://b.net/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://Éthernet/#/": ("Éthernet", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_pages_df(spark, cases)
    actual_df = run_url_filter(spark, tmp_path, pages_df.union(pages_df)).drop("score")
    assert_rows_equal(
        actual_df, [(i, *case) for i, case in enumerate(cases.values())] * 2
    )


def test_segments_and_classifies_concatenated_hostnames(spark, tmp_path, as_if_large):
    spam = ["bestonlinecasino", "cheappills", "freebetstowin", "win-poker"]
    benign = [
        "gardentools",
        "bestrecipes",
        "onlinenews",
        "threads",
        "alphabets",
        "z" * 5000,
    ]
    urls = [f"https://{name}.example/{n}" for name in spam + benign for n in range(5)]

    verdicts_df = run_url_filter(spark, tmp_path, make_pages_df(spark, urls))

    blocked_df = verdicts_df.filter("verdict = 'block'").select("host")
    assert_rows_equal(blocked_df, [(f"{name}.example",) for name in spam] * 5)


def test_blocklist_model_score_matches_multinomial_naive_bayes(spark):
    labels = [
        ("x://freewin/win", True),
        ("x://news/free", False),
        ("x://garden/", False),
    ]
    pages_df = make_pages_df(
        spark, [url for url, _ in labels] + ["x://winfree/unheard"]
    )
    tokens_df = url_filter.tokenize_urls(pages_df, url_filter.count_words(pages_df))
    labels_df = spark.createDataFrame(labels, "url string, blocked boolean")
    model = url_filter.fit_naive_bayes(
        tokens_df, url_filter.label_by_list(labels_df), smoothing=0.3
    )

    verdicts_df = url_filter.classify_urls(pages_df, tokens_df, model)

    win_ratio = (2 / 3 + 0.1) / (0 + 0.1)
    free_ratio = (1 / 3 + 0.1) / (1 / 4 + 0.1)
    odds = 1 / 2 * win_ratio * free_ratio
    prediction = verdicts_df.filter("page_id = 3").first()
    assert (prediction.verdict, prediction.score) == (
        "block",
        pytest.approx(odds / (1 + odds)),
    )
