import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import create_df_with_conflicting_columns
from wardcast.llm.globs import GlobSet
from wardcast.llm.urls import (
    GlobRule,
    SiteRule,
    build_host_keyword_rules,
    classify_url,
    url_host,
    url_path,
)

GLOB_TOKEN_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**/": ".*/",
    r"\*": r"\*",
    "*?": "[^/]+",
}
GLOB_SUFFIX_TO_REGEX = {"": "", "*": "[^/]*", "**": ".*"}
GLOBS = st.tuples(
    st.lists(st.sampled_from(list(GLOB_TOKEN_TO_REGEX)), max_size=6),
    st.sampled_from(list(GLOB_SUFFIX_TO_REGEX)),
)
SITES = [
    SiteRule("allow", "org"),
    SiteRule("block", "Example.org", "/en/1"),
    SiteRule("allow", "example.org", "/en/1"),
    SiteRule("block", "com", "/*"),
]


@given(
    st.lists(GLOBS, max_size=40),
    st.lists(st.text("aé/*", max_size=7), max_size=20),
    st.integers(0, 130),
)
@settings(database=None, deadline=None)
def test_glob_set_matches_equivalent_regexes(globs, texts, padding):
    patterns = [
        "z" * padding + "z",
        *("".join(tokens) + suffix for tokens, suffix in globs),
    ]
    regexes = [
        "z+",
        *(
            "".join(map(GLOB_TOKEN_TO_REGEX.get, tokens)) + GLOB_SUFFIX_TO_REGEX[suffix]
            for tokens, suffix in globs
        ),
    ]
    expected = [
        next((i for i, regex in enumerate(regexes) if re.fullmatch(regex, text)), -1)
        for text in texts
    ]
    assert (
        GlobSet(patterns).first_match(pa.array(texts, pa.string())).tolist() == expected
    )


def test_glob_pattern_can_span_multiple_machine_words():
    long_literal = "abc" * 70
    texts = pa.array([long_literal * 2, long_literal * 3, long_literal, None])
    assert GlobSet([f"{long_literal}*{long_literal}"]).first_match(texts).tolist() == [
        0,
        0,
        -1,
        -1,
    ]


def test_parses_and_classifies_urls(spark):
    # Synthetic test URLs.
    cases = [
        (
            "HTTP://WWW.Example.ORG/en/12?q=/#f",
            "www.example.org",
            "/en/12",
            "Example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", "allow"),
        ("http://example.org?next=/en/1", "example.org", "", None, "allow"),
        (
            "http://É.test/x.example.org/en/1",
            "É.test",
            "/x.example.org/en/1",
            None,
            "allow",
        ),
        (
            "a://b.test/c://example.org/en/1",
            "b.test",
            "/c://example.org/en/1",
            None,
            "allow",
        ),
        ("http://example.com/a", "example.com", "/a", None, "allow"),
        ("http://example.com/*a", "example.com", "/*a", "com/*", "block"),
        ("http://my-casino.test", "my-casino.test", "", None, "block"),
        ("http://casino.example.org/", "casino.example.org", "/", "org/", "allow"),
        ("http://roads.test/casino.html", "roads.test", "/casino.html", None, "allow"),
        (f"http://{'a.' * 10_000}org/", f"{'a.' * 10_000}org", "/", "org/", "allow"),
        *((url, "", "", None, "allow") for url in (None, None, "", "example.org/en/1")),
    ]
    url = col("url")
    urls_df = create_df_with_conflicting_columns(
        spark, [case[:1] for case in cases], "url string"
    )
    classification = classify_url(url, SITES, build_host_keyword_rules())
    classified_df = urls_df.select(
        url, url_host(url), url_path(url), classification.rule, classification.verdict
    )
    assert classified_df.collect() == cases
    assert urls_df.limit(0).select(classification).count() == 0
    assert urls_df.select(
        classify_url(url, default="block").verdict
    ).distinct().collect() == [("block",)]


def test_rejects_rules_exceeding_size_limit(spark):
    with pytest.raises(ValueError, match="exceed"):
        classify_url(col("url"), globs=[GlobRule("block", "x" * 300_000)])
