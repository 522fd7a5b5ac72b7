import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swapshelf.llm.jobs import GLOB_RULES, SITE_RULES, read_table, url_verdicts
from swapshelf.llm.url_filter import GlobAutomaton, GlobRule, SiteRule, judge_urls
from tests.llm.corpus import (
    collect_row_counts,
    create_dataframe,
    lower_ascii,
    write_corpus,
)

# These URLs are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://com/",
    "http://example.com",
    "http://example.com?/en/",
    "HTTP://WWW.Example.COM/en/É#x",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/",
    "http://example.com:80/en/",
    "http://x.org/a.net/es/?to=http://example.com/en/",
    "http://É.net/fr/\n",
    "http://casino.example.org/" + "a" * 20_000,
]


def glob_to_regex(glob: str) -> re.Pattern:
    wildcards = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    tokens = re.findall(r"\*\*|\\.|.", glob, re.DOTALL)
    return re.compile(
        "".join(wildcards.get(token, re.escape(token[-1])) for token in tokens),
        re.DOTALL,
    )


def reference_url_decision(url: str | None) -> tuple:
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = lower_ascii(host), slash + path
    matching_rules = [
        rule
        for rule in SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    if rule := max(matching_rules, key=lambda rule: len(rule.name), default=None):
        return host, path, rule.name, rule.verdict
    is_blocked = any(
        glob_to_regex(rule.glob).fullmatch(host + path) for rule in GLOB_RULES
    )
    return host, path, None, "block" if is_blocked else "allow"


def test_url_decisions_match_reference(spark, exports, tmp_path):
    pages = read_table(spark, exports["medium"], "pages").toArrow().to_pylist()
    pages += [{"page_id": None, "url": url} for url in EDGE_CASE_URLS] * 2
    decisions_df = url_verdicts(spark, write_corpus(tmp_path, pages=pages)).drop("glob")
    assert collect_row_counts(decisions_df) == Counter(
        (page["page_id"], *reference_url_decision(page["url"])) for page in pages
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab/é*?\\", max_size=6), max_size=60),
    st.lists(st.text("ab/é*", max_size=8)),
)
def test_glob_automaton_matches_regex_reference(globs, inputs):
    patterns = [glob_to_regex(glob) for glob in globs]
    expected = [
        next((i for i, pattern in enumerate(patterns) if pattern.fullmatch(text)), -1)
        for text in inputs
    ]
    assert GlobAutomaton(globs).first_matches(inputs).tolist() == expected


def test_automaton_states_carry_across_bitset_words():
    globs = [f"*.site{i}.org/**/page?" for i in range(3000)]
    urls = [f"www.site{i}.org/a/b/page1" for i in range(0, 3100, 50)]
    assert GlobAutomaton(globs).first_matches(urls).tolist() == [
        *range(0, 3000, 50),
        -1,
        -1,
    ]


def test_globs_match_canonical_url_and_site_rules_take_precedence(spark):
    expected = {
        "http://me:pw@Bad.org.:8080//%50rivate/a+b?c": ("bad.org/private/a+b", "block"),
        "http://bad.org/private/ok": ("bad.org/private/ok", "allow"),
        "http://bad.org/private/*/100%": ("bad.org/private/*/100%", "allow"),
        "http://bad.org/private/x/": ("bad.org/private/x/", "block"),
        "http://bad.org": ("bad.org/", "allow"),
    }
    decisions_df = judge_urls(
        create_dataframe(spark, [{"url": url} for url in expected], "pages"),
        [SiteRule("allow", "org", "/private/*/")],
        [GlobRule("allow", "**/ok"), GlobRule("block", "bad.org/private/**")],
    )
    assert {
        row.url: (row.canonical_url, row.verdict) for row in decisions_df.collect()
    } == expected


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        judge_urls(
            create_dataframe(spark, [], "pages"), glob_rules=[GlobRule("deny", "**")]
        )
