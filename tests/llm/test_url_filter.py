from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablesync.llm.queries import URL_RULES, url_verdicts
from tablesync.llm.queries_sql import URL_VERDICTS_SQL
from tablesync.llm.url_filter import ALLOW, BLOCK, UrlRule, RuleTrie, apply_url_rules
from tests.llm.corpus import with_conflicting_columns
from tests.support import Result, assert_matches_sql, collect_row_counts

HOSTS = st.text("ab.", max_size=4)
PATHS = st.text("a/", max_size=4)
RULES = st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS.filter(bool), PATHS)


@given(st.lists(RULES, max_size=30), st.lists(st.tuples(HOSTS, PATHS), max_size=30))
def test_trie_lookup_matches_linear_scan(rules, urls):
    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host), len(rule.path), rule.verdict == BLOCK

    trie = RuleTrie(rules)
    for host, path in urls + [(f"b.{rule.host}", f"{rule.path}a/") for rule in rules]:
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        assert trie.match(host, path) == max(
            matching_rules, key=precedence, default=None
        )


def test_applies_rules_to_edge_case_urls(spark):
    deep_path = "/fr/" + "x/" * 50_000
    cases = [
        (
            "HTTP://A.Example.ORG/es/x?q",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/17#/es/",
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, BLOCK),
        ("http://example.org:80/", "example.org:80", "/", None, BLOCK),
        ("a://É.COM/fr/\n?u=b://x.com/de/", "É.com", "/fr/\n", "com/fr/", ALLOW),
        (f"://com{deep_path}", "com", deep_path, "com/fr/", ALLOW),
        ("example.org/es/", "", "", None, BLOCK),
        ("", "", "", None, BLOCK),
        *[(None, "", "", None, BLOCK)] * 2,
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:1] for case in cases], "url string")
    )
    verdicts_df = apply_url_rules(pages_df, URL_RULES, default=BLOCK)
    assert collect_row_counts(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(cases)
    assert apply_url_rules(pages_df.limit(0), []).collect() == []


def test_rejects_invalid_or_oversized_rule_lists():
    with pytest.raises(ValueError, match="verdict"):
        RuleTrie([UrlRule("maybe", "org")])
    with pytest.raises(ValueError, match="not broadcast"):
        RuleTrie(URL_RULES, max_characters=20)


def test_url_verdicts_matches_reference_sql(spark, data_root):
    result = Result(url_verdicts(spark, str(data_root / "sf0.1")))
    assert_matches_sql(result, URL_VERDICTS_SQL, data_root / "sf0.1")
