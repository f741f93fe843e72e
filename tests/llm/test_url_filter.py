from flagfall.frames import literal_table
from flagfall.llm.jobs import SITE_RULES
from flagfall.llm.url_filter import SiteRule, TermMatcher, classify_urls
from tests.compare import rows
from tests.llm.samples import colliding_columns_preserved, with_colliding_columns

# All URLs in this file are fake test values.


def pages(spark, urls):
    return literal_table(spark, [(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/A?x=/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://casino.com?to=/": ("casino.com", "", None, "block"),
        "a://net/fr/\nb://c": ("net", "/fr/\nb://c", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = rows(
        classify_urls(pages(spark, expected), SITE_RULES),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert {url: tuple(rest) for url, *rest in actual} == expected


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://x.org/CASINO7": "block",
        "http://x.org/%63asino": "block",
        "http://x.org/" + "a/" * 200_000 + "casino": "block",
        "http://x.org/casinos/occasino": "allow",
        "http://free-bets.org/": "block",
        "http://free.org/free/free": "allow",
        "http://essex.org/freedom/alphabet": "allow",
        "http://win.org/cash": "allow",
        "http://win.org/cash?bonus": "block",
    }
    assert (
        dict(rows(classify_urls(pages(spark, expected)), "url", "verdict")) == expected
    )


def test_term_matcher_counts_overlapping_matches():
    matcher = TermMatcher(strict=["Bad-Site"], soft={"site": 0.25, "bad": 0.5})
    assert matcher.hits("bad-site.org/site") == (
        1,
        3,
        0.75,
        ["bad", "bad-site", "site"],
    )
    assert TermMatcher([], {}).hits("anything") == (0, 0, 0, [])


def test_handles_ties_duplicates_column_collisions_and_empty_input(spark):
    tied_rules = [SiteRule("block", "a.org", "/"), SiteRule("allow", "org", "/bc")]
    result = classify_urls(
        with_colliding_columns(pages(spark, ["http://a.org/bc"] * 2), "host", "rule"),
        tied_rules,
    ).collect()
    assert [(row.host, row.rule, row.verdict) for row in result] == [
        ("a.org", "a.org/", "block")
    ] * 2
    assert colliding_columns_preserved(result)
    assert classify_urls(pages(spark, []), tied_rules).collect() == []
