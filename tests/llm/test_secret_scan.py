import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm import jobs
from flagfall.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    find_secrets,
    trigram_postings,
)
from flagfall.llm.trigram_query import MATCH_ALL, Query, trigram_query
from tests.compare import rows
from tests.llm.samples import documents, with_colliding_columns

RULES = BASE_RULES + FORMAT_RULES

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "X" * 16
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        " ",
        "\n",
        "abc",
        "é😀",
    ),
    *(
        "0123456789ab",
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        "ghp_" + "x" * 36,
        "xoxb-" + "0" * 10,
        "ftp://name:madeup@",
    ),
    *("-----BEGIN MADE UP PRIVATE KEY-----", ".".join(["eyJxxxxxxxx"] * 3)),
]


def brute_force_scan(text: str, rules=RULES) -> list[tuple]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def matches_query(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def test_matches_brute_force_on_random_texts(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(400)]
    expected = [brute_force_scan(text) for text in texts]
    assert {kind for spans in expected for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }
    assert rows(find_secrets(documents(spark, enumerate(texts)))) == list(
        enumerate(expected)
    )


def test_job_hashes_base_spans_without_python_udfs(spark, data_dir, capsys):
    texts = dict(
        rows(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
    )
    result_df = jobs.secret_spans(spark, data_dir)
    actual = result_df.collect()
    assert len(actual) == len(texts) and any(row.n_assign for row in actual)
    for row in actual:
        serialized = ",".join(
            ":".join(map(str, span))
            for span in brute_force_scan(texts[row.doc_id], BASE_RULES)
        )
        assert (row.n_hex, row.base_sha256) == (
            serialized.count("hex"),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (1, ACCESS_KEY),
        (1, ACCESS_KEY),
        (1, "clean"),
        (None, "token=abcdef"),
        (2, None),
        (3, ""),
    ]
    edge_cases += [(4, "token=token: abcdefg"), (5, f"{ACCESS_KEY} " * 20_000)]
    assert rows(
        find_secrets(with_colliding_columns(documents(spark, edge_cases), "secrets"))
    ) == [
        (None, [("assign", 0, 12)]),
        (1, []),
        (1, [("access", 0, 20)]),
        (1, [("access", 0, 20)]),
        (2, []),
        (3, []),
        (4, []),
        (5, [("access", start, start + 20) for start in range(0, 420_000, 21)]),
    ]
    assert find_secrets(documents(spark, [])).collect() == []


def test_scans_only_candidates_unless_rule_has_no_trigrams(spark):
    docs_df = documents(spark, [(1, "Pin 1234"), (2, "Pin 1234")])
    rules = [SecretRule("pin", r"Pin \d+"), SecretRule("capital", "[A-Z]")]
    first_doc_postings_df = trigram_postings(docs_df.where("doc_id = 1"))
    assert rows(first_doc_postings_df, "trigram") == [
        (" 12",),
        ("123",),
        ("234",),
        ("in ",),
        ("n 1",),
        ("pin",),
    ]
    actual = rows(find_secrets(docs_df, rules, first_doc_postings_df))
    assert actual == [(1, [("pin", 0, 8), ("capital", 0, 1)]), (2, [("capital", 0, 1)])]


@pytest.mark.parametrize(
    "pattern",
    [r"[0-9a-f]{24,}", "abc|x", "(abc)*", r"\p{Alpha}bcd", "[a[bc]]def", "[^abc]de"],
)
def test_patterns_without_required_trigrams_return_match_all(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_query_requires_all_trigrams_of_one_alternative():
    query = trigram_query("(?i)(secret|api_?key)=.*end")
    texts = ("API_KEY= end", "apikey= end", "secret=", "api ret= end")
    assert [matches_query(query, text) for text in texts] == [True, True, False, False]


PATTERNS = st.recursive(
    st.sampled_from(["abc", "B", "ca", "[ab]", "[a-c]", "[^a]", ".", r"\d"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{0,2}"])
    ),
    max_leaves=8,
)


@settings(deadline=None, max_examples=150)
@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    pattern = data.draw(PATTERNS)
    assert matches_query(
        trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcB1 ")),
    )
