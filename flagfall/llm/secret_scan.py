"""Scan texts for credentials using a trigram inverted index and only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. The query is evaluated against the postings, and the regex
runs only on the documents that satisfy it. A rule with no required trigrams runs on every document.
"""

import operator
import re
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    explode,
    expr,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    split,
    transform,
    when,
)

from flagfall.llm.common.corpus import Corpus, text_or_empty
from flagfall.llm.trigram_query import MATCH_ALL, Query, trigram_query
from flagfall.storage import materialize_as_parquet


class SecretRule(NamedTuple):
    """A match of ``pattern`` is a secret of this ``kind`` if its ``group`` has at least ``min_length`` characters.

    The pattern is a Java regular expression and must not match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a published format.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)


def trigram_postings(
    docs: DataFrame, include: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index with one row per ``trigram`` and ``doc_id``.

    Indexes all lowercased ASCII trigrams, or only those in ``include`` if given.
    """
    trigram_pattern = (
        r"\p{ASCII}{3}" if include is None else _build_trie_regex(sorted(include))
    )
    matches = array_distinct(
        regexp_extract_all(text_or_empty(), lit(f"(?i)(?=({trigram_pattern}))"), 1)
    )
    trigrams = array_distinct(transform(matches, lambda trigram: lower(trigram)))
    return docs.select(explode(trigrams).alias("trigram"), "doc_id")


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return one row per input row with ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end``.

    Each rule finds its leftmost non-overlapping matches, then drops those that are too short. Offsets are 0-based code
    point positions with an exclusive end. Secrets are sorted by start, with ties broken by rule order.

    ``postings`` may be a precomputed result of ``trigram_postings`` for the same documents. If omitted, the trigrams
    required by the rules are indexed here. Texts are never truncated, and null or empty texts have no secrets. Rows
    with a null or duplicate id each get the secrets of their own text. Other columns are ignored.
    """
    if not rules:
        raise ValueError("At least one rule is needed")
    texts = Corpus(docs).texts
    queries = {
        f"meets_{rule_idx}": trigram_query(rule.pattern)
        for rule_idx, rule in enumerate(rules)
    }
    selective_queries = {
        flag: query for flag, query in queries.items() if query != MATCH_ALL
    }
    flagged = texts.withColumns(
        {flag: lit(True) for flag in queries if flag not in selective_queries}
    )
    if selective_queries:
        trigrams = set().union(
            *(query.trigrams() for query in selective_queries.values())
        )
        postings = trigram_postings(docs, trigrams) if postings is None else postings
        candidates = materialize_as_parquet(
            _find_candidate_docs(
                postings.filter(col("trigram").isin(sorted(trigrams))),
                selective_queries,
            )
        )
        flagged = flagged.join(candidates, expr("doc_id <=> candidate_id"), "left")

    matches_by_rule = array(
        *(_extract_matches(rule, col(flag)) for rule, flag in zip(rules, queries))
    )
    matched = flagged.select(
        "key", posexplode(matches_by_rule).alias("rule", "matches")
    ).filter("matches IS NOT NULL")
    secrets = _compute_offsets(matched, [rule.kind for rule in rules])
    return texts.join(secrets, "key", "left").selectExpr(
        "doc_id", "coalesce(secrets, array()) AS secrets"
    )


def _find_candidate_docs(
    postings: DataFrame, queries: Mapping[str, Query]
) -> DataFrame:
    """Return documents that satisfy any query, with a flag per query, in a single aggregation over the postings."""
    flags = [_query_predicate(query).alias(flag) for flag, query in queries.items()]
    return (
        postings.groupBy(col("doc_id").alias("candidate_id"))
        .agg(*flags)
        .filter(" OR ".join(queries))
    )


def _query_predicate(query: Query | str) -> Column:
    if isinstance(query, str):
        return bool_or(col("trigram") == query)
    return reduce(
        operator.and_ if query.needs_all else operator.or_,
        map(_query_predicate, query.terms),
    )


def _extract_matches(rule: SecretRule, is_candidate: Column) -> Column:
    """Return each match's gap from the previous one, its length, and whether it is long enough; null if no match."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        transform(split("text", rule.pattern), lambda gap: length(gap)).alias("gap"),
        transform(
            regexp_extract_all("text", pattern, 0), lambda match: length(match)
        ).alias("length"),
        transform(
            regexp_extract_all("text", pattern, rule.group),
            lambda group: length(group) >= rule.min_length,
        ).alias("counts"),
    )
    return when(is_candidate, when(col("text").rlike(rule.pattern), parts))


def _compute_offsets(matched: DataFrame, kinds: list[str]) -> DataFrame:
    """Convert lengths to offsets with a running sum, because Spark only exposes the position of the first match."""
    end_expr = "sum(gap + length) OVER (PARTITION BY key, rule ORDER BY number ROWS UNBOUNDED PRECEDING)"
    spans = (
        matched.repartition("key")
        .dropDuplicates(["key", "rule"])
        .selectExpr("key", "rule", "posexplode(matches) AS (number, part)")
        .select("key", "rule", "number", "part.*")
        .withColumn("end", expr(end_expr))
        .filter("counts")
        .withColumns({"start": expr("end - length"), "kind": lit(kinds)[col("rule")]})
    )
    sorted_spans = "sort_array(collect_list(struct(start, rule, kind, end)))"
    secrets_expr = f"transform({sorted_spans}, span -> struct(span.kind AS kind, span.start AS start, span.end AS end))"
    return spans.groupBy("key").agg(expr(f"{secrets_expr} AS secrets"))


def _build_trie_regex(strings: list[str]) -> str:
    """Build a regex that matches any of the sorted, equal-length strings, testing each common prefix only once."""
    if strings == [""]:
        return ""
    branches = [
        re.escape(head) + _build_trie_regex([string[1:] for string in group])
        for head, group in groupby(strings, operator.itemgetter(0))
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"
