"""Classify pages by URL, applying explicit site rules first and falling back to weighted term matching."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from flagfall.llm.common.corpus import text_or_empty, unwrap_doc
from flagfall.llm.common.tasks import share

# Terms for which a single match indicates an adult, gambling, pharmacy spam or piracy site.
STRICT_TERMS = (
    "camgirls",
    "casino",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)

# Terms that are common on those sites and on spam and advertising hosts, but benign on their own. Two high-weight or
# three low-weight terms block a URL.
SOFT_TERMS = {
    **dict.fromkeys(
        (
            "adult",
            "ads",
            "bet",
            "bets",
            "betting",
            "cheap",
            "escort",
            "free",
            "jackpot",
        ),
        0.5,
    ),
    **dict.fromkeys(
        (
            "nude",
            "payday",
            "pills",
            "poker",
            "replica",
            "sex",
            "slots",
            "spam",
            "track",
        ),
        0.5,
    ),
    **dict.fromkeys(
        (
            "bonus",
            "buy",
            "cash",
            "click",
            "crack",
            "dating",
            "hot",
            "loans",
            "promo",
            "win",
        ),
        0.375,
    ),
}

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HITS_TYPE = pa.struct(
    {
        "strict_hits": pa.int32(),
        "soft_hits": pa.int32(),
        "soft_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
    }
)


class SiteRule(NamedTuple):
    """An allow or block rule for a lowercase ``host`` and its subdomains, limited to paths starting with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


class TermMatcher:
    """Matches strict and weighted soft terms with a single Aho-Corasick automaton. A term in both lists is strict."""

    def __init__(
        self,
        strict: Collection[str] = STRICT_TERMS,
        soft: Mapping[str, float] = SOFT_TERMS,
    ):
        self._strict = {term.lower() for term in strict}
        self._weights = {term.lower(): weight for term, weight in soft.items()}
        self._automaton = ahocorasick.Automaton()
        for term in self._strict | self._weights.keys():
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def hits(self, url: str) -> tuple[int, int, float, list[str]]:
        """Return the strict and soft hit counts, the total weight of distinct soft terms, and all distinct terms."""
        normalized_url = f" {unquote(url).lower()} "
        counts = Counter(
            term
            for end_idx, term in (
                self._automaton.iter(normalized_url) if len(self._automaton) else ()
            )
            if not (
                normalized_url[end_idx - len(term)].isalpha()
                or normalized_url[end_idx + 1].isalpha()
            )
        )
        terms = sorted(counts)
        strict_hits = sum(counts[term] for term in terms if term in self._strict)
        weight = sum(self._weights[term] for term in terms if term not in self._strict)
        return strict_hits, counts.total() - strict_hits, weight, terms


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    matcher: TermMatcher | None = None,
    soft_threshold: float = 1.0,
) -> DataFrame:
    """Add a ``verdict`` (``allow`` or ``block``) and match details for the ``url`` column, without a shuffle.

    ``host`` follows the first ``://`` and is ASCII-lowercased, and ``path`` follows the host up to ``?`` or ``#``. The
    longest matching rule sets the verdict and is reported in ``rule``, with ties broken by order in ``rules``. If no
    rule matches, the URL is blocked by any strict term, or by distinct soft terms whose total weight reaches
    ``soft_threshold``. Terms are matched case-insensitively against the full percent-decoded URL, and only when not
    adjacent to a letter. Matches are reported in ``strict_hits``, ``soft_hits``, ``soft_weight`` and ``terms``.

    Host and path are empty if the URL is null or has no ``://``, and null or empty URLs are allowed. Rows are
    classified independently, so duplicates are preserved. The added columns overwrite any of the same name, and other
    columns pass through.
    """
    broadcast_matcher = share(pages.sparkSession, matcher or TermMatcher())

    @arrow_udf(from_arrow_type(_HITS_TYPE))
    def count_terms(urls: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_matcher.value.hits(url) for url in urls.to_pylist()], _HITS_TYPE
        )

    url = text_or_empty("url")
    parsed = pages.select(
        struct("*").alias("doc"),
        translate(
            regexp_extract(url, _HOST_PATH_PATTERN, 1),
            _ASCII_UPPERCASE,
            _ASCII_UPPERCASE.lower(),
        ).alias("host"),
        regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
        count_terms(url).alias("hits"),
    )
    blocked_by_terms = (col("hits.strict_hits") > 0) | (
        col("hits.soft_weight") >= soft_threshold
    )
    return unwrap_doc(
        parsed.withColumn("rule", _longest_matching_rule(rules)),
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce(
            "rule.verdict", when(blocked_by_terms, "block").otherwise("allow")
        ),
        **{name: col("hits")[name] for name in _HITS_TYPE.names},
    )


def _longest_matching_rule(rules: Sequence[SiteRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
