"""Deduplicate runs of consecutive lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

1. Select the minimum of every window of ``min_run`` line hashes as a fingerprint. Identical windows select the same
   line, so every repeated run of that length is guaranteed to share a fingerprint with its earlier occurrence.
2. Join positions on their fingerprint and drop those with no match.
3. Extend matches backward and forward over the neighboring lines. Grouping identical extensions handles all positions
   of a fingerprint at once, which avoids generating pairs of positions.
4. Remove all but the first occurrence of each extension. Overlapping extensions merge into runs of any length.

Winnowing is not guaranteed to find duplicates shorter than its window, such as a copied paragraph or a footer. Each
short run that is eligible for removal therefore acts as its own fingerprint and goes directly to step 4.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from flagfall.llm.common.corpus import Corpus, unwrap_doc
from flagfall.llm.common.groups import SaltedGroups
from flagfall.storage import materialize_as_parquet, scratch_tables

_TRIM_CHARS_SQL = r"' \t\r\u000B\u000C'"


def remove_repeated_runs(
    docs: DataFrame,
    min_run: int = 3,
    long_chars: int = 20,
    min_copies: int = 5,
    min_chars: int = 3,
) -> DataFrame:
    """Remove each line or run of consecutive lines with an occurrence starting earlier in the corpus, if it

    - has at least ``min_run`` lines, or
    - has at least ``long_chars`` characters in total, or
    - is a line of at least ``min_chars`` characters that occurs at least ``min_copies`` times, including the first.

    This preserves duplicates that are both short and rare (likely coincidental), and tokens such as a closing brace.

    Occurrences are ordered by ``doc_id``, then by line number. Lines are split on line feeds and compared after
    trimming ASCII whitespace. Blank lines neither count toward nor interrupt a run, and are removed along with a run
    that encloses them.

    Every input row is returned with deduplicated ``text``, plus ``n_lines``, ``n_removed`` and ``removed_lines``
    (zero-based line numbers). These overwrite input columns of the same name, and other columns pass through. Null and
    empty texts have no lines and are unchanged. Null ids sort last. Rows with the same id and text are treated as one
    document and get the same result; different texts with the same id are ordered by hash. Texts are never truncated.
    """
    if min(min_run, long_chars, min_chars) < 1 or min_copies < 2:
        raise ValueError(
            "min_run, long_chars and min_chars must be at least 1, and min_copies at least 2"
        )
    corpus = Corpus(docs)
    with scratch_tables(docs.sparkSession) as save:
        hashed = _hash_lines(corpus.texts)
        lines = save(
            hashed if corpus.ids_are_unique else hashed.dropDuplicates(["key"])
        )
        positions = SaltedGroups(
            save(winnow(lines, min_run)), "fingerprint", spread_by="key"
        )
        matches = save(
            positions.with_summary("count(*) AS positions", having="positions > 1")
        )
        runs = _extend_matches(matches, min_run)
        for length in range(1, min_run):
            runs = runs.unionByName(
                _find_short_runs(lines, length, long_chars, min_copies, min_chars)
            )
        removals = materialize_as_parquet(_find_duplicate_lines(save(runs)))

    docs_with_removals = corpus.joined(removals).selectExpr(
        "doc",
        r"IF(doc.text != '', split(doc.text, '\n'), array()) AS lines",
        "coalesce(removed_lines, array()) AS removed_lines",
    )
    deduped_text = r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed_lines), i -> lines[i]), '\n')"
    return unwrap_doc(
        docs_with_removals,
        text=expr(f"IF(size(removed_lines) = 0, doc.text, {deduped_text})"),
        n_lines=size("lines").cast("long"),
        n_removed=size("removed_lines").cast("long"),
        removed_lines=col("removed_lines"),
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each document's non-blank ``lines``, with their ``number``, ``hash`` and length in ``chars``."""
    trimmed = rf"transform(split(text, '\n'), line -> btrim(line, {_TRIM_CHARS_SQL}))"
    hashed = f"transform({trimmed}, (line, i) -> struct(i AS number, xxhash64(line) AS hash, length(line) AS chars))"
    return texts.selectExpr(
        "key", "doc_id", f"filter({hashed}, line -> line.chars > 0) AS lines"
    )


def winnow(lines: DataFrame, window: int) -> DataFrame:
    """Return one row per selected line: its hash (``fingerprint``) and the lines within one window (``context``)."""
    hashes = f"slice(lines, start, {window}).hash"
    argmin = f"start - 1 + int(array_position({hashes}, array_min({hashes})))"
    selected = f"array_distinct(transform({_window_starts('lines', window)}, start -> {argmin}))"
    context = f"slice(lines, greatest(at - {window - 1}, 1), least(at, {window}) + {window - 1})"
    fingerprint_struct = (
        f"struct(lines[at - 1].hash AS fingerprint, {context} AS context)"
    )
    return lines.selectExpr(
        "key", "doc_id", f"inline(transform({selected}, at -> {fingerprint_struct}))"
    )


def _extend_matches(matches: DataFrame, length: int) -> DataFrame:
    """Expand each matched line into every run of ``length`` lines that contains it."""
    extension = f"""struct(
        slice(context, start, {length}).hash AS run,
        context[start - 1].number AS first_line,
        context[start + {length} - 2].number AS last_line,
        2 AS min_places
    )"""
    starts = _window_starts("context", length)
    return matches.selectExpr(
        "key", "doc_id", f"inline(transform({starts}, start -> {extension}))"
    )


def _find_short_runs(
    lines: DataFrame, length: int, long_chars: int, min_copies: int, min_chars: int
) -> DataFrame:
    """Return candidate runs of ``length`` lines, with the occurrence count required for removal as ``min_places``."""
    windows = f"explode(transform({_window_starts('lines', length)}, start -> slice(lines, start, {length}))) AS part"
    first_line = "part[0].number"
    last_line = f"part[{length - 1}].number"
    is_long = (
        f"aggregate(part.chars, 0, (total, chars) -> total + chars) >= {long_chars}"
    )
    if length == 1:
        is_candidate = f"{is_long} OR part[0].chars >= {min_chars}"
    else:
        # Long lines are removed individually, so a multi-line run only matters if it contains a short or blank line.
        is_candidate = f"{is_long} AND (array_min(part.chars) < {long_chars} OR {last_line} - {first_line} >= {length})"
    runs = lines.selectExpr("key", "doc_id", windows).filter(is_candidate)
    return runs.selectExpr(
        "key",
        "doc_id",
        "part.hash AS run",
        f"{first_line} AS first_line",
        f"{last_line} AS last_line",
        f"IF({is_long}, 2, {min_copies}) AS min_places",
    )


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """Return each document's line numbers in runs that occurred earlier and have ``min_places`` or more occurrences."""
    occurrences = runs.withColumn(
        "place", expr("struct(doc_id IS NULL AS unnumbered, doc_id, key, first_line)")
    )
    by_run = SaltedGroups(occurrences, "run", spread_by="key")
    duplicates = by_run.with_summary(
        "min(place) AS earliest",
        "count(*) >= min(min_places) AS enough",
        having="enough",
    )
    line_numbers = "array_sort(array_distinct(flatten(collect_list(sequence(first_line, last_line)))))"
    return (
        duplicates.filter("place > earliest")
        .groupBy("key")
        .agg(expr(f"{line_numbers} AS removed_lines"))
    )


def _window_starts(array_col: str, width: int) -> str:
    return f"IF(size({array_col}) < {width}, array(), sequence(1, size({array_col}) - {width - 1}))"
