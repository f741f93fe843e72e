WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(nullif(text, ''), chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT doc_id, list(number) OVER three AS numbers, list(content) OVER three AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
    WHERE content != ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
runs AS (
    SELECT doc_id, numbers[1] AS first_line, numbers[width] AS last_line, width, contents[1:width] AS run,
           length(array_to_string(contents[1:width], '')) AS chars
    FROM windows, (VALUES (1), (2), (3)) AS widths(width)
    WHERE width <= len(contents)
),
later AS (
    FROM runs
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1
        AND (width = 3 OR chars >= 20 OR (width = 1 AND chars >= 3 AND count(*) OVER (PARTITION BY run) >= 5))
),
cut AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
           list(number::INT ORDER BY number) FILTER (gone) AS removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS rest
    FROM lines
    LEFT JOIN (SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS gone FROM later)
        USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       coalesce(array_to_string(removed_lines, ','), '') AS removed_lines, coalesce(rest, text) AS text
FROM documents LEFT JOIN cut USING (doc_id)
