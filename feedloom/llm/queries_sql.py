"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT_SQL = "coalesce(text, '')"
_LOWER_TEXT_SQL = f"translate({_TEXT_SQL}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_COMPONENTS = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[first:first + 2], ' ')
            FOR first IN generate_series(1, greatest(len(words) - 2, 1))
        ]) AS shingle
        FROM (SELECT doc_id, {_WORDS_SQL.format(_LOWER_TEXT_SQL)} AS words FROM documents)
        WHERE len(words) > 0
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
    ), links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
    )
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
        min(other) AS component_id
    FROM reached r GROUP BY doc_id
"""

REPEATED_WORD_REMOVAL = f"""
    WITH tokens AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_WORDS_SQL.format(_TEXT_SQL)} AS words FROM documents)
    ), windows AS (
        SELECT *, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
        FROM tokens
    ), judged AS (
        SELECT *, len(run) = 20
            AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_repeat
        FROM windows
    ), covered AS (
        SELECT doc_id, place, word,
            bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
        FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

BOILERPLATE_REMOVAL = r"""
    WITH lines AS (
        SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
        FROM (
            SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
            FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
        )
    ), judged AS (
        SELECT *, content != '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS goes
        FROM lines
    )
    SELECT doc_id, count(line) FILTER (goes) AS n_removed_lines,
        CASE WHEN count(line) > 0
             THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')
        END AS text
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
