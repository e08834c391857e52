"""DuckDB reference queries over `documents` that define expected operator output for tests."""

TEXT_METRICS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(whole, chr(10)) IF l ~ '.*[^\x20\x09-\x0D].*'] AS lines
    FROM documents
), words AS (
    SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT document, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM words WINDOW w AS (PARTITION BY document ORDER BY place)
), repeats AS (
    SELECT document, place FROM windows QUALIFY count(run) OVER (PARTITION BY document, run) > 1
), covered AS (
    SELECT document, count(DISTINCT place + step) AS n FROM repeats, range(3) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (document)
"""
