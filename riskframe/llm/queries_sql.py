"""DuckDB reference SQL that tests use to verify corpus query results."""

LINE_QUALITY_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, source, text AS original, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, lower(regexp_replace(regexp_replace(line, '[^\pL\pM\pN]+', '', 'g'), '[0-9]+', '0', 'g')) AS form
    FROM (
        SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line,
            generate_subscripts(string_split(body, chr(10)), 1) AS line_no
        FROM texts
    )
), hosts AS (
    SELECT source, count(DISTINCT content) AS host_documents FROM lines WHERE form <> '' GROUP BY source
), frequent AS (
    SELECT lines.source, form, greatest(4, least(0.005 * host_documents, 6)) AS most
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
    WHERE form <> ''
    GROUP BY lines.source, form, host_documents
    HAVING count(DISTINCT content) > most
), found AS (
    SELECT doc_id, lines.source, lines.form, most, line_no, length(line) + (line_no > 1)::INT AS n_chars
    FROM lines JOIN frequent ON lines.source IS NOT DISTINCT FROM frequent.source AND lines.form = frequent.form
), holders AS (
    SELECT doc_id,
        [translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR word IN words] AS words
    FROM texts WHERE doc_id IN (SELECT doc_id FROM found)
), shingle_sets AS (
    SELECT doc_id,
        list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS own
    FROM holders
), shingles AS (
    SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM shingle_sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
), members AS (
    SELECT doc_id, component, length(body) AS whole,
        body = first(body) OVER (PARTITION BY source, component ORDER BY doc_id) AS is_first
    FROM (SELECT doc_id, min(other) AS component FROM reached GROUP BY doc_id) JOIN texts USING (doc_id)
), removed AS (
    SELECT doc_id, line_no, n_chars
    FROM found JOIN members USING (doc_id)
    QUALIFY count(DISTINCT component) OVER (PARTITION BY source, form) > most
        OR (NOT is_first AND whole - sum(n_chars) OVER (PARTITION BY doc_id) < 0.3 * whole)
), by_lines AS (
    SELECT doc_id,
        count(*) FILTER (regexp_matches(line, '[^\x20\x09-\x0D]'))
            - count(DISTINCT line) FILTER (regexp_matches(line, '[^\x20\x09-\x0D]')) AS n_dup_lines,
        count(removed.n_chars) AS n_lines_removed,
        coalesce(sum(removed.n_chars), 0) AS n_chars_removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (removed.n_chars IS NULL), '') AS remaining
    FROM lines LEFT JOIN removed USING (doc_id, line_no)
    GROUP BY doc_id
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three_words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three_words IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1
), by_words AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY doc_id
), judged AS (
    SELECT *, len(words) AS n_words, coalesce(n_covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        length(body) - n_chars_removed < 0.3 * length(body) AS depleted
    FROM texts JOIN by_lines USING (doc_id) LEFT JOIN by_words USING (doc_id)
)
SELECT doc_id, n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT (base_failed OR depleted) AS kept, n_lines_removed, n_chars_removed::BIGINT AS n_chars_removed, depleted,
    CASE WHEN original IS NOT NULL THEN remaining END AS text
FROM judged
"""
