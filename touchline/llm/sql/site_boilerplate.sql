-- The documents without the lines that are on over 2% of their source's pages, and on at least five.
WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, place)
), repeated AS (
    SELECT source, content, true AS is_boilerplate
    FROM lines JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY source) USING (source)
    WHERE content <> ''
    GROUP BY source, content, pages
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / pages > 0.02
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_boilerplate IS NULL), '') AS text,
           count(is_boilerplate)::int AS n_lines_removed
    FROM lines LEFT JOIN repeated USING (source, content)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, lang, source, n_chars, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
