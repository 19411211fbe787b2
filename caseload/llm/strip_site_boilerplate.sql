WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines
), boilerplate AS (
    SELECT source, content, true AS dropped
    FROM trimmed
    JOIN (SELECT source, count(*) AS total FROM documents GROUP BY source) USING (source)
    WHERE content <> ''
    GROUP BY source, content, total
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / total > 0.1
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '') AS text
    FROM trimmed LEFT JOIN boilerplate USING (source, content)
    GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text,
       coalesce(n_lines, 0)::INTEGER AS n_lines, coalesce(n_dropped, 0)::INTEGER AS n_dropped
FROM documents LEFT JOIN rebuilt USING (doc_id)
