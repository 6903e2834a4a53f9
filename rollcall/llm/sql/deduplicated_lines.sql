WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), split AS (
    SELECT row_id, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM numbered
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM split
), common AS (
    SELECT line_key, max(doc_id) AS owner
    FROM (SELECT DISTINCT line_key, doc_id FROM keyed WHERE length(line_key) >= 40)
    GROUP BY line_key
    HAVING count(*) >= 5
), marked AS (
    SELECT keyed.*, owner IS NOT NULL AND doc_id IS DISTINCT FROM owner AS dropped
    FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked
GROUP BY row_id, doc_id
