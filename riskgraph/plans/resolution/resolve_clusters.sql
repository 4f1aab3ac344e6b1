WITH RECURSIVE
merges AS (
    SELECT left_id, right_id FROM judgements
    WHERE verdict = 'positive' AND deleted_at IS NULL AND left_id <> right_id
),
links AS (SELECT left_id AS a, right_id AS b FROM merges UNION SELECT right_id, left_id FROM merges),
connected(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT connected.a, links.b FROM connected JOIN links ON connected.b = links.a
)
SELECT a AS entity_id, min(b) AS canonical_id, count(*) AS cluster_size
FROM connected
GROUP BY a
