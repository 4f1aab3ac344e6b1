WITH RECURSIVE
steps AS (SELECT dataset AS parent, unnest(children) AS child FROM datasets WHERE kind = 'collection'),
reached(collection_name, child, depth) AS (
    SELECT parent, child, 1 FROM steps
    UNION
    SELECT collection_name, steps.child, depth + 1
    FROM reached JOIN steps ON reached.child = steps.parent
    WHERE depth < (SELECT count(*) FROM datasets)
)
SELECT collection_name, child AS leaf, min(depth) AS depth
FROM reached JOIN datasets ON child = dataset
WHERE kind <> 'collection'
GROUP BY collection_name, child
