WITH
aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY dataset ORDER BY run_at DESC) AS age FROM statements
),
compared AS (
    SELECT *, unnest(CASE WHEN is_external THEN [true] ELSE [true, false] END) AS with_external
    FROM aged
    WHERE age <= 2 AND dataset IN (SELECT dataset FROM aged WHERE age = 2)
)
SELECT dataset, with_external, entity_id,
       CASE min(age) WHEN 1 THEN 'newest' ELSE 'previous' END AS side,
       count(DISTINCT statement_id) AS statement_count,
       min(prop_value) FILTER (prop = 'name') AS name
FROM compared
GROUP BY dataset, with_external, entity_id
HAVING min(age) = max(age)
