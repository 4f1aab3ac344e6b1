WITH
runs AS (
    SELECT dataset, run_at, lag(run_at) OVER (PARTITION BY dataset ORDER BY run_at) AS run_before,
           max(run_at) OVER (PARTITION BY dataset) AS newest
    FROM (SELECT DISTINCT dataset, run_at FROM statements)
),
sightings AS (
    SELECT s.dataset, s.statement_id, s.run_at, newest,
           EXISTS (
               SELECT 1 FROM statements earlier
               WHERE earlier.dataset = s.dataset AND earlier.statement_id = s.statement_id
                 AND earlier.run_at = run_before AND NOT earlier.is_external
           ) AS is_carried
    FROM statements s JOIN runs USING (dataset, run_at)
)
SELECT dataset, statement_id, max(run_at) FILTER (NOT is_carried) AS first_seen,
       newest AS last_seen, first_seen = newest AS is_new
FROM sightings
GROUP BY dataset, statement_id, newest
HAVING max(run_at) = newest
