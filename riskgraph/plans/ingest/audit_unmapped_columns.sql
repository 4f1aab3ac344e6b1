WITH cells AS (
    SELECT dataset, file_name, row_id,
           trim(regexp_replace(entry.heading, '[\s\x0B\x85\pZ]+', ' ', 'g')) AS heading,
           trim(regexp_replace(entry.cell, '[\s\x0B\x85\pZ]+', ' ', 'g')) AS cell
    FROM (SELECT dataset, file_name, row_id, unnest(extra_cells) AS entry FROM list_rows)
)
SELECT dataset, heading, count(DISTINCT row_id) AS filled_rows,
       count(DISTINCT file_name) AS files, min(cell) AS example
FROM cells
WHERE heading NOT IN ('', 'last_update') AND cell <> ''
GROUP BY dataset, heading
