WITH terms AS (
    SELECT DISTINCT term_id, dataset,
           nullif(trim(regexp_replace(COLUMNS('^(person_key|person_name|position_name)$'),
                                      '[\s\x0B\x85\pZ]+', ' ', 'g')), '') AS "\1"
    FROM office_terms
)
SELECT * FROM terms
WHERE dataset = 'xr_declarations'
   OR dataset = 'xr_directory' AND NOT EXISTS (
       SELECT 1 FROM terms preferred
       WHERE preferred.dataset = 'xr_declarations' AND preferred.person_key = terms.person_key
   )
