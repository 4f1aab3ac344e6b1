WITH things AS (
    SELECT DISTINCT entity_id, schema_name, unnest(datasets) AS dataset
    FROM entity_releases
    WHERE release_date = (SELECT max(release_date) FROM entity_releases)
      AND schema_name IN ('Thing', 'LegalEntity', 'Asset', 'Address', 'Position', 'Person',
          'Organization', 'Company', 'PublicBody', 'Security', 'Vehicle', 'Vessel', 'Airplane')
)
SELECT dataset, schema_name, count(*) AS entities,
       count(*) * 85 // 100 AS suggested_min, count(*) * 2 AS suggested_max
FROM things
WHERE dataset IS NOT NULL
GROUP BY dataset, schema_name
