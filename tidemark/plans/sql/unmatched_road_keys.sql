-- Civic road keys no ERP road has; keyless civic rows form the NULL row.
WITH civic AS (
    SELECT nullif(lower(replace(road, ' ', '')), '') AS road_key, road FROM civic_addresses
)
SELECT road_key, count(*) AS n_addresses, count(DISTINCT road) AS n_spellings
FROM civic
WHERE road_key IS NULL
   OR road_key NOT IN (SELECT nullif(lower(replace(road, ' ', '')), '') FROM road_names WHERE nullif(lower(replace(road, ' ', '')), '') IS NOT NULL)
GROUP BY road_key
