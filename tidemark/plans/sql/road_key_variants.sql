-- Spellings and row counts of each road key across both tables.
WITH roads AS (
    SELECT road, 1 AS r, 0 AS a FROM road_names
    UNION ALL
    SELECT road, 0, 1 FROM civic_addresses
)
SELECT nullif(lower(replace(road, ' ', '')), '') AS road_key, count(DISTINCT road) AS n_spellings,
    CAST(sum(r) AS BIGINT) AS road_rows, CAST(sum(a) AS BIGINT) AS address_rows
FROM roads
WHERE nullif(lower(replace(road, ' ', '')), '') IS NOT NULL
GROUP BY 1
