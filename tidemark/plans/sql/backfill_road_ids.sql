-- Civic points with road_id copied from the ERP road of the same key.
WITH roads AS (
    SELECT nullif(lower(replace(road, ' ', '')), '') AS road_key, row_id FROM road_names
),
civic AS (
    SELECT *, nullif(lower(replace(road, ' ', '')), '') AS road_key FROM civic_addresses
)
SELECT c.object_id, c.road, c.address,
    CASE WHEN count(r.row_id) >= 1 THEN min(r.row_id) ELSE any_value(c.road_id) END AS road_id,
    c.postal_code, c.edited_at, CAST(count(r.row_id) AS INTEGER) AS match_count
FROM civic c LEFT JOIN roads r ON c.road_key = r.road_key
GROUP BY c.object_id, c.road, c.address, c.postal_code, c.edited_at
