-- Civic points whose road matches several ERP roads, with every candidate id.
WITH roads AS (
    SELECT nullif(lower(replace(road, ' ', '')), '') AS road_key, row_id FROM road_names
)
SELECT c.object_id, c.road, r.road_key, CAST(count(*) AS INTEGER) AS match_count, list(r.row_id ORDER BY r.row_id) AS candidate_ids
FROM civic_addresses c JOIN roads r ON nullif(lower(replace(c.road, ' ', '')), '') = r.road_key
GROUP BY c.object_id, c.road, r.road_key
HAVING count(*) >= 2
