-- Civic points whose road_id the road backfill would change.
WITH roads AS (
    SELECT nullif(lower(replace(road, ' ', '')), '') AS road_key, min(row_id) AS new_id, count(*) AS n
    FROM road_names GROUP BY 1
)
SELECT c.object_id, c.road_id AS old_road_id, r.new_id AS new_road_id, CAST(r.n AS INTEGER) AS match_count
FROM civic_addresses c JOIN roads r ON nullif(lower(replace(c.road, ' ', '')), '') = r.road_key
WHERE c.road_id IS DISTINCT FROM r.new_id
