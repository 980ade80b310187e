-- Link counts of the road and parcel backfills.
WITH roads AS (
    SELECT nullif(lower(replace(road, ' ', '')), '') AS k, min(row_id) AS id, count(*) AS n FROM road_names GROUP BY 1
),
civic_keys AS (
    SELECT nullif(lower(replace(address, ' ', '')), '') AS k, min(object_id) AS id, count(*) AS n FROM civic_addresses GROUP BY 1
),
civic AS (
    SELECT c.road_id AS old, CASE WHEN r.n >= 1 THEN r.id ELSE c.road_id END AS new, coalesce(r.n, 0) AS n
    FROM civic_addresses c LEFT JOIN roads r ON r.k = nullif(lower(replace(c.road, ' ', '')), '') AND r.k IS NOT NULL
),
parcel AS (
    SELECT p.addr_index AS old, CASE WHEN k.n >= 1 THEN k.id ELSE p.addr_index END AS new, coalesce(k.n, 0) AS n
    FROM parcel_addresses p LEFT JOIN civic_keys k
      ON k.k = nullif(lower(replace(rtrim(p.addr1, ' ') || rtrim(p.addr2, ' ') || rtrim(p.addr3, ' '), ' ', '')), '')
     AND k.k IS NOT NULL
)
SELECT 'civic_addresses' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE n = 1) AS linked,
    count(*) FILTER (WHERE n > 1) AS ambiguous, count(*) FILTER (WHERE n = 0) AS unmatched,
    count(*) FILTER (WHERE old IS DISTINCT FROM new) AS changed
FROM civic
UNION ALL
SELECT 'parcel_addresses', count(*), count(*) FILTER (WHERE n = 1), count(*) FILTER (WHERE n > 1),
    count(*) FILTER (WHERE n = 0), count(*) FILTER (WHERE old IS DISTINCT FROM new)
FROM parcel
