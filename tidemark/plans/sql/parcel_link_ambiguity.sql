-- Parcels whose joined address matches several civic points, with every candidate id.
WITH civic AS (
    SELECT nullif(lower(replace(address, ' ', '')), '') AS k, object_id FROM civic_addresses
),
parcel AS (
    SELECT row_id, nullif(lower(replace(rtrim(addr1, ' ') || rtrim(addr2, ' ') || rtrim(addr3, ' '), ' ', '')), '') AS k
    FROM parcel_addresses
)
SELECT p.row_id, p.k AS address_key, CAST(count(*) AS INTEGER) AS match_count, list(c.object_id ORDER BY c.object_id) AS candidate_ids
FROM parcel p JOIN civic c ON p.k = c.k
GROUP BY p.row_id, p.k
HAVING count(*) >= 2
