-- Parcels whose civic link the parcel backfill would change.
WITH civic AS (
    SELECT nullif(lower(replace(address, ' ', '')), '') AS k, min(object_id) AS new_id, count(*) AS n
    FROM civic_addresses GROUP BY 1
)
SELECT p.row_id, p.addr_index AS old_addr_index, c.new_id AS new_addr_index, CAST(c.n AS INTEGER) AS match_count
FROM parcel_addresses p
JOIN civic c ON nullif(lower(replace(rtrim(p.addr1, ' ') || rtrim(p.addr2, ' ') || rtrim(p.addr3, ' '), ' ', '')), '') = c.k
WHERE p.addr_index IS DISTINCT FROM c.new_id
