-- Parcels with addr_index copied from the civic point of the same joined-address key.
WITH civic AS (
    SELECT nullif(lower(replace(address, ' ', '')), '') AS k, object_id FROM civic_addresses
),
parcel AS (
    SELECT *, nullif(lower(replace(rtrim(addr1, ' ') || rtrim(addr2, ' ') || rtrim(addr3, ' '), ' ', '')), '') AS k
    FROM parcel_addresses
)
SELECT p.row_id, p.addr1, p.addr2, p.addr3,
    CASE WHEN count(c.object_id) >= 1 THEN min(c.object_id) ELSE any_value(p.addr_index) END AS addr_index,
    p.roll_number, CAST(count(c.object_id) AS INTEGER) AS match_count
FROM parcel p LEFT JOIN civic c ON p.k = c.k
GROUP BY p.row_id, p.addr1, p.addr2, p.addr3, p.roll_number
