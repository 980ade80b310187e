-- Decoded local legacy logins, the built-in administrator left out.
SELECT DISTINCT server, name,
    CASE WHEN xstatus & 4 = 4 THEN 'windows' ELSE 'sql' END AS auth_kind,
    '0x' || hex(sid) AS sid_hex,
    CASE WHEN xstatus & 4 = 4 AND xstatus & 1 = 1 THEN 'denied' ELSE 'granted' END AS access,
    CASE WHEN xstatus & 4 = 4 THEN NULL ELSE has_password END AS has_password,
    CASE WHEN xstatus & 4 = 4 THEN NULL ELSE xstatus & 2048 = 2048 END AS old_hash_format
FROM legacy_logins
WHERE srvid IS NULL
  AND lower(rtrim(name, ' ')) <> 'sa'
