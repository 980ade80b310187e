-- Decoded logins of every server, the built-in administrator left out.
SELECT DISTINCT server, name,
    CASE WHEN type = 'S' THEN 'sql' ELSE 'windows' END AS auth_kind,
    '0x' || hex(sid) AS sid_hex,
    default_database_name AS default_database,
    CASE WHEN denylogin = 1 THEN 'denied' WHEN hasaccess = 0 THEN 'revoked' ELSE 'granted' END AS access,
    is_disabled = 1 AS is_disabled,
    CASE WHEN type = 'S' THEN CASE is_policy_checked WHEN 1 THEN 'ON' WHEN 0 THEN 'OFF' END END AS check_policy,
    CASE WHEN type = 'S' THEN CASE is_expiration_checked WHEN 1 THEN 'ON' WHEN 0 THEN 'OFF' END END AS check_expiration
FROM server_logins
WHERE type IN ('S', 'U', 'G')
  AND lower(rtrim(name, ' ')) <> 'sa'
