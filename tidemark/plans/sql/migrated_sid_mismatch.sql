-- Legacy SQL logins whose SID differs on a current server.
WITH legacy AS (SELECT DISTINCT server, name,
    CASE WHEN xstatus & 4 = 4 THEN 'windows' ELSE 'sql' END AS auth_kind,
    '0x' || hex(sid) AS sid_hex,
    CASE WHEN xstatus & 4 = 4 AND xstatus & 1 = 1 THEN 'denied' ELSE 'granted' END AS access,
    CASE WHEN xstatus & 4 = 4 THEN NULL ELSE has_password END AS has_password,
    CASE WHEN xstatus & 4 = 4 THEN NULL ELSE xstatus & 2048 = 2048 END AS old_hash_format
FROM legacy_logins
WHERE srvid IS NULL
  AND lower(rtrim(name, ' ')) <> 'sa')
SELECT g.server AS legacy_server, g.name, c.server AS current_server,
    min(g.sid_hex) AS legacy_sid_hex, min('0x' || hex(c.sid)) AS current_sid_hex
FROM legacy g JOIN server_logins c
  ON c.type = 'S' AND lower(rtrim(c.name, ' ')) = lower(rtrim(g.name, ' '))
WHERE g.auth_kind = 'sql' AND '0x' || hex(c.sid) <> g.sid_hex
GROUP BY 1, 2, 3
