-- Per server, login and user counts of the security audit.
WITH users AS (
    SELECT DISTINCT ON (server, database, user_name) server, database, user_name, sid
    FROM db_users WHERE lower(database) NOT IN ('master', 'model', 'msdb', 'tempdb')
),
reconciled AS (
    SELECT u.server, u.database, u.user_name,
        CASE WHEN EXISTS (SELECT 1 FROM server_logins l WHERE l.server = u.server AND l.sid = u.sid) THEN 'linked'
             WHEN EXISTS (SELECT 1 FROM server_logins l WHERE l.server = u.server
                          AND lower(rtrim(l.name, ' ')) = lower(rtrim(u.user_name, ' '))) THEN 'relink'
             ELSE 'no_login' END AS status,
        (SELECT min('0x' || hex(l.sid)) FROM server_logins l WHERE l.server = u.server
            AND lower(rtrim(l.name, ' ')) = lower(rtrim(u.user_name, ' '))) AS relink_sid
    FROM users u
),
audit AS (SELECT DISTINCT server, name,
    CASE WHEN type = 'S' THEN 'sql' ELSE 'windows' END AS auth_kind,
    '0x' || hex(sid) AS sid_hex,
    default_database_name AS default_database,
    CASE WHEN denylogin = 1 THEN 'denied' WHEN hasaccess = 0 THEN 'revoked' ELSE 'granted' END AS access,
    is_disabled = 1 AS is_disabled,
    CASE WHEN type = 'S' THEN CASE is_policy_checked WHEN 1 THEN 'ON' WHEN 0 THEN 'OFF' END END AS check_policy,
    CASE WHEN type = 'S' THEN CASE is_expiration_checked WHEN 1 THEN 'ON' WHEN 0 THEN 'OFF' END END AS check_expiration
FROM server_logins
WHERE type IN ('S', 'U', 'G')
  AND lower(rtrim(name, ' ')) <> 'sa'),
servers AS (SELECT server FROM server_logins UNION SELECT server FROM db_users)
SELECT s.server,
    (SELECT count(*) FROM audit a WHERE a.server = s.server) AS logins,
    (SELECT count(*) FROM audit a WHERE a.server = s.server AND access = 'granted') AS granted,
    (SELECT count(*) FROM audit a WHERE a.server = s.server AND access = 'revoked') AS revoked,
    (SELECT count(*) FROM audit a WHERE a.server = s.server AND access = 'denied') AS denied,
    (SELECT count(*) FROM audit a WHERE a.server = s.server AND is_disabled) AS disabled,
    (SELECT count(*) FROM reconciled r WHERE r.server = s.server) AS users,
    (SELECT count(*) FROM reconciled r WHERE r.server = s.server AND status = 'relink') AS relink,
    (SELECT count(*) FROM reconciled r WHERE r.server = s.server AND status = 'no_login') AS no_login
FROM servers s
