-- Counts of each user status per server and database.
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
)
SELECT server, database, count(*) FILTER (WHERE status = 'linked') AS linked,
    count(*) FILTER (WHERE status = 'relink') AS relink, count(*) FILTER (WHERE status = 'no_login') AS no_login
FROM reconciled GROUP BY server, database
