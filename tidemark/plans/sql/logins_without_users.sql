-- Logins whose SID no non-system database user of their server carries.
SELECT DISTINCT l.server, l.name, l.type
FROM server_logins l
WHERE l.type IN ('S', 'U', 'G')
  AND NOT EXISTS (SELECT 1 FROM db_users u WHERE u.server = l.server AND u.sid = l.sid
                  AND lower(u.database) NOT IN ('master', 'model', 'msdb', 'tempdb'))
