-- Windows user logins whose directory account no longer exists.
SELECT DISTINCT server, name, lower(rtrim(substr(name, strpos(name, '\') + 1), ' ')) AS account
FROM server_logins l
WHERE type = 'U' AND strpos(name, '\') > 0
  AND lower(rtrim(substr(name, strpos(name, '\') + 1), ' ')) NOT IN (
      SELECT lower(rtrim(sAMAccountName, ' ')) FROM dir_entries
      WHERE sAMAccountName IS NOT NULL AND list_contains(list_transform(objectClass, lambda c: lower(c)), 'user'))
