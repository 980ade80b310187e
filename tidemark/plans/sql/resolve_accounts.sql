-- Directory DN of every login named in the position list.
SELECT DISTINCT lower(rtrim(p.LoginName, ' ')) AS account, e.distinguishedName
FROM position_logins p
JOIN dir_entries e ON lower(rtrim(e.sAMAccountName, ' ')) = lower(rtrim(p.LoginName, ' '))
WHERE rtrim(p.LoginName, ' ') <> ''
  AND (lower(e.distinguishedName) = 'dc=ad,dc=northvale,dc=test'
       OR ends_with(lower(e.distinguishedName), ',dc=ad,dc=northvale,dc=test'))
  AND list_contains(list_transform(e.objectClass, lambda c: lower(c)), 'user')
