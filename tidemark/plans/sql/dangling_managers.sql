-- Users whose manager names no directory entry.
SELECT sAMAccountName AS account, distinguishedName, manager
FROM (SELECT DISTINCT * FROM dir_entries) u
WHERE (lower(distinguishedName) = 'dc=ad,dc=northvale,dc=test'
       OR ends_with(lower(distinguishedName), ',dc=ad,dc=northvale,dc=test'))
  AND list_contains(list_transform(objectClass, lambda c: lower(c)), 'user')
  AND sAMAccountName IS NOT NULL
  AND manager IS NOT NULL
  AND lower(manager) NOT IN (SELECT lower(distinguishedName) FROM dir_entries)
