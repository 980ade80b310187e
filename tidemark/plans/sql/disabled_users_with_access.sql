-- Disabled directory accounts that still reach servers, and how.
WITH RECURSIVE group_rows AS (
    SELECT * FROM dir_entries
    WHERE (lower(distinguishedName) = 'dc=ad,dc=northvale,dc=test'
           OR ends_with(lower(distinguishedName), ',dc=ad,dc=northvale,dc=test'))
      AND list_contains(list_transform(objectClass, lambda c: lower(c)), 'group')
),
groups AS (
    SELECT lower(distinguishedName) AS group_dn, min(distinguishedName) AS dn, min(cn) AS cn
    FROM group_rows GROUP BY 1
),
edges AS (
    SELECT DISTINCT group_dn, lower(m) AS member_dn
    FROM (SELECT lower(distinguishedName) AS group_dn, unnest(member) AS m FROM group_rows)
    WHERE m IS NOT NULL
),
g2g AS (
    SELECT member_dn AS src, group_dn AS dst FROM edges WHERE member_dn IN (SELECT group_dn FROM groups)
),
dist(origin, node, level) AS (
    SELECT src, dst, 1 FROM g2g
    UNION
    SELECT d.origin, e.dst, d.level + 1
    FROM dist d JOIN g2g e ON d.node = e.src
    WHERE d.level < (SELECT count(*) FROM groups)
),
closure AS (SELECT origin, node, min(level) AS level FROM dist GROUP BY origin, node),
users AS (
    SELECT DISTINCT lower(distinguishedName) AS user_dn, sAMAccountName AS account
    FROM dir_entries
    WHERE (lower(distinguishedName) = 'dc=ad,dc=northvale,dc=test'
           OR ends_with(lower(distinguishedName), ',dc=ad,dc=northvale,dc=test'))
      AND list_contains(list_transform(objectClass, lambda c: lower(c)), 'user')
      AND sAMAccountName IS NOT NULL
),
direct AS (
    SELECT DISTINCT u.account, e.group_dn FROM edges e JOIN users u ON e.member_dn = u.user_dn
),
levels AS (
    SELECT account, group_dn, CAST(min(level) AS INTEGER) AS level FROM (
        SELECT account, group_dn, 1 AS level FROM direct
        UNION ALL
        SELECT d.account, c.node, c.level + 1 FROM direct d JOIN closure c ON c.origin = d.group_dn
    ) GROUP BY account, group_dn
),
group_accounts AS (
    SELECT DISTINCT lower(distinguishedName) AS group_dn, lower(rtrim(sAMAccountName, ' ')) AS k
    FROM group_rows WHERE sAMAccountName IS NOT NULL
),
via_group AS (
    SELECT DISTINCT l.server, lower(rtrim(v.account, ' ')) AS k
    FROM server_logins l
    JOIN group_accounts a ON a.k = lower(rtrim(substr(l.name, strpos(l.name, '\') + 1), ' '))
    JOIN levels v ON v.group_dn = a.group_dn
    WHERE l.type = 'G' AND strpos(l.name, '\') > 0
),
via_user AS (
    SELECT DISTINCT server, lower(rtrim(substr(name, strpos(name, '\') + 1), ' ')) AS k
    FROM server_logins WHERE type = 'U' AND strpos(name, '\') > 0
),
accounts AS (SELECT DISTINCT account, lower(rtrim(account, ' ')) AS k FROM users),
disabled AS (
    SELECT DISTINCT lower(rtrim(sAMAccountName, ' ')) AS k FROM dir_entries
    WHERE (lower(distinguishedName) = 'dc=ad,dc=northvale,dc=test'
           OR ends_with(lower(distinguishedName), ',dc=ad,dc=northvale,dc=test'))
      AND list_contains(list_transform(objectClass, lambda c: lower(c)), 'user')
      AND sAMAccountName IS NOT NULL AND userAccountControl & 2 = 2
)
SELECT a.account, s.server,
    CASE WHEN s.k IN (SELECT k FROM via_user u WHERE u.server = s.server)
              AND s.k IN (SELECT k FROM via_group g WHERE g.server = s.server) THEN 'both'
         WHEN s.k IN (SELECT k FROM via_user u WHERE u.server = s.server) THEN 'direct'
         ELSE 'group' END AS via
FROM (SELECT server, k FROM via_user UNION SELECT server, k FROM via_group) s
JOIN accounts a ON a.k = s.k
WHERE a.k IN (SELECT k FROM disabled)
