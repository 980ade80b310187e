-- Groups of the smallest account that is a direct member of some group.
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
)
SELECT l.account, g.cn, 'LDAP://' || g.dn AS ads_path
FROM levels l JOIN groups g USING (group_dn)
WHERE l.account = (SELECT min(account) FROM direct)
