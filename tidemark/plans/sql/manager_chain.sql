-- Each user's manager chain, walked with the path kept to stop at a revisit.
WITH RECURSIVE nodes AS (
    SELECT lower(distinguishedName) AS node, min(lower(manager)) AS nxt, min(distinguishedName) AS written
    FROM dir_entries GROUP BY 1
),
users AS (
    SELECT sAMAccountName AS account, distinguishedName, lower(distinguishedName) AS origin, lower(manager) AS own
    FROM (SELECT DISTINCT * FROM dir_entries)
    WHERE (lower(distinguishedName) = 'dc=ad,dc=northvale,dc=test'
           OR ends_with(lower(distinguishedName), ',dc=ad,dc=northvale,dc=test'))
      AND list_contains(list_transform(objectClass, lambda c: lower(c)), 'user')
      AND sAMAccountName IS NOT NULL
),
walk(origin, own, node, nxt, depth, path) AS (
    SELECT DISTINCT origin, own, origin, own, 0, [origin] FROM users
    UNION ALL
    SELECT w.origin, w.own, n.node, n.nxt, w.depth + 1, list_append(w.path, n.node)
    FROM walk w JOIN nodes n ON n.node = w.nxt
    WHERE NOT list_contains(w.path, n.node)
),
ends AS (
    SELECT origin, own, max(depth) AS depth, arg_max(node, depth) AS last, arg_max(coalesce(nxt, ''), depth) AS nxt
    FROM walk GROUP BY origin, own
)
SELECT u.account, u.distinguishedName, CAST(e.depth AS INTEGER) AS depth,
    CASE WHEN e.depth > 0 THEN n.written END AS top_manager_dn,
    CASE WHEN e.nxt = '' THEN 'top' WHEN e.nxt NOT IN (SELECT node FROM nodes) THEN 'dangling' ELSE 'loop' END AS ends
FROM users u JOIN ends e ON e.origin = u.origin AND e.own IS NOT DISTINCT FROM u.own JOIN nodes n ON n.node = e.last
