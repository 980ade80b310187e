-- Each position's reports-to chain, walked with the path kept to stop at a revisit.
WITH RECURSIVE nodes AS (
    SELECT PositionCode AS node, min(ReportsToPosition) AS nxt FROM position_logins GROUP BY PositionCode
),
walk(origin, node, depth, path) AS (
    SELECT node, node, 0, [node] FROM nodes
    UNION ALL
    SELECT w.origin, n2.node, w.depth + 1, list_append(w.path, n2.node)
    FROM walk w JOIN nodes n1 ON n1.node = w.node JOIN nodes n2 ON n2.node = n1.nxt
    WHERE NOT list_contains(w.path, n2.node)
),
ends AS (SELECT origin, max(depth) AS depth, arg_max(node, depth) AS last FROM walk GROUP BY origin)
SELECT e.origin AS PositionCode, CAST(e.depth AS INTEGER) AS depth, e.last AS top_position,
    CASE WHEN n.nxt IS NULL THEN 'top' WHEN n.nxt NOT IN (SELECT node FROM nodes) THEN 'missing' ELSE 'loop' END AS ends
FROM ends e JOIN nodes n ON n.node = e.last
