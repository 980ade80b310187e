-- Documents with two or more lines landing on one merge target.
WITH valid AS (
    SELECT old_key, min(new_key) AS new_key
    FROM account_xwalk
    GROUP BY old_key
    HAVING count(DISTINCT new_key) = 1
),
merge_source AS (
    SELECT old_key, new_key AS target
    FROM valid
    WHERE new_key IN (SELECT new_key FROM valid GROUP BY new_key HAVING count(*) >= 2)
)
SELECT l.doc_id, s.target AS new_key, count(*) AS n_lines
FROM project_dists l JOIN merge_source s ON l.account = s.old_key
WHERE l.doc_id IS NOT NULL AND l.account <> s.target
GROUP BY l.doc_id, s.target
HAVING count(*) >= 2
