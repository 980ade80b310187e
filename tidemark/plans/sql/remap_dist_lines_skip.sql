-- Lines re-keyed, except every line of a document that has a collision.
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
),
held AS (
    SELECT DISTINCT l.doc_id
    FROM project_dists l JOIN merge_source s ON l.account = s.old_key
    WHERE l.doc_id IS NOT NULL AND l.account <> s.target
    GROUP BY l.doc_id, s.target
    HAVING count(*) >= 2
)
SELECT l.doc_id, l.line_seq,
    CASE WHEN l.doc_id IN (SELECT doc_id FROM held) THEN l.account
         ELSE coalesce((SELECT new_key FROM valid WHERE old_key = l.account), l.account) END AS account,
    l.amount, l.dist_type, l.doc_date, l.loaded_at, l.memo
FROM project_dists l
