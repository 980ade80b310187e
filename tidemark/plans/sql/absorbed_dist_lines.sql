-- Every line a merge removes, with its target and its survivor's line_seq.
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
candidate AS (
    SELECT l.*, s.target
    FROM project_dists l JOIN merge_source s ON l.account = s.old_key
    WHERE l.doc_id IS NOT NULL AND l.account <> s.target
),
ranked AS (
    SELECT *,
        row_number() OVER w AS rn,
        count(*) OVER g AS n_lines,
        count(amount) OVER g AS n_amounts,
        sum(amount) OVER g AS total
    FROM candidate
    WINDOW g AS (PARTITION BY doc_id, target),
           w AS (PARTITION BY doc_id, target ORDER BY account, line_seq, loaded_at, doc_date,
                 dist_type NULLS FIRST, memo NULLS FIRST, amount NULLS FIRST)
),
merged AS (
    SELECT doc_id, line_seq, account,
        CAST(CASE WHEN n_amounts = n_lines THEN total END AS DECIMAL(18,2)) AS amount,
        dist_type, doc_date, loaded_at, memo
    FROM ranked WHERE rn = 1
    UNION ALL
    SELECT l.doc_id, l.line_seq, l.account, l.amount, l.dist_type, l.doc_date, l.loaded_at, l.memo
    FROM project_dists l LEFT JOIN merge_source s ON l.account = s.old_key
    WHERE s.old_key IS NULL OR l.doc_id IS NULL OR l.account = s.target
)
SELECT doc_id, line_seq, account, amount, loaded_at, target AS target_account,
    first_value(line_seq) OVER (PARTITION BY doc_id, target ORDER BY rn) AS survivor_line_seq
FROM ranked
QUALIFY rn > 1
