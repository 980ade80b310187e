-- Rows, re-keyed rows and totals of each table of the ledger correction.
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
),
corrected AS (
    SELECT m.doc_id, m.line_seq, coalesce(v.new_key, m.account) AS account, m.amount,
        m.dist_type, m.doc_date, m.loaded_at, m.memo
    FROM merged m LEFT JOIN valid v ON m.account = v.old_key
)
SELECT 'project_docs' AS table_name, count(*) AS rows_in, count(*) AS rows_out,
    count(*) FILTER (WHERE d.debit_account IN (SELECT old_key FROM valid WHERE new_key <> old_key)
                        OR d.credit_account IN (SELECT old_key FROM valid WHERE new_key <> old_key)
                        OR d.overhead_account IN (SELECT old_key FROM valid WHERE new_key <> old_key)) AS rows_rekeyed,
    CAST(NULL AS DECIMAL(28,2)) AS amount_in, CAST(NULL AS DECIMAL(28,2)) AS amount_out
FROM project_docs d
UNION ALL
SELECT 'project_dists', (SELECT count(*) FROM project_dists), count(*),
    count(*) FILTER (WHERE m.account IN (SELECT old_key FROM valid WHERE new_key <> old_key)),
    (SELECT CAST(sum(amount) AS DECIMAL(28,2)) FROM project_dists), CAST(sum(m.amount) AS DECIMAL(28,2))
FROM merged m
UNION ALL
SELECT 'asset_dists', count(*), count(*),
    count(*) FILTER (WHERE a.account IN (SELECT old_key FROM valid WHERE new_key <> old_key)),
    CAST(sum(a.amount) AS DECIMAL(28,2)), CAST(sum(a.amount) AS DECIMAL(28,2))
FROM asset_dists a
