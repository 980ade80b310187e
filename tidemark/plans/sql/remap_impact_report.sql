-- Per valid old key, what the correction would change.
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
SELECT v.old_key, v.new_key,
    (SELECT count(*) FROM project_dists l WHERE l.account = v.old_key) AS dist_lines,
    CAST(coalesce((SELECT sum(amount) FROM project_dists l WHERE l.account = v.old_key), 0) AS DECIMAL(28,2))
        AS dist_amount,
    (SELECT count(*) FROM project_docs d WHERE d.debit_account = v.old_key)
      + (SELECT count(*) FROM project_docs d WHERE d.credit_account = v.old_key)
      + (SELECT count(*) FROM project_docs d WHERE d.overhead_account = v.old_key) AS header_columns,
    (SELECT count(*) FROM asset_dists a WHERE a.account = v.old_key) AS asset_rows
FROM valid v
